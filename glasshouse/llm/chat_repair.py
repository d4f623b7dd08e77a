"""Repair the structure of damaged conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns in alternation, ending with the assistant. Turns are kept,
given another role or deleted, and empty turns inserted. All ways to do this
form a lattice: a node says how many turns are dealt with and which role came
last. Two searches, one from each end, look for the cheapest way through.

A conversation may hold a large share of all turns. Turns are therefore put in
order by ranges and repaired in blocks of ``BLOCK`` turns, for each role that
can come before and after the block; then the blocks' answers are put together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.staging import saved

#: Bits of a turn's number within its block.
BLOCK_BITS = 10
#: Turns that are repaired together.
BLOCK = 1 << BLOCK_BITS

#: What each edit costs. An undeleted truncated turn costs as much as INSERT.
RENAME, DELETE, INSERT = 1, 2, 5

#: The roles that may follow each last role; "" is a conversation's start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Last roles that a conversation may end with.
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

#: Marks of turns: the initial of a legal role, "o" for other roles, in upper
#: case if the text is truncated, or "x" for a turn that must go.
MUST_GO = "x"

Node = tuple[int, str]


def _steps(marks: str, node: Node) -> list[tuple[str, int, Node]]:
    """Edits that are possible at a node: initial, cost, next node."""
    at, last = node
    out = [("I", INSERT, (at, r)) for r in FOLLOWS[last] if r in ROLES]
    if at < len(marks):
        mark = marks[at]
        out.append(("D", DELETE, (at + 1, last)))
        if mark != MUST_GO:
            broken = INSERT if mark.isupper() else 0
            for role in FOLLOWS[last]:
                if role == mark.lower():
                    out.append(("K", broken, (at + 1, role)))
                elif role in ROLES:
                    out.append(("R", RENAME + broken, (at + 1, role)))
    return out


def _steps_back(marks: str, node: Node) -> list[tuple[str, int, Node]]:
    """Edits that lead to a node: initial, cost, node before."""
    at, last = node
    before = [(at, r) for r in FOLLOWS] + ([(at - 1, r) for r in FOLLOWS] if at else [])
    return [(edit, cost, b) for b in before for edit, cost, after in _steps(marks, b) if after == node]


def cheapest_edits(marks: str, start: str = "", ends: tuple[str, ...] = ENDS) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way through a run of turns, from the last
    role ``start`` to one of ``ends``. Of several ways, the one whose edits'
    initials come first in ASCII order. None if there is no way.

    Both searches settle nodes by distance. They stop when no unsettled pair
    can be as cheap as the best meeting, so that every cheapest way has a step
    from a node settled by one to a node settled by the other.
    """
    sides = []
    for steps, seeds in ((_steps, [(0, start)]), (_steps_back, [(len(marks), e) for e in ends])):
        sides.append((steps, {s: 0 for s in seeds}, [(0, s) for s in seeds], set()))
    best = None
    while all(heap for _, _, heap, _ in sides) and (best is None or sum(heap[0][0] for _, _, heap, _ in sides) <= best):
        one = min((0, 1), key=lambda i: sides[i][2][0][0])
        steps, near, heap, settled = sides[one]
        far = sides[1 - one][1]
        cost, node = heapq.heappop(heap)
        if node in settled:
            continue
        settled.add(node)
        if node in far:
            best = min(cost + far[node], cost + far[node] if best is None else best)
        for _, more, other in steps(marks, node):
            if cost + more < near.get(other, cost + more + 1):
                near[other] = cost + more
                heapq.heappush(heap, (cost + more, other))
            if other in far:
                through = cost + more + far[other]
                best = through if best is None else min(best, through)
    if best is None:
        return None
    ahead, behind = sides[0][1], sides[1][1]
    # Two ways of one cost to the same node never have edits of which one begins
    # the other, so the least edits up to a node are part of the least overall.
    prefix, suffix = {(0, start): ""}, {(len(marks), e): "" for e in ends}
    for node in sorted(ahead, key=lambda x: (x[0], ahead[x])):
        for edit, cost, other in _steps(marks, node) if node in prefix else ():
            if ahead.get(other) == ahead[node] + cost:
                prefix[other] = min(prefix[node] + edit, prefix.get(other, "~"))
    for node in sorted(behind, key=lambda x: (-x[0], behind[x])):
        for edit, cost, other in _steps_back(marks, node) if node in suffix else ():
            if behind.get(other) == behind[node] + cost:
                suffix[other] = min(edit + suffix[node], suffix.get(other, "~"))
    meetings = [prefix[n] + suffix[n] for n in prefix if n in suffix and ahead[n] + behind[n] == best]
    meetings += [prefix[n] + edit + suffix[other] for n in prefix for edit, cost, other in _steps(marks, n)
                 if other in suffix and ahead[n] + cost + behind[other] == best]
    return best, min(meetings)


_remembered = lru_cache(1 << 14)(cheapest_edits)


def _ways(marks: str, first: bool, last: bool) -> list[tuple[str, str, int, str]]:
    """The cheapest edits of a block, with their cost, for each last role before
    it and after it; "." stands for any role that a conversation may end with."""
    search, out = _remembered if len(marks) <= 32 else cheapest_edits, []
    for before in [""] if first else FOLLOWS:
        for after in ["."] if last else FOLLOWS:
            found = search(marks, before, ENDS if last else (after,))
            if found is not None:
                out.append((before, after, *found))
    return out


def _turns_left(block: dict, edits: str, last: str) -> tuple[list[dict], str]:
    """The turns that a block's edits leave, in order, and the last one's role.

    ``place`` is the number of the turn that was kept, null for a new one;
    ``role`` is the new role, null for the turn's own.
    """
    out, at = [], 0
    for edit in edits:
        if edit != "D":
            kept = edit == "K"
            last = block["marks"][at].lower() if kept else next(r for r in FOLLOWS[last] if r in ROLES)
            out.append({"place": None if edit == "I" else block["first"] + at, "role": None if kept else ROLES[last]})
        at += edit != "I"
    return out, last


def _earlier(one: tuple, other: tuple) -> bool:
    """Whether the edits along one path come before those along another as long."""
    left, right = [], []
    while one is not other:
        (one, a), (other, b) = one, other
        left.append(a[3])
        right.append(b[3])
    return "".join(reversed(left)) < "".join(reversed(right))


def _join_blocks(blocks: list[dict]) -> list[dict]:
    """Choose the edits of a conversation's blocks so that together they are
    the cheapest. Holds a conversation's marks and edits, but no texts."""
    reached = {"": (0, ())}
    for block in blocks:
        found = {}
        for way in block["ways"]:
            if way[0] in reached:
                cost, path = reached[way[0]]
                new, old = (cost + way[2], (path, way)), found.get(way[1])
                if old is None or new[0] < old[0] or new[0] == old[0] and _earlier(new[1], old[1]):
                    found[way[1]] = new
        reached = found
    path, chosen = reached["."][1], []
    while path:
        path, way = path
        chosen.append(way)
    out, role, initials = [], "", ""
    for block, (_, _, cost, edits) in zip(blocks, reversed(chosen)):
        turns, role = _turns_left(block, edits, role)
        initials = initials[-1:] + block["initials"]
        illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
        out.append({"conv_id": block["conv_id"], "block": block["block"], "cost": cost, "edits": edits, "illegal": illegal, "turns": turns})
    return out


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        marks, first, last = (batch.column(c).to_pylist() for c in ("marks", "is_first", "is_last"))
        ways = [[dict(zip(("before", "after", "cost", "edits"), w)) for w in _ways(*args)] for args in zip(marks, first, last)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv_id", "block", "first", "marks", "initials")), pa.array(ways, kind)],
            ["conv_id", "block", "first", "marks", "initials", "ways"])


def _choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chosen edits and remaining turns of every block, for sorted blocks."""
    held: list[dict] = []
    schema = None
    for batch in batches:
        schema = pa.schema([
            batch.schema.field("conv_id"), ("block", pa.int64()), ("cost", pa.int64()), ("edits", pa.string()), ("illegal", pa.int64()),
            ("turns", pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())])))])
        out = []
        for row in batch.to_pylist():
            row["ways"] = [tuple(w.values()) for w in row["ways"]]
            if held and row["conv_id"] != held[0]["conv_id"]:
                out += _join_blocks(held)
                held = []
            held.append(row)
        yield pa.RecordBatch.from_pylist(out, schema)
    if held:
        yield pa.RecordBatch.from_pylist(_join_blocks(held), schema)


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn's place, fault and mark, without its text."""
    white = F.lit(" \t\n\x0b\f\r")
    last = F.right(F.rtrim("text", white), F.lit(1))
    seen = F.md5(F.concat_ws("\0", "role", "text").cast("binary"))
    rows = turns.select("conv_id", "turn", "place", "role", last.alias("last"), seen.alias("seen"))
    again = rows.groupBy("conv_id", "seen").agg(F.min("place").alias("origin"), F.count("*").alias("copies")).where("copies > 1")
    rows = rows.alias("r").join(again.alias("a"), F.col("r.conv_id").eqNullSafe(F.col("a.conv_id")) & (F.col("r.seen") == F.col("a.seen")), "left")
    fault = (F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("origin"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (rows.select("r.conv_id", "turn", "place", fault.alias("fault"), initial.alias("initial"))
            .withColumn("mark", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
                        .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))))


def _joined(members: Column, field: str) -> Column:
    return F.array_join(F.transform(members, lambda m: m[field]), "")


def repair_chats(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations; returns their summaries and their repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Null roles and texts count as empty, and rows without ``conv_id``
    as one conversation. Turns are taken by ``turn``, nulls first; rows with the
    same ``turn`` by role, then by text as far as its first 32 characters tell.

    Each turn's first fault counts: ``blank`` (only white space), ``duplicate``
    (role and text of an earlier turn) or ``truncated`` (doesn't end in ``.``,
    ``!`` or ``?``). The first two must be deleted.

    Summaries: ``conv_id``, ``gaps`` (turn numbers missing between the least and
    the greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (pairs
    of neighbours whose roles can't follow each other), ``cost`` and ``audit``,
    the edits' initials in order: Keep, Rename the role, Delete, Insert.
    Repaired turns: ``conv_id``, ``position`` (an array that sorts the turns of a
    conversation), ``role`` and ``text``. Conversations without rows are in neither.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    plain = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    # The last two keys spread equal rows over several ranges.
    order = ["conv_id", "turn", "role", F.left("text", F.lit(32)), F.xxhash64("text"), F.xxhash64(F.monotonically_increasing_id())]
    keyed = plain.select("*", *[F.col(k).alias(f"k{i}") if isinstance(k, str) else k.alias(f"k{i}") for i, k in enumerate(order)])
    keys = [f"k{i}" for i in range(len(order))]
    ordered = saved(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
                    .withColumn("place", F.monotonically_increasing_id()), "turns")
    marked = saved(_marked(ordered), "marks")

    members = F.array_sort(F.collect_list(F.struct("place", "mark", "initial")))
    blocks = (marked.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(F.min("place").alias("first"), members.alias("members"))
              .select("conv_id", "block", "first", _joined(F.col("members"), "mark").alias("marks"), _joined(F.col("members"), "initial").alias("initials")))
    ends = blocks.groupBy("conv_id").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    blocks = (blocks.alias("b").join(ends.alias("e"), F.col("b.conv_id").eqNullSafe(F.col("e.conv_id")))
              .select("b.*", (F.col("block") == F.col("low")).alias("is_first"), (F.col("block") == F.col("high")).alias("is_last"))
              .repartition("conv_id", "block"))
    searched = blocks.mapInArrow(_search_blocks, (
        f"conv_id {kind}, block bigint, first bigint, marks string, initials string, "
        "ways array<struct<before: string, after: string, cost: bigint, edits: string>>"))
    schema = f"conv_id {kind}, block bigint, cost bigint, edits string, illegal bigint, turns array<struct<place: bigint, role: string>>"
    chosen = saved(searched.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_choose_edits, schema), "edits")

    edits = F.array_sort(F.collect_list(F.struct("block", "edits")))
    repairs = chosen.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), _joined(edits, "edits").alias("audit"))
    faults = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = (marked.groupBy("conv_id", "turn").agg(*faults).groupBy("conv_id")
              .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"),
                   *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")]))
    summaries = counts.alias("c").join(repairs.alias("r"), F.col("c.conv_id").eqNullSafe(F.col("r.conv_id"))).select(
        "c.*", "illegal", "cost", "audit")

    left = chosen.select("conv_id", "block", F.posexplode("turns").alias("step", "t"))
    repaired = left.join(ordered.select("place", F.col("role").alias("own"), "text"), F.col("t.place") == F.col("place"), "left").select(
        "conv_id", F.array("block", F.col("step").cast("bigint")).alias("position"),
        F.coalesce("t.role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return summaries, repaired
