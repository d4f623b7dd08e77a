"""Join documents on the Jaccard similarity of their word n-grams.

The join is a product of the sparse document by n-gram matrix with its own
transpose, computed in blocks of n-grams:

1. Documents with equal n-gram sets become one class, a row of the matrix.
2. A similar partner of a set of n n-grams shares at least p % of them, so
   one of its first ``n - ceil(p n / 100) + 1`` n-grams in any fixed order is
   shared too. Only these entries of the matrix take part. The order puts
   n-grams that very many documents hold last, which keeps columns short.
3. Each column links its members to its first member, if their sets really
   are similar. This joins groups of near copies without comparing them all.
4. Members of a column that are still apart are compared by parity sketches,
   which give a lower bound on how far two sets differ. Pairs that the bound
   for their sizes rules out are discarded, the others compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.components import connected_components
from glasshouse.llm.staging import saved
from glasshouse.llm.words import SPACED, mix, shingles, slices, words_of

#: An n-gram is frequent if more than this share of documents hold it. This
#: only sets the order of n-grams, never which pairs are found.
FREQUENT_SHARE = 0.001
#: Most n-grams that are ordered last; 8 bytes each in every task.
MAX_FREQUENT = 200_000
#: Documents of candidate pairs are told apart by this many slots when their
#: texts are read again.
SLOTS = 1 << 20
#: Cells of the smallest sketches: with several cells for each n-gram, the
#: bound rules out nearly all pairs of short texts that aren't similar.
LEAST_CELLS = 1024
#: Pairs compared at once in a task.
PAIRS_AT_ONCE = 1 << 14
#: Members of a column that one task pairs with the others; larger columns go to
#: several tasks.
MEMBERS_AT_ONCE = 1 << 14


def _sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Position of the first text, distinct n-grams sorted by text and hash,
    and where each text's run starts."""
    for low, part in slices(texts):
        hashes, owner = shingles(words_of(part, SPACED), n)
        order = np.argsort(owner, kind="stable") if len(owner) and np.any(np.diff(owner) < 0) else slice(None)
        hashes, first = hashes[order], np.searchsorted(owner[order], np.arange(len(part) + 1))
        runs = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        sizes = np.array([len(r) for r in runs], np.int64)
        yield low, np.concatenate(runs) if runs else hashes, np.concatenate(([0], np.cumsum(sizes)))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _frequent(docs: DataFrame, n: int) -> np.ndarray:
    """N-grams that many documents hold, by counts over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, values, _ in _sets(batch.column(0), n):
                held.append(values)
                size += len(values)
                if size > 2_000_000:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(held))
        start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
        counts = np.diff(np.append(start, len(values)))
        many = counts > 2
        return pa.RecordBatch.from_arrays(
            [pa.array(values[start[many]].view(np.int64)), pa.array(counts[many].astype(np.int64))], ["gram", "docs"])

    counts = docs.select("text").mapInArrow(count, "gram bigint, docs bigint").groupBy("gram").agg(F.sum("docs").alias("docs"))
    rows = (counts.where(F.col("docs") > docs.count() * FREQUENT_SHARE)
            .orderBy(F.desc("docs"), "gram").limit(MAX_FREQUENT).select("gram").toArrow())
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def _profiles(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Size, fingerprint, parity sketch and leading n-grams of every document."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, n))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = frequent.value
        for batch in batches:
            for low, values, first in _sets(batch.column(1), n):
                sizes = np.diff(first)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(salt)))))
                        for salt in (0, 0x5851F42D4C957F2D)]
                prints = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
                late = np.zeros(len(values), bool)
                if len(last):
                    late = last[np.minimum(np.searchsorted(last, values), len(last) - 1)] == values
                # Frequent n-grams go last within their document.
                ahead = np.concatenate(([0], np.cumsum(~late)))
                rank = np.arange(len(values)) - first[owner]
                seen = ahead[:-1] - ahead[first[owner]]
                rank = np.where(late, (ahead[first[1:]] - ahead[first[:-1]])[owner] + rank - seen, seen)
                lead = sizes - (-(-percent * sizes // 100)) + 1
                chosen = rank < lead[owner]
                upto = np.concatenate(([0], np.cumsum(chosen)))[first]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, len(sizes)), pa.array(sizes), *map(pa.array, prints),
                    pa.array([_sketch(values[a:b]) for a, b in zip(first[:-1], first[1:])], pa.binary()),
                    _lists(values[chosen], upto)], ["doc", "size", "print1", "print2", "sketch", "lead"])

    return docs.mapInArrow(
        profile, "doc bigint, size bigint, print1 bigint, print2 bigint, sketch binary, lead array<bigint>")


def _sketch(values: np.ndarray) -> bytes:
    """Parity of the number of n-grams in each of at least as many cells."""
    cells = max(LEAST_CELLS, 1 << int(max(1, len(values)) - 1).bit_length())
    counts = np.bincount((values & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _possible(sizes: tuple[np.ndarray, np.ndarray], sketches: tuple[pa.Array, pa.Array], percent: int) -> np.ndarray:
    """False for pairs whose sketches differ in more cells than similar sets of
    their sizes can; cells of the larger sketch are folded to match."""
    (left, right), keep = sizes, np.zeros(len(sizes[0]), bool)
    widths = [pc.binary_length(s).to_numpy(zero_copy_only=False) for s in sketches]
    limit = (left + right) * (100 - percent)
    for a, b in set(zip(widths[0].tolist(), widths[1].tolist())):
        at = np.flatnonzero((widths[0] == a) & (widths[1] == b))
        cells = [np.frombuffer(b"".join(s.take(pa.array(at)).to_pylist()), np.uint8).reshape(len(at), -1) for s in sketches]
        cells = [_fold(c, min(a, b)) for c in cells]
        keep[at] = np.bitwise_count(cells[0] ^ cells[1]).sum(axis=1, dtype=np.int64) * (100 + percent) <= limit[at]
    return keep


def _fold(cells: np.ndarray, width: int) -> np.ndarray:
    while cells.shape[1] > width:
        half = cells.shape[1] // 2
        cells = cells[:, :half] ^ cells[:, half:]
    return cells


def _first_members(entries: DataFrame) -> DataFrame:
    """Entries of columns with two members or more, with the column's first
    member. Streams over sorted entries and holds one batch at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, head, waiting = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            grams, docs, sizes = (batch.column(i).to_numpy() for i in range(3))
            new = np.concatenate(([grams[0] != gram], grams[1:] != grams[:-1]))
            start = np.maximum.accumulate(np.where(new, np.arange(len(grams)), -1))
            first = np.where(start < 0, 0, start)
            heads, head_sizes = docs[first], sizes[first]
            if not new[0]:
                heads, head_sizes = np.where(start < 0, head[0], heads), np.where(start < 0, head[1], head_sizes)
            shared = ~new
            shared[:-1] |= ~new[1:]
            if waiting is not None and not new[0]:
                yield table(*[np.array([x]) for x in waiting])
            last = len(grams) - 1
            gram, head = grams[-1], (heads[-1], head_sizes[-1])
            waiting = (grams[-1], docs[-1], sizes[-1], docs[-1], sizes[-1]) if new[-1] else None
            if waiting is not None:
                shared[last] = False
            yield table(grams[shared], docs[shared], sizes[shared], heads[shared], head_sizes[shared])

    def table(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "doc", "size", "head", "head_size"])

    return (entries.repartition("gram").sortWithinPartitions("gram", "doc")
            .mapInArrow(run, "gram bigint, doc bigint, size bigint, head bigint, head_size bigint"))


def _across(grams: np.ndarray, parts: np.ndarray, turn: np.ndarray, turns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within columns whose members are in different
    components, for rows sorted by column and component. Of a column dealt to
    several tasks, each takes the pairs of every ``turns``-th member."""
    place = np.arange(len(grams))
    start = np.flatnonzero(np.concatenate(([True], (grams[1:] != grams[:-1]) | (parts[1:] != parts[:-1]))))
    length = np.diff(np.append(start, len(grams)))
    after = np.repeat(start + length, length)
    mine = (place - np.searchsorted(grams, grams)) % turns == turn
    upto = np.concatenate(([0], np.cumsum(np.where(mine, np.searchsorted(grams, grams, side="right") - after, 0))))
    for low in range(0, int(upto[-1]), PAIRS_AT_ONCE):
        pair = np.arange(low, min(low + PAIRS_AT_ONCE, int(upto[-1])))
        left = np.searchsorted(upto, pair, side="right") - 1
        yield left, after[left] + pair - upto[left]


def _apart(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs within columns that are in different components and that sizes
    and sketches allow. Holds one column at a time; ``members`` is its size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            grams = held.column("gram").to_numpy()
            if not len(grams) or grams[0] == grams[-1]:
                continue
            done = int(np.searchsorted(grams, grams[-1]))
            yield from pairs(held.slice(0, done).combine_chunks())
            held = held.slice(done)
        if held is not None and held.num_rows:
            yield from pairs(held.combine_chunks())

    def pairs(column: pa.Table) -> Iterator[pa.RecordBatch]:
        grams, docs, sizes, parts, turn, turns = (column.column(i).to_numpy() for i in range(6))
        sketches = column.column(6).combine_chunks()
        sketches = sketches.chunk(0) if isinstance(sketches, pa.ChunkedArray) else sketches
        for left, right in _across(grams, parts, turn, turns):
            fits = 100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right])
            left, right = left[fits], right[fits]
            fits = _possible((sizes[left], sizes[right]), (sketches.take(pa.array(left)), sketches.take(pa.array(right))), percent)
            found = np.unique(np.sort(np.stack((docs[left[fits]], docs[right[fits]]), axis=1), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    turns = F.ceil(F.col("members") / MEMBERS_AT_ONCE)
    dealt = entries.withColumn("turns", turns).withColumn("turn", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("turns") - 1)))
    # Each task's share of a large column is a column of its own.
    gram = F.when(F.col("turns") > 1, F.xxhash64("gram", "turn")).otherwise(F.col("gram")).alias("gram")
    return (dealt.select(gram, "doc", "size", "part", "turn", "turns", "sketch").repartition("gram")
            .sortWithinPartitions("gram", "part", "doc").mapInArrow(run, "a bigint, b bigint"))


def _similar(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose n-gram sets are similar, by exact intersection."""
    pairs = saved(pairs, "pairs")
    slot = F.pmod(F.xxhash64("doc"), F.lit(SLOTS)).cast("int")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc"))
    slots = np.zeros(SLOTS, bool)
    slots[wanted.select(slot.alias("slot")).distinct().toArrow().column(0).to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(slots))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(bits[batch.column(2).to_numpy()]))
            for low, values, first in _sets(batch.column(1), n):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(first) - 1), _lists(values, first)], ["doc", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = left.values.to_numpy(), right.values.to_numpy()
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = docs.select("doc", "text", slot.alias("slot")).mapInArrow(read, "doc bigint, grams array<bigint>")
    sets = saved(sets.join(wanted.distinct(), "doc", "left_semi"), "sets")
    matched = (pairs.join(sets.select(F.col("doc").alias("b"), F.col("grams").alias("right")), "b")
               .join(sets.select(F.col("doc").alias("a"), F.col("grams").alias("left")), "a"))
    return saved(matched.select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint"), "similar")


def _sketched(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs that their sketches allow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = tuple(batch.column(i).to_numpy() for i in (2, 3))
            keep = _possible(sizes, (batch.column(4), batch.column(5)), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    both = pairs
    for side in ("a", "b"):
        both = both.join(sketches.select(
            F.col("doc").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    return both.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(run, "a bigint, b bigint")


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Groups of documents linked by similar texts.

    Words are runs of anything but ASCII white space, ASCII letters in lower
    case. Two documents link when their sets of distinct ``n``-word runs have
    a Jaccard similarity of ``percent`` % or more; a text with fewer words is
    one run. Returns for each row of ``docs`` its id (a bigint), ``n_shingles``
    and ``component_id``, the smallest id that links reach. Null and empty
    texts link with nothing. Rows that share an id count as linked; a row
    without an id has no component.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("string").alias("text"))
    profiles = saved(_profiles(texts, n, percent), "profiles")
    prints = ["size", "print1", "print2"]
    filled = profiles.where("size > 0 and doc is not null")
    classes = saved(filled.groupBy(*prints).agg(F.min("doc").alias("class")), "classes")
    rows = filled.join(classes, [*prints]).where(F.col("doc") == F.col("class")).dropDuplicates(["doc", *prints])
    columns = saved(_first_members(rows.select(F.explode("lead").alias("gram"), "doc", "size")), "columns")
    sketches = filled.select("doc", "size", "sketch")

    fits = 100 * F.least("size", "head_size") >= percent * F.greatest("size", "head_size")
    to_first = columns.where((F.col("doc") != F.col("head")) & fits).select(F.col("head").alias("a"), F.col("doc").alias("b"))
    links = _similar(texts, _sketched(to_first.distinct(), sketches, percent), n, percent)
    parts = connected_components(links).withColumnRenamed("node", "doc").withColumnRenamed("component", "part")

    placed = columns.select("gram", "doc", "size").join(parts, "doc", "left").withColumn("part", F.coalesce("part", "doc"))
    # Near copies share many n-grams; of columns with the same members one will do.
    members = [F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc")).alias("one"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("other")]
    mixed = (placed.groupBy("gram").agg(F.min("part").alias("least"), F.max("part").alias("most"), *members).where("least < most")
             .groupBy("members", "one", "other").agg(F.min("gram").alias("gram")))
    left = placed.join(mixed.select("gram", "members"), "gram").join(sketches.select("doc", "sketch"), "doc")
    links = links.union(_similar(texts, _apart(left, percent).distinct(), n, percent))
    # An id links the different texts that share it.
    shared = filled.groupBy("doc").agg(F.min(F.struct(*prints)).alias("least"), F.max(F.struct(*prints)).alias("most")).where("least <> most")
    shared = filled.join(shared.select("doc"), "doc", "left_semi").join(classes, prints).select("doc", "class").distinct()
    links = links.union(shared.where("doc <> class"))
    parts = connected_components(links).withColumnRenamed("node", "class")

    named = profiles.select("doc", *prints).join(classes, prints, "left").join(parts, "class", "left")
    return named.select(
        F.col("doc").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component", "class", "doc").alias("component_id"))
