"""Minimum-gap sampling: keep a row once ``gap`` seconds have passed since
the last *kept* row.

Each decision depends on the previous kept row, so the answer is not a
tumbling window and not a ``lag`` comparison (from 4, 12, 19, 21, 22, 31
and 32 s with a 10 s gap it keeps 4, 19 and 31). The series of every key
is cut into buckets of consecutive rows and solved exactly in three
distributed steps, so no task needs more than one bucket in memory:

1. For every bucket, in parallel, each row's *successor* (the first later
   row at least ``gap`` after it) is found with a sparse table of range
   maxima, and each row's *exit* (the time of the last row kept if the
   chain entered the bucket at that row) and chain length by pointer
   doubling. Only rows
   that can be the entry point are emitted: the running-maximum rows whose
   time is below the greatest earlier time of the key plus ``gap``, and
   the first one beyond it.
2. Per key, the small table of entry candidates is scanned in bucket order
   to fix each bucket's true entry row and how many rows earlier buckets
   keep.
3. For every bucket, in parallel, the chain from its entry row is walked
   and the kept rows are returned.

Times may decrease along the order (a backfilled row); such a row is kept
only when it is ``gap`` after the last kept row, like any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glasshouse.sources.tables import new_scratch_dir

_US_PER_SECOND = 1_000_000
#: A range bucket holds at most two to this power rows.
_BUCKET_BITS = 16


def day_bucket(t: Column) -> Column:
    """Days since 1970-01-01 of a zone-less timestamp: a bucket that rises
    with time without depending on the session time zone."""
    return F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")


def successors(t: np.ndarray, gap: int) -> np.ndarray:
    """For each i, the least j > i with ``t[j] >= t[i] + gap`` (``len(t)`` if none)."""
    n = len(t)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    levels = [t]
    k = 1
    while (1 << k) <= n:
        prev, half = levels[-1], 1 << (k - 1)
        levels.append(np.maximum(prev[:-half], prev[half:]))
        k += 1
    thr = t + gap
    pos = np.arange(1, n + 1, dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        lvl = levels[k]
        inside = pos < len(lvl)
        at = np.where(inside, pos, 0)
        skip = inside & (lvl[at] < thr)
        pos = np.where(skip, pos + (1 << k), pos)
    return np.minimum(pos, n)


def chain_ends(nxt: np.ndarray) -> np.ndarray:
    """For each i, the last row of the chain i, nxt[i], nxt[nxt[i]], ...
    (``nxt`` holds ``len(nxt)`` where a chain ends), by pointer doubling."""
    return chain_ends_and_lengths(nxt)[0]


def chain_ends_and_lengths(nxt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, the last row of the chain i, nxt[i], nxt[nxt[i]], ...
    and the number of rows on it, by pointer doubling."""
    n = len(nxt)
    here = np.arange(n)
    step = np.where(nxt < n, nxt, here)
    hops = (nxt < n).astype(np.int64)
    for _ in range(max(1, int(np.ceil(np.log2(n + 1))) + 1)):
        hops = hops + hops[step]
        step = step[step]
    return step, hops + 1


def _group_bounds(rows: pa.Table, cols: Sequence[str]) -> list[tuple[int, int]]:
    """[start, end) row ranges of consecutive equal values of ``cols``."""
    n = rows.num_rows
    if n == 0:
        return []
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for c in cols:
        v = rows.column(c).to_numpy()
        change[1:] |= v[1:] != v[:-1]
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], n)
    return list(zip(starts.tolist(), ends.tolist()))


def _complete_groups(batches: Iterator[pa.RecordBatch], cols: Sequence[str]) -> Iterator[pa.Table]:
    """Re-cut a partition's Arrow batches, sorted by ``cols``, so that no
    group is split between two yielded tables. Memory is bounded by one
    batch plus the largest group, never by the partition."""
    pending: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        tail = _group_bounds(rows, cols)[-1][0]
        if pending:
            ends = pa.concat_tables([pending[-1].slice(pending[-1].num_rows - 1), rows.slice(0, 1)])
            if len(_group_bounds(ends, cols)) > 1:
                yield pa.concat_tables(pending)
                pending = []
        if tail:
            yield pa.concat_tables([*pending, rows.slice(0, tail)])
            pending = []
        pending.append(rows.slice(tail))
    if pending:
        yield pa.concat_tables(pending)


def _times(rows: pa.Table, time_col: str) -> np.ndarray:
    """Microseconds since 1970, which hold every timestamp that Spark can."""
    return pc.cast(rows.column(time_col), pa.int64()).to_numpy()


def _with(rows: pa.Table, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``rows`` with further columns, as record batches."""
    for name, values in columns.items():
        rows = rows.append_column(name, pa.array(values, pa.int64()))
    yield from rows.combine_chunks().to_batches()


def range_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_bucket``: the rows are range-partitioned and sorted by keys and
    order, and every run of at most 65,536 rows of a partition is a bucket.
    Buckets rise along the order within a key and stay this small at any
    table size, so one key with a large share of all rows, or many rows at
    one instant, spreads over many buckets. The result is checkpointed,
    because row positions must not change between the passes that read it."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
    return _materialize(ranged.withColumn("_bucket", F.shiftright(F.monotonically_increasing_id(), _BUCKET_BITS)))


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` so later passes read identical rows: a
    reliable checkpoint in the cluster's checkpoint folder, or, when none is
    set, a Parquet copy in a fresh folder under the shared scratch root."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = new_scratch_dir(spark, "checkpoint")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Hash-partition by the group columns. Adaptive execution may merge
    small partitions of this shuffle but never splits one, so every group
    stays in one task."""
    return df.repartition(*group_cols)


def _ordered(df: DataFrame, group_cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Partition by the group columns and sort each partition by them and
    the order, so every group is one contiguous, ordered run."""
    return _by_group(df, group_cols).sortWithinPartitions(*group_cols, *order)


def min_gap_keep(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    gap_seconds: float,
    bucket: Column | None = None,
    started_at: dt.datetime | None = None,
    numbered: str | None = None,
) -> DataFrame:
    """Rows of ``df`` kept by minimum-gap sampling per key in ``order``.

    The first row of each key is kept; a later row is kept when its
    ``time_col`` is at least ``gap_seconds`` after the last kept row's.
    With ``started_at``, the clock starts there instead: a row is kept once
    ``gap_seconds`` have passed since the start or the last kept row.
    ``bucket`` must not decrease along ``order`` within a key (for example
    a bucket of a sequence number). Without ``bucket``, the rows are
    range-partitioned by key and order and cut into buckets of bounded
    size however the rows crowd into one key or one instant, and the
    bucketed rows are checkpointed so every pass sees the same buckets.
    Rows with a null time must be removed by the caller. With ``numbered``,
    kept rows are also numbered 1, 2, ... per key in order into that column:
    each bucket's chain length is known from the first pass, so the
    numbering needs no further pass.

    Python runs per partition (``mapInArrow``) over sorted runs of rows,
    so the per-call cost is paid once per Arrow batch, not once per group.
    """
    keys = list(keys)
    group = [*keys, "_bucket"]
    gap = int(round(gap_seconds * _US_PER_SECOND))
    start = None if started_at is None else int(np.datetime64(started_at, "us").astype(np.int64))
    # One shuffle places every bucket of rows in one task; both passes over
    # the rows and both joins with the small per-bucket tables reuse it.
    if bucket is None:
        rows = _by_group(range_buckets(df, keys, order), group)
    else:
        rows = _by_group(df.withColumn("_bucket", bucket), group)
    schema = df.schema

    # Greatest time of each key before each bucket: the last kept time
    # entering a bucket can be no later than this.
    prior = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_max = (
        rows.groupBy(*group)
        .agg(F.max(time_col).alias("_bmax"))
        .select(*group, F.max("_bmax").over(prior).alias("_prior_max"))
    )

    key_fields = [schema[k] for k in keys]
    cand_schema = T.StructType(
        key_fields
        + [
            T.StructField("_bucket", T.LongType()),
            T.StructField("_rank", T.LongType()),
            T.StructField("_t", T.LongType()),
            T.StructField("_exit", T.LongType()),
            T.StructField("_len", T.LongType()),
        ]
    )

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete_groups(batches, group):
            t_all = _times(table, time_col)
            priors = pc.cast(table.column("_prior_max"), pa.int64())
            out_idx, out_rank, out_t, out_exit, out_len = [], [], [], [], []
            for low, high in _group_bounds(table, group):
                t = t_all[low:high]
                ends, lengths = chain_ends_and_lengths(successors(t, gap))
                exit_t = t[ends]
                bounds = [b for b in (priors[low].as_py(), start) if b is not None]
                if not bounds:
                    pick = np.array([0])
                else:
                    limit = max(bounds) + gap
                    running = np.maximum.accumulate(t)
                    record = np.ones(len(t), dtype=bool)
                    record[1:] = t[1:] > running[:-1]
                    beyond = np.flatnonzero(record & (t >= limit))
                    pick = np.flatnonzero(record & (t < limit))
                    if len(beyond):
                        pick = np.append(pick, beyond[0])
                out_idx.append(np.full(len(pick), low))
                out_rank.append(pick)
                out_t.append(t[pick])
                out_exit.append(exit_t[pick])
                out_len.append(lengths[pick])
            yield from _with(
                table.select(group).take(pa.array(np.concatenate(out_idx))), _rank=np.concatenate(out_rank),
                _t=np.concatenate(out_t), _exit=np.concatenate(out_exit), _len=np.concatenate(out_len))

    with_prior = rows.join(bucket_max, group, "left")
    cands = with_prior.sortWithinPartitions(*group, *order).mapInArrow(candidates, cand_schema)

    entry_schema = T.StructType(
        key_fields
        + [
            T.StructField("_bucket", T.LongType()),
            T.StructField("_entry", T.LongType()),
            T.StructField("_before", T.LongType()),
        ]
    )

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Candidates of one key arrive in bucket order; scan them once.
        for table in _complete_groups(batches, keys):
            ts, exits, ranks, lengths = (table.column(c).to_numpy() for c in ("_t", "_exit", "_rank", "_len"))
            at, before = [], []
            for low, high in _group_bounds(table, keys):
                last, kept_before = start, 0
                for b_low, b_high in _group_bounds(table.slice(low, high - low), ["_bucket"]):
                    i = low + b_low
                    if last is not None:
                        hits = np.flatnonzero(ts[i: low + b_high] >= last + gap)
                        if not len(hits):
                            continue
                        i += int(hits[0])
                    at.append(i)
                    before.append(kept_before)
                    last = int(exits[i])
                    kept_before += int(lengths[i])
            yield from _with(
                table.select(group).take(pa.array(at, pa.int64())), _entry=ranks[np.array(at, np.int64)],
                _before=np.array(before, np.int64))

    entry = _ordered(cands, keys, ["_bucket", "_rank"]).mapInArrow(entries, entry_schema)

    names = list(schema.names)
    out_schema = schema
    if numbered:
        out_schema = T.StructType([*schema.fields, T.StructField(numbered, T.LongType())])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete_groups(batches, group):
            t_all = _times(table, time_col)
            entries_at, before_at = (table.column(c).to_numpy() for c in ("_entry", "_before"))
            keep, number = [], []
            for low, high in _group_bounds(table, group):
                nxt = successors(t_all[low:high], gap)
                p, n = int(entries_at[low]), high - low
                k = int(before_at[low])
                while p < n:
                    k += 1
                    keep.append(low + p)
                    number.append(k)
                    p = int(nxt[p])
            added = {numbered: np.array(number, np.int64)} if numbered else {}
            yield from _with(table.select(names).take(pa.array(keep, pa.int64())), **added)

    kept = rows.join(entry, group, "inner").sortWithinPartitions(*group, *order)
    return kept.mapInArrow(walk, out_schema)
