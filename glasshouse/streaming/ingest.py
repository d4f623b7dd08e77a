"""Streaming ingest of frame logs and legacy field logs.

Each micro-batch runs the operators of the batch jobs over its own lines. What
a device carries over from earlier lines is a row of a state table, which
enters the batch as a line before all others. A busy device's lines are cut
into buckets and spread over many tasks, as in the batch jobs. Rows and rejects
are appended idempotently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glasshouse import schemas
from glasshouse.operators import frames as fr
from glasshouse.operators.carry import position_bucket
from glasshouse.operators.sampling import min_gap_keep
from glasshouse.plans import ingest
from glasshouse.streaming.io import append_batch, append_new_rows
from glasshouse.streaming.state import SEED, load_state, merged_ranges, outside_ranges, runs, save_state

_BUCKET = "_bucket"
_VALUES = ("is_run boolean, sysfan boolean, wpump boolean, led boolean, humidity double, temperature double, "
           "ground1 int, ground2 int")


def _place_of_seeds() -> list[Column]:
    return [F.lit(SEED).alias("seq"), position_bucket(F.lit(SEED)).alias(_BUCKET)]


def _append_rows(rows: DataFrame, before: DataFrame, offsets: DataFrame, table_path: str) -> None:
    """Append a batch's readings, numbered from 1, after the rows that the
    stream has written and those that were stored when it started. ``rows`` are
    read several times, so they should come from persisted ones."""
    rows = rows.join(before.select("device_id", "written"), "device_id", "left").join(offsets, "device_id", "left")
    idx = F.col("idx") + F.coalesce("written", F.lit(0)) + F.coalesce("_offset", F.lit(0))
    rows = rows.withColumn("idx", idx).select(*schemas.READING_COLUMNS)
    ingest.record_greatest(rows, table_path, "stream")
    append_new_rows(rows, table_path, ["device_id", "idx", "reading_date"], "reading_date")


def _start(log: DataFrame, table_path: str, checkpoint: str, trigger: dict | None,
           apply: Callable[[DataFrame, int, str, DataFrame], None]) -> StreamingQuery:
    """Run ``apply`` on every micro-batch, with its id, the folder for state and
    the greatest ``idx`` that each device had stored when the stream first
    started. Both are kept beside the checkpoint."""
    root = checkpoint.rstrip("/")
    offsets = ingest.recorded_offsets(log.sparkSession, table_path, f"{root}-idx-offsets")

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply(batch, batch_id, f"{root}-state", offsets)

    return (log.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# Frame logs.

#: ``highest`` is the greatest ``seq`` so far, ``landed_at`` the last landing and
#: ``highest_before`` the greatest ``seq`` that landed before that.
FRAME_STATE = (f"device_id string, {_VALUES}, _line_time timestamp_ntz, written bigint, "
               "landed_at timestamp_ntz, highest bigint, highest_before bigint")


def landing_state(batch: DataFrame, before: DataFrame) -> DataFrame:
    """``landed_at``, ``highest`` and ``highest_before`` of every device after a batch."""
    landed = (batch.select("device_id", "landed_at", "seq")
              .union(before.select("device_id", "landed_at", "highest"))
              .union(before.where("highest_before is not null").select(
                  "device_id", F.timestamp_add("MICROSECOND", F.lit(-1), F.col("landed_at")), "highest_before")))
    last = landed.groupBy("device_id").agg(F.max("landed_at").alias("_last"))
    earlier = F.when(F.col("landed_at") < F.col("_last"), F.col("seq"))
    return landed.join(last, "device_id").groupBy("device_id").agg(
        F.max("landed_at").alias("landed_at"), F.max("seq").alias("highest"), F.max(earlier).alias("highest_before"))


def with_late(lines: DataFrame, before: DataFrame) -> DataFrame:
    """Add ``_late``, whether a line with a greater ``seq`` landed strictly
    earlier, and ``_highest``, the device's greatest ``seq`` before the batch.

    ``lines`` are the batch's first deliveries. The earliest landing of all
    greater numbers is a running minimum within a bucket, and one over buckets.
    """
    greater = Window.unboundedPreceding, -1
    within = Window.partitionBy("device_id", _BUCKET).orderBy(F.desc("seq")).rowsBetween(*greater)
    over = Window.partitionBy("device_id").orderBy(F.desc(_BUCKET)).rowsBetween(*greater)
    buckets = lines.groupBy("device_id", _BUCKET).agg(F.min("landed_at").alias("least"))
    buckets = buckets.select("device_id", _BUCKET, F.min("least").over(over).alias("_over"))
    state = before.select("device_id", F.col("landed_at").alias("_last"), F.col("highest").alias("_highest"), F.col("highest_before").alias("_earlier"))
    at, seq = F.col("landed_at"), F.col("seq")
    late = [F.least("_within", "_over") < at, (seq < F.col("_highest")) & (at > F.col("_last")), (seq < F.col("_earlier")) & (at >= F.col("_last"))]
    return (lines.withColumn("_within", F.min("landed_at").over(within))
            .join(buckets, ["device_id", _BUCKET]).join(state, "device_id", "left")
            .withColumn("_late", F.greatest(*[F.coalesce(x, F.lit(False)) for x in late]))
            .drop("_within", "_over", "_last", "_earlier"))


def start_stream_ingest_frames(
    frame_log: DataFrame, devices: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest frame lines continuously into a readings table partitioned by
    ``reading_date``, quarantining bad and late lines.

    A copy of a line already seen is dropped. A line is late when a line of the
    device with a greater ``seq`` landed strictly earlier, and changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int, root: str, offsets: DataFrame) -> None:
        spark = batch.sparkSession
        before = load_state(spark, f"{root}/devices", batch_id, FRAME_STATE)
        seen = load_state(spark, f"{root}/seen", batch_id, "device_id string, start bigint, end bigint")
        first = fr.first_deliveries(batch.withColumn(_BUCKET, position_bucket(F.col("seq"))), (_BUCKET,))
        marked = fr.with_form(fr.localize_times(with_late(first, before), devices)).persist(StorageLevel.MEMORY_AND_DISK)
        # Only numbers up to the greatest so far can have been seen.
        known = F.coalesce(F.col("seq") <= F.col("_highest"), F.lit(False))
        lines = marked.where(~known).unionByName(outside_ranges(marked.where(known), seen)).drop("_highest")
        parsed = fr.with_frame_values(fr.with_items(lines.where("not _late"))).drop("_gen")
        # The text is needed only where a line writes no reading.
        parsed = parsed.withColumn("line", F.when(~F.col("ok"), F.col("line"))).persist(StorageLevel.MEMORY_AND_DISK)
        seeds = before.select("device_id", *_place_of_seeds(), F.col("_line_time").alias("received_at"), F.lit(False).alias("ok"), *fr.FIELD_COLUMNS, "_line_time")
        states = ingest.frame_states(parsed, seeds).persist(StorageLevel.MEMORY_AND_DISK)
        ranges = seen.union(runs(lines)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _append_rows(ingest.frame_rows(states), before, offsets, table_path)
            late = lines.where("_late").select(
                "device_id", "seq", "received_at", "line", F.lit("late").alias("reason"), F.lit(None).cast("string").alias("bad_item"))
            append_batch(ingest.frame_rejects(parsed).unionByName(late), rejects_path, batch_id, ["device_id", "seq"])

            kept = [*fr.FIELD_COLUMNS, "_line_time"]
            last = states.groupBy("device_id").agg(F.max_by(F.struct(*kept), "seq").alias("last"), F.coalesce(F.max("idx"), F.lit(0)).alias("new"))
            order = landing_state(batch, before)
            after = last.join(order, "device_id").join(before.select("device_id", "written"), "device_id", "left")
            save_state(merged_ranges(ranges), f"{root}/seen", batch_id)
            save_state(after.select(
                "device_id", "last.*", (F.coalesce("written", F.lit(0)) + F.col("new")).alias("written"), "landed_at", "highest", "highest_before"),
                f"{root}/devices", batch_id)
        finally:
            for df in (ranges, states, parsed, marked):
                df.unpersist()

    return _start(frame_log, table_path, checkpoint, trigger, apply)


# Legacy field logs.

FIELD_STATE = f"device_id string, {_VALUES}, written_at timestamp_ntz, last_seq bigint, written bigint"


def start_stream_field_snapshots(
    field_log: DataFrame, table_path: str, rejects_path: str, checkpoint: str, seconds: float = 1.0,
    trigger: dict | None = None, started_at=None,
) -> StreamingQuery:
    """Emit legacy snapshots continuously into a readings table, at most one per
    ``seconds`` and device; with ``started_at`` the clock starts there.

    A line whose ``seq`` is not above the device's greatest of earlier batches is
    a copy and is dropped; lines with a bad value are quarantined.
    """

    def apply(batch: DataFrame, batch_id: int, root: str, offsets: DataFrame) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        known = load_state(batch.sparkSession, root, batch_id, FIELD_STATE)
        new = batch.select("device_id").distinct().join(known, "device_id", "left_anti")
        before = known.unionByName(new.select("device_id", F.lit(started_at).cast("timestamp_ntz").alias("written_at")), allowMissingColumns=True)
        fresh = batch.join(known.select("device_id", "last_seq"), "device_id", "left").where("last_seq is null or seq > last_seq")
        lines = ingest.first_field_lines(fresh.drop("last_seq")).persist(StorageLevel.MEMORY_AND_DISK)
        # The last written row starts a device's chain of rows; without one, the
        # device's first row does.
        seeds = before.select("device_id", *_place_of_seeds(), F.col("written_at").alias("received_at"), F.col("written_at").isNull().alias("blank"), *fr.FIELD_COLUMNS)
        states = ingest.field_states(lines, seeds).persist(StorageLevel.MEMORY_AND_DISK)
        kept = min_gap_keep(states.where("not blank").drop("blank"), ["device_id"], ["seq"], "received_at", seconds, F.col(_BUCKET), numbered="idx")
        chained = before.select("device_id", F.col("written_at").isNotNull().cast("int").alias("_seeded"))
        kept = kept.join(chained, "device_id").withColumn("idx", F.col("idx") - F.col("_seeded")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _append_rows(ingest.snapshot_rows(kept.where(F.col("seq") > SEED)), before, offsets, table_path)
            append_batch(ingest.field_rejects(lines), rejects_path, batch_id, ["device_id", "seq"])

            last = states.groupBy("device_id").agg(F.max_by(F.struct(*fr.FIELD_COLUMNS), "seq").alias("last"))
            written = kept.groupBy("device_id").agg(F.max_by("received_at", "seq").alias("written_at"), F.max("idx").alias("new"))
            read = lines.groupBy("device_id").agg(F.max("seq").alias("read"))
            after = (last.join(written, "device_id", "left").join(read, "device_id", "left")
                     .join(before.select("device_id", "last_seq", "written"), "device_id", "left"))
            save_state(after.select(
                "device_id", "last.*", "written_at", F.greatest("read", "last_seq").alias("last_seq"),
                (F.coalesce("written", F.lit(0)) + F.coalesce("new", F.lit(0))).alias("written")), root, batch_id)
        finally:
            for df in (kept, states, lines, batch):
                df.unpersist()

    return _start(field_log, table_path, checkpoint, trigger, apply)
