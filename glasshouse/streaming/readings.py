"""Continuously maintained views of the readings stream: each device's
latest reading, each device's first reading of every closed hour, and
minimum-gap thinning in arrival order."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glasshouse.operators import picks
from glasshouse.operators.carry import position_bucket
from glasshouse.operators.picks import MEASURES
from glasshouse.operators.sampling import min_gap_keep
from glasshouse.streaming.io import append_batch, append_new_rows
from glasshouse.streaming.state import SEED, load_state, save_state

_LATEST_PAYLOAD = [*MEASURES, "sysfan", "wpump", "led"]


# Latest reading per device.

def latest_updates(readings: DataFrame) -> DataFrame:
    """Streaming aggregate of each device's greatest ``(created_at, idx)``
    reading; in update mode a device's row is emitted whenever it changes.
    The state is one row per device."""
    pick = F.max(F.struct("created_at", "idx", *_LATEST_PAYLOAD)).alias("_pick")
    return (
        readings.filter(F.col("created_at").isNotNull())
        .groupBy("device_id")
        .agg(pick)
        .select("device_id", *[F.col(f"_pick.{c}").alias(c) for c in ["created_at", "idx", *_LATEST_PAYLOAD]])
    )


def start_stream_latest(
    readings: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each device's latest reading current. Every micro-batch appends
    the changed devices to ``changes_path`` under its batch id;
    :func:`current_latest` reads the current state from it."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, changes_path, batch_id, ["device_id"])

    return (
        latest_updates(readings)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_latest(spark: SparkSession, changes_path: str) -> DataFrame:
    """Each device's current reading from the change log, flags as 0/1."""
    return picks.latest_by_time(spark.read.parquet(changes_path))


def compact_latest(spark: SparkSession, changes_path: str, dest: str) -> DataFrame:
    """Write each device's latest change (all stored columns) to a new
    folder ``dest``, failing if it exists, so a long change log can be
    replaced by one row per device. Returns the compacted rows."""
    changes = spark.read.parquet(changes_path).drop("batch_id")
    pick = F.max(F.struct("created_at", "idx", *_LATEST_PAYLOAD)).alias("_pick")
    latest = changes.groupBy("device_id").agg(pick).select("device_id", "_pick.*")
    latest.write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


# First reading of every closed hour.

def _event_time(c: Column) -> Column:
    """A zone-less wall time as the instant it would be in UTC, computed
    without the session time zone, so hour windows follow the wall clock."""
    text = F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    return F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")


def hourly_firsts(readings: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Each device's first reading (least ``(created_at, idx)``) of every
    clock hour, emitted in append mode once the watermark (greatest
    ``created_at`` seen minus ``lateness``) passes the hour's end. Rows for
    an hour already emitted are dropped as late."""
    pick = F.min(F.struct("created_at", "idx", *MEASURES)).alias("_pick")
    hour_start = F.make_timestamp_ntz(
        F.year("_pick.created_at"), F.month("_pick.created_at"), F.dayofmonth("_pick.created_at"),
        F.hour("_pick.created_at"), F.lit(0), F.lit(0),
    )
    return (
        readings.filter(F.col("created_at").isNotNull())
        .withColumn("_event", _event_time(F.col("created_at")))
        .withWatermark("_event", lateness)
        .groupBy("device_id", F.window("_event", "1 hour"))
        .agg(pick)
        .select(
            "device_id",
            hour_start.alias("window_start"),
            F.timestamp_add("HOUR", F.lit(1), hour_start).alias("window_end"),
            F.col("_pick.idx").alias("idx"),
            *[F.col(f"_pick.{m}").alias(m) for m in MEASURES],
            F.col("_pick.created_at").alias("created_at"),
        )
    )


def start_stream_hourly(
    readings: DataFrame, dest: str, checkpoint: str, lateness: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Append each closed hour's first reading per device to ``dest`` once."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("hour_date", F.to_date("window_start")).persist()
        append_new_rows(rows, dest, ["device_id", "window_start", "hour_date"], "hour_date")
        rows.unpersist()

    return (
        hourly_firsts(readings, lateness)
        .writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# Minimum-gap thinning in arrival order.

_GAP_STATE = "device_id string, kept_at timestamp_ntz, last_idx bigint"


def start_stream_min_gap(
    readings: DataFrame,
    dest: str,
    checkpoint: str,
    seconds: float = 10.0,
    trigger: dict | None = None,
    started_at=None,
) -> StreamingQuery:
    """Append readings at least ``seconds`` after the last kept one to ``dest``,
    per device in ``idx`` order.

    The last kept time and the greatest ``idx`` of each device are a table
    beside the checkpoint, so copies that come later are ignored and batch cuts
    change nothing. With ``started_at`` (a datetime), the clock starts there: a
    device's first reading is kept only once ``seconds`` have passed since then.
    """
    root = f"{checkpoint.rstrip('/')}-state"

    def sink(batch: DataFrame, batch_id: int) -> None:
        known = load_state(batch.sparkSession, root, batch_id, _GAP_STATE)
        rows = (batch.groupBy("device_id", "idx").agg(F.min("created_at").alias("created_at"))
                .join(known.select("device_id", "last_idx"), "device_id", "left")
                .where("last_idx is null or idx > last_idx").drop("last_idx").persist(StorageLevel.MEMORY_AND_DISK))
        new = rows.select("device_id").distinct().join(known, "device_id", "left_anti")
        before = known.unionByName(new.select("device_id", F.lit(started_at).cast("timestamp_ntz").alias("kept_at")), allowMissingColumns=True)
        # A device's last kept reading starts its chain.
        seeds = before.select("device_id", F.lit(SEED).alias("idx"), F.col("kept_at").alias("created_at"))
        kept = min_gap_keep(rows.unionByName(seeds).where("created_at is not null"), ["device_id"], ["idx"], "created_at", seconds,
                            position_bucket(F.col("idx"))).persist(StorageLevel.MEMORY_AND_DISK)
        append_batch(kept.where(F.col("idx") > SEED).select("device_id", "idx", "created_at"), dest, batch_id, ["device_id", "idx"])
        last = kept.groupBy("device_id").agg(F.max_by("created_at", "idx").alias("kept_at"))
        read = rows.groupBy("device_id").agg(F.max("idx").alias("read"))
        after = before.drop("kept_at").join(last, "device_id", "left").join(read, "device_id", "left")
        save_state(after.select("device_id", "kept_at", F.greatest("read", "last_idx").alias("last_idx")), root, batch_id)
        kept.unpersist()
        rows.unpersist()

    return (readings.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
