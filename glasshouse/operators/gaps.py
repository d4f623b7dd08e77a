"""Outage report: silences between consecutive readings of a device.

Rows are cut into range buckets along ``(created_at, idx)`` per device (see
:func:`glasshouse.operators.sampling.range_buckets`); the previous reading
of each row is found within its bucket with ``lag``, and the first row of a
bucket takes the last reading time of the device's earlier buckets from a
small per-bucket summary, so no task holds more than one bucket however
busy the device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasshouse.operators.sampling import range_buckets


def reading_gaps(readings: DataFrame, min_gap_seconds: int = 1800) -> DataFrame:
    """Every interval between consecutive readings of a device (in
    ``(created_at, idx)`` order, rows without ``created_at`` ignored) that is
    longer than ``min_gap_seconds``: ``gap_start``, ``gap_end`` and
    ``gap_seconds``. Copies of a reading share its time and open no gap."""
    timed = readings.filter(F.col("created_at").isNotNull()).select("device_id", "idx", "created_at")
    rows = range_buckets(timed, ["device_id"], ["created_at", "idx"]).withColumnRenamed("_bucket", "_day")
    within = Window.partitionBy("device_id", "_day").orderBy("created_at", "idx")
    local = rows.withColumn("_prev", F.lag("created_at").over(within))
    earlier = Window.partitionBy("device_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rows.groupBy("device_id", "_day")
        .agg(F.max("created_at").alias("_last"))
        .select("device_id", "_day", F.max("_last").over(earlier).alias("_carry"))
    )
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    gap = F.timestamp_diff("SECOND", prev, F.col("created_at"))
    return (
        local.join(carry, ["device_id", "_day"], "left")
        .filter(prev.isNotNull() & (gap > F.lit(min_gap_seconds)))
        .select(
            "device_id",
            prev.alias("gap_start"),
            F.col("created_at").alias("gap_end"),
            gap.cast("long").alias("gap_seconds"),
        )
    )
