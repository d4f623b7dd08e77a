"""Watering runs: unbroken sequences of readings with the pump on.

Readings are cut into range buckets along their time (see
:func:`glasshouse.operators.sampling.range_buckets`). A reading finds the one
before it in its bucket or, at a bucket's start, in a small summary of earlier
buckets; the number of the run that it belongs to is carried forward the same
way. Runs may therefore cross any number of buckets, and a busy device uses
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasshouse.operators.carry import fill_forward
from glasshouse.operators.sampling import range_buckets


def with_previous(rows: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], cols: Sequence[str], name: str) -> DataFrame:
    """Add ``cols`` of the row before as a struct, null at a key's first row."""
    seen = F.struct(*cols)
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy(*keys, bucket).agg(F.max_by(seen, F.struct(*order)).alias("_end")).select(
        *keys, bucket, F.last("_end").over(earlier).alias("_carry"))
    return (rows.withColumn(name, F.lag(seen).over(within)).join(carry, [*keys, bucket])
            .withColumn(name, F.coalesce(name, "_carry")).drop("_carry"))


def running_sum(rows: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], col: str, name: str) -> DataFrame:
    """Replace ``col`` by ``name``, its sum over the key's rows up to this one."""
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy(*keys, bucket).agg(F.sum(col).alias("_sum")).select(
        *keys, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"))
    return (rows.withColumn(name, F.sum(col).over(within)).join(carry, [*keys, bucket])
            .withColumn(name, F.col(name) + F.col("_carry")).drop(col, "_carry"))


def irrigation_runs(readings: DataFrame, most_minutes: int = 30) -> DataFrame:
    """Every watering run of each device, with the soil at its start and end.

    A run is a longest sequence of readings with ``wpump`` true, in
    ``(created_at, idx)`` order, of which none comes more than ``most_minutes``
    after the one before. ``stopped_at`` is the time of the next reading if it
    comes as soon and has the pump off, else null. Readings without a time or a
    pump state are ignored; copies, equal in ``(device_id, idx)``, count once.
    """
    order = ["created_at", "idx"]
    rows = (readings.where("created_at is not null and wpump is not null").dropDuplicates(["device_id", "idx"])
            .select("device_id", "idx", "created_at", "wpump", "ground1", "ground2"))
    rows = with_previous(range_buckets(rows, ["device_id"], order), ["device_id"], "_bucket", order, ["created_at", "wpump"], "_before")
    follows = F.coalesce(
        F.col("_before.wpump") & (F.col("created_at") <= F.timestamp_add("MINUTE", F.lit(most_minutes), F.col("_before.created_at"))), F.lit(False))
    rows = rows.withColumn("_stops", ~F.col("wpump") & follows).withColumn("first_idx", F.when(F.col("wpump") & ~follows, F.col("idx"))).drop("_before")
    rows = fill_forward(rows, ["device_id"], "_bucket", order, ["first_idx"])
    at = F.struct(*order)
    return rows.where(F.col("wpump") | F.col("_stops")).groupBy("device_id", "first_idx").agg(
        F.min(F.when(F.col("wpump"), F.col("created_at"))).alias("started_at"),
        F.max(F.when(F.col("wpump"), F.col("created_at"))).alias("last_on_at"),
        F.max(F.when(F.col("_stops"), F.col("created_at"))).alias("stopped_at"),
        F.count(F.when(F.col("wpump"), 1)).alias("reading_count"),
        *[pick(c, F.when(F.col("wpump"), at)).alias(f"{c}_{end}")
          for end, pick in (("start", F.min_by), ("end", F.max_by)) for c in ("ground1", "ground2")])
