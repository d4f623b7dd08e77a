"""Replay of the fan rule with other thresholds and a switching margin.

Whether the fan runs after a reading depends on earlier ones only through the last
reading that decided: one that turns it on or off. Decisions are carried forward over
range buckets (see :func:`glasshouse.operators.carry.fill_forward`), all settings in
one pass, so a busy device uses many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.operators.carry import fill_forward
from glasshouse.operators.runs import with_previous
from glasshouse.operators.sampling import range_buckets


def fan_threshold_trial(
    readings: DataFrame,
    humidity_limits: Sequence[float] = (30, 50, 70, 90),
    temperature_limits: Sequence[float] = (25, 30, 35),
    margins: Sequence[float] = (0, 2),
    most_minutes: int = 30,
) -> DataFrame:
    """Running time and switching of each device's fan under every combination of settings.

    The fan starts off. A reading with humidity or temperature at or above its limit
    turns it on, one with both below their limit less the margin turns it off, any
    other leaves it. Null and NaN count as below. ``on_hours`` lets each state last
    until the next reading, at most ``most_minutes``. Readings without a time are
    ignored; copies, equal in ``(device_id, idx)``, count once.
    """
    order = ["created_at", "idx"]
    settings = [tuple(map(float, s)) for s in product(humidity_limits, temperature_limits, margins)]
    low = F.lit(float("-inf"))
    humidity, temperature = (F.coalesce(F.nanvl(c, low), low) for c in ("humidity", "temperature"))
    names = [f"_on{i}" for i in range(len(settings))]

    rows = readings.where("created_at is not null").dropDuplicates(["device_id", "idx"]).select(
        "device_id", "idx", "created_at", humidity.alias("h"), temperature.alias("t"))
    rows = range_buckets(rows, ["device_id"], order).select("device_id", "_bucket", *order, *[
        F.when((F.col("h") >= h) | (F.col("t") >= t), 1).when((F.col("h") < h - m) & (F.col("t") < t - m), 0).alias(name)
        for name, (h, t, m) in zip(names, settings)])
    rows = fill_forward(rows, ["device_id"], "_bucket", order, names, {name: F.lit(0) for name in names})
    rows = rows.select("device_id", "_bucket", *order, F.array(*names).alias("on"))
    rows = with_previous(rows, ["device_id"], "_bucket", order, ["created_at", "on"], "before")

    lasted = F.least(F.timestamp_diff("MICROSECOND", F.col("before.created_at"), F.col("created_at")), F.lit(most_minutes * 60_000_000))
    totals = rows.withColumn("lasted", lasted).groupBy("device_id").agg(F.count("*").alias("reading_count"), *[
        F.struct(F.sum(F.col("on")[i]).alias("on"), F.sum((F.col("on")[i] != F.coalesce(F.col("before.on")[i], F.lit(0))).cast("long")).alias("switched"),
                 F.coalesce(F.sum(F.col("before.on")[i] * F.col("lasted")), F.lit(0)).alias("lasted")).alias(name) for i, name in enumerate(names)])
    return totals.select("device_id", "reading_count", F.inline(F.array(*[
        F.struct(F.lit(h).alias("humidity_limit"), F.lit(t).alias("temperature_limit"), F.lit(m).alias("margin"), F.col(name).alias("found"))
        for name, (h, t, m) in zip(names, settings)]))).select(
            "device_id", "humidity_limit", "temperature_limit", "margin", "reading_count", F.col("found.on").alias("on_count"),
            F.col("found.switched").alias("switch_count"), (F.col("found.lasted") / 3_600_000_000).alias("on_hours"))
