"""Daily climate and soil of whole sites.

Each device's day becomes one small summary, next to the readings; summaries
are then rolled up to sites. Only summaries meet the device registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MEASURES = ("temperature", "humidity", "ground1", "ground2")


def site_climate_daily(readings: DataFrame, legacy: DataFrame, devices: DataFrame) -> DataFrame:
    """Least, mean and greatest measures per site and day over all its nodes.

    ``readings`` are timed by ``created_at`` and count once per ``(device_id,
    idx)``; ``legacy`` ones by ``time``, equal rows once. Every reading weighs the
    same. Null, NaN and infinite values are left out. Devices that the registry
    lacks form one group without a site.
    """
    current = readings.where("created_at is not null").dropDuplicates(["device_id", "idx"])
    old = legacy.where("time is not null").distinct()
    rows = current.select("device_id", F.to_date("created_at").alias("day"), *_MEASURES).union(
        old.select("device_id", F.to_date("time").alias("day"), *_MEASURES))
    valid = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for c in _MEASURES}
    parts = [(c, *part) for c in _MEASURES for part in (("min", F.min), ("max", F.max), ("sum", F.sum), ("n", F.count))]
    nodes = rows.groupBy("device_id", "day").agg(F.count("*").alias("readings"), *[f(valid[c]).alias(f"{c}_{name}") for c, name, f in parts])
    merge = {"min": F.min, "max": F.max, "sum": F.sum, "n": F.sum}
    days = (nodes.join(devices.select("device_id", "site"), "device_id", "left").groupBy("site", "day")
            .agg(F.count("*").alias("node_count"), F.sum("readings").alias("reading_count"),
                 *[merge[name](f"{c}_{name}").alias(f"{c}_{name}") for c, name, _ in parts]))
    mean = lambda c: F.try_divide(F.col(f"{c}_sum").cast("double"), F.col(f"{c}_n")).alias(f"{c}_mean")
    return days.select("site", "day", "node_count", "reading_count", *[x for c in _MEASURES for x in (f"{c}_min", mean(c), f"{c}_max")])
