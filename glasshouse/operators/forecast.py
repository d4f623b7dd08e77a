"""Soil forecasts for irrigation planning.

Readings are summed up per device and day first; everything after works on these
small summaries. The forecast of a sensor is a mean of its past values that weighs
older days less, or simply its last value: whichever would have been closest over
the weeks before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENSORS = ("ground1", "ground2")
#: Days after which a day's readings weigh half as much, one candidate each.
HALF_LIVES = (90, 30, 14, 7, 3, 1)


def soil_forecast(readings: DataFrame, first_day: dt.date, days: int = 7, trials: int = 8) -> DataFrame:
    """Expected and measured daily mean of each soil sensor from ``first_day`` on.

    Only readings before ``first_day`` influence ``forecast``, which lies between 1
    and 1024. Sensors without a value by then are left out. ``actual`` is null on
    days without a value. Readings without a time are ignored; copies, equal in
    ``(device_id, idx)``, count once.

    Every candidate is tried on the ``trials`` periods of ``days`` days before
    ``first_day``, each time with what was known by then; the sensor's forecast is
    the one with the least sum of absolute errors. A sensor too young for a trial
    gets the mean with the longest half-life.
    """
    start, at = F.lit(first_day), F.struct("created_at", "idx")
    rows = readings.where(F.col("created_at") < F.lit(first_day + dt.timedelta(days=days)).cast("timestamp_ntz"))
    daily = rows.dropDuplicates(["device_id", "idx"]).groupBy("device_id", F.to_date("created_at").alias("day")).agg(
        *[F.struct(F.lit(s).alias("sensor"), F.sum(s).alias("total"), F.count(s).alias("n"),
                   F.max_by(s, F.when(F.col(s).isNotNull(), at)).alias("last")).alias(s) for s in SENSORS])
    known = daily.select("device_id", "day", F.inline(F.array(*SENSORS))).where("n > 0")

    tried = known.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(trials))))
    age = F.datediff(F.date_sub(start, F.col("trial") * days), "day")  # days before the trial's first day
    past = F.col("age") > 0

    def mean(half_life: int):
        weight = F.when(past, F.pow(F.lit(0.5), F.least(F.col("age") / half_life, F.lit(1000.0))))  # never down to 0
        return F.sum(weight * F.col("total")) / F.sum(weight * F.col("n"))

    tried = tried.withColumn("age", age).where(F.col("age") > -days).groupBy("device_id", "sensor", "trial").agg(
        F.array(*[mean(h) for h in HALF_LIVES], F.max_by("last", F.when(past, F.col("day"))).cast("double")).alias("guesses"),
        F.collect_list(F.when(~past, F.struct("day", (F.col("total") / F.col("n")).alias("mean")))).alias("measured"))

    def error(i: int):
        return F.aggregate("measured", F.lit(0.0), lambda total, m: total + F.abs(m["mean"] - F.col("guesses")[i]))

    now = F.col("trial") == 0
    best = tried.groupBy("device_id", "sensor").agg(
        F.array(*[F.sum(F.when(~now, error(i))) for i in range(len(HALF_LIVES) + 1)]).alias("errors"),
        F.max(F.when(now, F.col("guesses"))).alias("guesses"),
        F.first(F.when(now, F.map_from_entries("measured")), ignorenulls=True).alias("measured"))
    choice = F.coalesce(F.array_position("errors", F.array_min("errors")), F.lit(1)).cast("int")
    return (best.where(F.col("guesses")[0].isNotNull())
            .select("device_id", "sensor", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day"),
                    F.least(F.greatest(F.element_at("guesses", choice), F.lit(1.0)), F.lit(1024.0)).alias("forecast"), "measured")
            .withColumn("actual", F.try_element_at("measured", F.col("day"))).drop("measured"))
