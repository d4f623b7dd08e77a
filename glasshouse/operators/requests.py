"""Checking and resolving tables of report requests.

A request names a report kind and its period. Checks run in a fixed order
and the first failure becomes ``reject_reason``; rejected requests are kept
with their reason rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions import calendar as cal
from glasshouse.functions.text import strip_ws

KINDS = ("latest", "first100", "hourly", "week", "month")
_DAY_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def request_day(day: Column) -> Column:
    """Date of ``yyyy-M-d`` text (month and day may be unpadded) from
    1900-01-01 to 9999-12-31; null for any other text or an impossible date."""
    y = F.regexp_extract(day, _DAY_TEXT, 1).try_cast("int")
    m = F.regexp_extract(day, _DAY_TEXT, 2).try_cast("int")
    d = F.regexp_extract(day, _DAY_TEXT, 3).try_cast("int")
    month_start = cal.safe_month_start(y, m)
    ok = day.rlike(_DAY_TEXT) & month_start.isNotNull() & d.between(F.lit(1), cal.month_length(month_start))
    return F.when(ok, F.make_date(y, m, d))


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``kind_norm``, ``ok``, ``reject_reason``, its
    resolved period (``period_start``, ``period_days``) and ``device_id``."""
    kind = F.lower(strip_ws(F.col("kind")))
    year, month, week = F.col("year"), F.col("month"), F.col("week")
    year_ok = F.coalesce(year.between(cal.MIN_YEAR, cal.MAX_YEAR), F.lit(False))
    month_ok = F.coalesce(month.between(1, 12), F.lit(False))
    week_ok = F.coalesce(week.between(1, 5), F.lit(False))
    month_start = cal.safe_month_start(year, month)
    week_start = cal.nth_monday(month_start, week)
    day = request_day(F.col("day"))
    is_period = F.col("kind_norm").isin("week", "month")
    reason = (
        F.when(~F.col("kind_norm").isin(*KINDS), "kind")
        .when((F.col("kind_norm") == "hourly") & day.isNull(), "day")
        .when(is_period & ~year_ok, "year")
        .when(is_period & ~month_ok, "month")
        .when((F.col("kind_norm") == "week") & ~week_ok, "week")
        .when((F.col("kind_norm") == "week") & week_start.isNull(), "no_such_week")
    )
    start = (
        F.when(F.col("kind_norm") == "hourly", day)
        .when(F.col("kind_norm") == "week", week_start)
        .when(F.col("kind_norm") == "month", cal.first_monday(month_start))
    )
    days = (
        F.when(F.col("kind_norm") == "hourly", F.lit(1))
        .when(F.col("kind_norm") == "week", F.lit(7))
        .when(F.col("kind_norm") == "month", cal.month_length(month_start))
    )
    return (
        requests.withColumn("kind_norm", kind)
        .withColumn("reject_reason", reason)
        .select(
            "request_id",
            "kind_norm",
            F.col("reject_reason").isNull().alias("ok"),
            "reject_reason",
            F.when(F.col("reject_reason").isNull(), start).alias("period_start"),
            F.when(F.col("reject_reason").isNull(), days).cast("int").alias("period_days"),
            "device_id",
        )
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``kind_norm``, ``ok``, ``reject_reason`` and its
    resolved period (``period_start``, ``period_days``)."""
    return resolve_requests(requests).drop("device_id")


def week_dates(requests: DataFrame) -> DataFrame:
    """The seven dates (``yyyy-MM-dd`` text) of each requested week, or seven
    nulls when the week does not exist."""
    start = cal.week_start(F.col("year"), F.col("month"), F.col("week"))
    return (
        requests.filter(F.lower(strip_ws(F.col("kind"))) == "week")
        .select("request_id", start.alias("start"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("position"))
        .select(
            "request_id",
            F.col("position").cast("int").alias("position"),
            F.date_format(F.date_add("start", F.col("position")), "yyyy-MM-dd").alias("created_at"),
        )
    )
