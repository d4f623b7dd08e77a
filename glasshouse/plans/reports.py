"""The five reports and their precomputed bulk forms.

Every report is per device: the device list is taken from the whole
readings table before any date filter, so a device that was silent for the
period still gets its gap rows. Single-period reports prune to the dates
they need (``reading_date`` is the partition column, and the exact
``created_at`` range is pushed to the Parquet reader), pick one reading per
slot with a partially-aggregated ``min`` of a struct, and left-join the
winners to a calendar spine built by ``explode(sequence(...))`` on the
device list, so no cross join is planned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions import calendar as cal
from glasshouse.operators import picks
from glasshouse.operators.carry import position_bucket
from glasshouse.operators.requests import resolve_requests
from glasshouse.operators.picks import DEVICE, MEASURES
from glasshouse.plans.periods import month_period, parse_day, week_period
from glasshouse.sources.tables import read_table


def device_list(readings: DataFrame, keys: Sequence[str] = DEVICE, devices: DataFrame | None = None) -> DataFrame:
    """The devices a report covers: ``devices`` when given (for example a
    maintained device registry, which spares a scan of the key column of a
    very large table), else the distinct keys of the whole readings table,
    taken before any date filter."""
    if devices is not None:
        return devices.select(*keys).distinct()
    return readings.select(*keys).distinct()


def _day_range_filter(
    readings: DataFrame, start: dt.date, days: int, prune_partitions: bool = False
) -> DataFrame:
    """Rows whose ``created_at`` falls in ``[start, start + days)``.

    The timestamp range decides and reaches Parquet as a pushed filter, so
    row groups outside it are skipped by their statistics. With
    ``prune_partitions`` the same range is also put on ``reading_date``,
    which skips whole partition folders; use it only for tables whose
    ``reading_date`` is always ``date(created_at)``, as the writers of this
    library guarantee, since a foreign table may carry stale or null
    partition values.
    """
    end = start + dt.timedelta(days=days)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    cond = (F.col("created_at") >= lo) & (F.col("created_at") < hi)
    if prune_partitions:
        cond = cond & F.col("reading_date").between(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    return readings.filter(cond)


def filter_day(readings: DataFrame, day: str | dt.date, prune_partitions: bool = False) -> DataFrame:
    """Readings of one calendar day (``yyyy-M-d`` text or a date)."""
    return _day_range_filter(readings, parse_day(day), 1, prune_partitions)


def filter_date_range(
    readings: DataFrame, start: str | dt.date, days: int, prune_partitions: bool = False
) -> DataFrame:
    """Readings of ``days`` whole days from ``start``."""
    if days < 1:
        raise ValueError("days must be >= 1")
    return _day_range_filter(readings, parse_day(start), days, prune_partitions)


def _hour_slot(hour: Column) -> Column:
    return F.format_string("%02d", hour)


def hourly_report(
    readings: DataFrame,
    day: str | dt.date,
    keys: Sequence[str] = DEVICE,
    prune_partitions: bool = False,
    devices: DataFrame | None = None,
) -> DataFrame:
    """For one day, each device's first reading in every hour, 24 slots each.

    A slot's reading is the device's row with the least ``(created_at, idx)``
    in that hour; an hour without readings keeps its row with null measures
    and a null ``Created_at``.
    """
    d = parse_day(day)
    winners = picks.first_per_group(
        _day_range_filter(readings, d, 1, prune_partitions), {"hour": F.hour("created_at")}, MEASURES, keys
    )
    spine = device_list(readings, keys, devices).select(
        *keys, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    return (
        spine.join(winners, [*keys, "hour"], "left")
        .select(
            *keys,
            _hour_slot(F.col("hour")).alias("Hour_slot"),
            F.col("temperature").alias("Hourly_temperature"),
            F.col("humidity").alias("Hourly_humidity"),
            F.col("ground1").alias("Hourly_ground1"),
            F.col("ground2").alias("Hourly_ground2"),
            F.col("created_at").alias("Created_at"),
        )
        .orderBy(*keys, "Hour_slot")
    )


def hour_spine(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """24 rows per date, with ``hour`` 0 to 23 and ``Hour_slot`` ``"00"`` to ``"23"``."""
    return dates.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).withColumn(
        "Hour_slot", _hour_slot(F.col("hour"))
    )


def day_spine_rows(periods: DataFrame, start_col: str = "start", days_col: str = "days") -> DataFrame:
    """``days`` consecutive dates (column ``day``) from each period's
    ``start``; periods with fewer than one day give no rows."""
    valid = periods.filter(F.col(days_col) >= 1)
    return valid.select("*", F.explode(cal.day_spine(F.col(start_col), F.col(days_col))).alias("day"))


def _date_bounds(readings: DataFrame) -> tuple[Column, Column]:
    """Least and greatest ``date(created_at)`` as scalar subqueries."""
    bounds = readings.select(F.to_date("created_at").alias("d"))
    return bounds.select(F.min("d")).scalar(), bounds.select(F.max("d")).scalar()


def hourly_reports_all_days(readings: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """The hourly report for every device and every day from the least to
    the greatest ``date(created_at)``, gaps included (devices x days x 24)."""
    lo, hi = _date_bounds(readings)
    winners = picks.first_per_group(
        readings,
        {"day": F.to_date("created_at"), "hour": F.hour("created_at")},
        MEASURES,
        keys,
    )
    spine = (
        device_list(readings, keys)
        .select(*keys, F.explode(F.sequence(lo, hi)).alias("day"))
        .select(*keys, "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    )
    return spine.join(winners, [*keys, "day", "hour"], "left").select(
        *keys,
        "day",
        _hour_slot(F.col("hour")).alias("Hour_slot"),
        F.col("temperature").alias("Hourly_temperature"),
        F.col("humidity").alias("Hourly_humidity"),
        F.col("ground1").alias("Hourly_ground1"),
        F.col("ground2").alias("Hourly_ground2"),
        F.col("created_at").alias("Created_at"),
    )


def hourly_coverage_daily(readings: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Per device and day (every day from the least to the greatest reading
    date, gaps included), how many of the 24 hours have at least one
    reading: 0 marks a silent day."""
    lo, hi = _date_bounds(readings)
    hours = (
        readings.filter(F.col("created_at").isNotNull())
        .groupBy(*keys, F.to_date("created_at").alias("day"))
        .agg(F.countDistinct(F.hour("created_at")).alias("hours_covered"))
    )
    spine = device_list(readings, keys).select(*keys, F.explode(F.sequence(lo, hi)).alias("day"))
    return spine.join(hours, [*keys, "day"], "left").select(
        *keys, "day", F.coalesce(F.col("hours_covered"), F.lit(0)).cast("int").alias("hours_covered")
    )


def run_hourly_coverage_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Hours with readings per device and day."""
    return hourly_coverage_daily(read_table(spark, tables, "readings"))


def _fill_days(spine: DataFrame, daily: DataFrame, on: Sequence[str], out: Sequence[str]) -> DataFrame:
    """Left-join daily picks to a day spine; an empty day gets null measures
    and its own midnight as ``created_at``."""
    return spine.join(daily, list(on), "left").select(
        *out,
        *MEASURES,
        F.coalesce(F.col("created_at"), F.col("day").cast("timestamp_ntz")).alias("created_at"),
    )


def period_report(
    readings: DataFrame,
    start: dt.date,
    days: int,
    keys: Sequence[str] = DEVICE,
    prune_partitions: bool = False,
    devices: DataFrame | None = None,
) -> DataFrame:
    """Each device's first reading of each of ``days`` days from ``start``,
    with empty days filled (null measures, midnight ``created_at``)."""
    if days < 1:
        raise ValueError("days must be >= 1")
    daily = picks.daily_first(_day_range_filter(readings, start, days, prune_partitions), keys).drop("idx")
    end = start + dt.timedelta(days=days - 1)
    spine = device_list(readings, keys, devices).select(
        *keys, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    return _fill_days(spine, daily, [*keys, "day"], [*keys, "day"]).orderBy(*keys, "day")


def weekly_report(
    readings: DataFrame, year: int, month: int, week: int, keys: Sequence[str] = DEVICE, **options
) -> DataFrame:
    """Week ``week`` of (year, month), Monday to Sunday, one reading per day.

    Raises ``ValueError`` when the month has no such week. ``options`` are
    passed to :func:`period_report` (``prune_partitions``, ``devices``).
    """
    start, days = week_period(year, month, week)
    return period_report(readings, start, days, keys, **options)


def monthly_report(
    readings: DataFrame,
    year: int,
    month: int,
    anchor: str = "first_monday",
    keys: Sequence[str] = DEVICE,
    **options,
) -> DataFrame:
    """A month's report: from its first Monday (or, with ``anchor="calendar"``,
    its first day) for as many days as the month has. ``options`` are passed
    to :func:`period_report` (``prune_partitions``, ``devices``)."""
    start, days = month_period(year, month, anchor)
    return period_report(readings, start, days, keys, **options)


def _month_starts(readings: DataFrame) -> Column:
    """Array of the first days of every month the readings cover."""
    lo, hi = _date_bounds(readings)
    return F.sequence(F.trunc(lo, "MM"), F.trunc(hi, "MM"), F.expr("INTERVAL 1 MONTH"))


def _device_months(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per device and covered month, with the month's first day ``m``."""
    return device_list(readings, keys).select(*keys, F.explode(_month_starts(readings)).alias("m"))


def weekly_reports_all_weeks(readings: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """The weekly report for every device and every week (1 to 5) that
    exists in each month the readings cover. A date may appear under two
    months' weeks."""
    spine = (
        _device_months(readings, keys)
        .select(*keys, "m", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("week"))
        .withColumn("start", cal.nth_monday(F.col("m"), F.col("week")))
        .filter(F.col("start").isNotNull())
        .select(
            *keys,
            F.year("m").alias("year"),
            F.month("m").alias("month"),
            "week",
            F.explode(cal.day_spine(F.col("start"), F.lit(7))).alias("day"),
        )
    )
    daily = picks.daily_first(readings, keys).drop("idx")
    return _fill_days(spine, daily, [*keys, "day"], [*keys, "year", "month", "week", "day"])


def monthly_reports_all_months(readings: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """The first-Monday monthly report for every device and month the
    readings cover. Periods overlap the next month, so a date can appear
    twice."""
    spine = _device_months(readings, keys).select(
        *keys,
        F.year("m").alias("year"),
        F.month("m").alias("month"),
        F.explode(cal.day_spine(cal.first_monday(F.col("m")), cal.month_length(F.col("m")))).alias("day"),
    )
    daily = picks.daily_first(readings, keys).drop("idx")
    return _fill_days(spine, daily, [*keys, "day"], [*keys, "year", "month", "day"])


# Jobs over a folder of tables: each reads what it needs and returns the result.

def run_hourly_report(spark: SparkSession, tables: str, day: str = "2024-05-16") -> DataFrame:
    """Hourly report for one day over every device."""
    return hourly_report(read_table(spark, tables, "readings"), day)


def run_hourly_reports_all_days(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly reports for every device and day the readings cover."""
    return hourly_reports_all_days(read_table(spark, tables, "readings"))


def run_weekly_report(spark: SparkSession, tables: str, year: int = 2024, month: int = 5, week: int = 1) -> DataFrame:
    """Weekly report for one requested week over every device."""
    return weekly_report(read_table(spark, tables, "readings"), year, month, week)


def run_monthly_report(spark: SparkSession, tables: str, year: int = 2024, month: int = 5) -> DataFrame:
    """First-Monday monthly report for one month over every device."""
    return monthly_report(read_table(spark, tables, "readings"), year, month)


def run_monthly_report_calendar(spark: SparkSession, tables: str, year: int = 2024, month: int = 5) -> DataFrame:
    """Calendar-month report for one month over every device."""
    return monthly_report(read_table(spark, tables, "readings"), year, month, anchor="calendar")


def run_weekly_reports_all_weeks(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly reports for every device and existing week of the covered months."""
    return weekly_reports_all_weeks(read_table(spark, tables, "readings"))


def run_monthly_reports_all_months(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly reports for every device and covered month."""
    return monthly_reports_all_months(read_table(spark, tables, "readings"))


def run_daily_first_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's first reading of every day with readings."""
    return picks.daily_first(read_table(spark, tables, "readings"))


def run_last_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's last-arrived reading of every day."""
    return picks.last_per_day(read_table(spark, tables, "readings"))


def run_latest_by_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's most recent reading by reading time."""
    return picks.latest_by_time(read_table(spark, tables, "readings"))


def run_latest_by_idx(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's last-arrived reading by arrival number."""
    return picks.latest_by_idx(read_table(spark, tables, "readings"))


def run_first_n_readings(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """Each device's first ``n`` readings by arrival number, numbered from 0."""
    return picks.top_n_by_idx(read_table(spark, tables, "readings"), n)


def run_newest_n_readings(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """Each device's newest ``n`` readings by arrival number, newest first."""
    return picks.top_n_by_idx(read_table(spark, tables, "readings"), n, newest=True)


# Bulk answers to a table of report requests.

FAN_OUT_SALTS = 64
FAN_OUT_PARTS = 1024


def _every_device(requests: DataFrame, devices: DataFrame, salts: int = FAN_OUT_SALTS) -> DataFrame:
    """Pair each request with every device, as an equi-join on a device bucket.

    Each request is repeated once per bucket and each device lands in one
    bucket, so the pairs are produced by a distributed hash join with no
    nested-loop plan; the number of pairs equals the number of report
    rows the requests ask for, nothing more.
    """
    buckets = devices.withColumn("_bucket", F.pmod(F.xxhash64("device_id"), F.lit(salts)))
    return (
        requests.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        .join(buckets, "_bucket")
        .drop("_bucket")
    )


_ANSWER_COLUMNS = [
    "request_id", "device_id", "slot", "temperature", "humidity", "ground1", "ground2",
    "created_at", "sysfan", "wpump", "led",
]


def report_rows(valid: DataFrame, readings: DataFrame, prune_partitions: bool = False) -> DataFrame:
    """Rows of every report that some resolved request asks for, each report
    once however many requests ask for it.

    A report is named by ``kind_norm``, ``period_start``, ``device_id`` and
    ``_every``, which tells reports over every device from those for a named
    device.

    Hourly, weekly and monthly reports share one slot spine and one
    aggregate: readings are semi-joined to the days some request asks for,
    and a single grouping-sets aggregate picks both each hour's and each
    day's first reading. With ``prune_partitions`` the semi-join is on
    ``reading_date`` too, so only the requested partitions are read.
    """
    asked = valid.select("device_id", "kind_norm", "period_start", "period_days").distinct()
    scoped = asked.filter(F.col("device_id").isNotNull()).withColumn("_every", F.lit(False)).unionByName(
        _every_device(asked.filter(F.col("device_id").isNull()).drop("device_id"), device_list(readings))
        .withColumn("_every", F.lit(True))
    )
    none_int = F.lit(None).cast("int")

    # Rows of the per-device reports, keyed by kind: one join serves both.
    latest = picks.latest_by_time(readings).select(
        "device_id", F.lit("latest").alias("kind_norm"), F.lit(0).alias("slot"),
        F.col("latest_temperature").alias("temperature"), F.col("latest_humidity").alias("humidity"),
        F.col("latest_ground1").alias("ground1"), F.col("latest_ground2").alias("ground2"),
        "created_at", F.col("latest_sysfan").alias("sysfan"), F.col("latest_wpump").alias("wpump"),
        F.col("latest_led").alias("led"),
    )
    first = picks.top_n_by_idx(readings, 100).select(
        "device_id", F.lit("first100").alias("kind_norm"), F.col("index").alias("slot"),
        F.col("Date_temperature").alias("temperature"), F.col("Date_humidity").alias("humidity"),
        F.col("Date_ground1").alias("ground1"), F.col("Date_ground2").alias("ground2"),
        F.col("Created_at").alias("created_at"), none_int.alias("sysfan"), none_int.alias("wpump"),
        none_int.alias("led"),
    )
    per_device = (
        scoped.filter(F.col("kind_norm").isin("latest", "first100"))
        .select("device_id", "kind_norm", "period_start", "_every")
        .join(latest.unionByName(first), ["device_id", "kind_norm"])
    )

    hourly = F.col("kind_norm") == "hourly"
    spine = (
        scoped.filter(F.col("kind_norm").isin("hourly", "week", "month"))
        .select(
            "device_id", "kind_norm", "period_start", "_every",
            F.explode(
                F.sequence(F.lit(0), F.when(hourly, F.lit(23)).otherwise(F.col("period_days") - 1))
            ).alias("slot"),
        )
        .select(
            "device_id", "kind_norm", "period_start", "_every", "slot",
            F.when(hourly, F.col("period_start")).otherwise(F.date_add("period_start", F.col("slot"))).alias("day"),
            F.when(hourly, F.col("slot")).otherwise(F.lit(-1)).alias("hour"),
        )
    )
    # The days don't depend on devices, so they come from the requests alone.
    wanted = (
        valid.filter(F.col("kind_norm").isin("hourly", "week", "month"))
        .select("period_start", F.when(hourly, F.lit(1)).otherwise(F.col("period_days")).alias("days")).distinct()
        .select(F.explode(F.sequence("period_start", F.date_add("period_start", F.col("days") - 1))).alias("_day"))
        .distinct()
    )
    day_of = F.to_date("created_at")
    cond = day_of == F.col("_day")
    if prune_partitions:
        cond = cond & (F.col("reading_date") == F.col("_day"))
    asked = readings.filter(F.col("created_at").isNotNull()).join(wanted, cond, "left_semi")
    pick = F.min(F.struct("created_at", "idx", *MEASURES)).alias("_pick")
    slot_picks = (
        asked.withColumn("day", day_of)
        .withColumn("hour", F.hour("created_at"))
        .groupingSets([["device_id", "day", "hour"], ["device_id", "day"]], "device_id", "day", "hour")
        .agg(pick)
        .select("device_id", "day", F.coalesce("hour", F.lit(-1)).alias("hour"), "_pick")
    )
    slots = (
        spine.join(slot_picks, ["device_id", "day", "hour"], "left")
        .select(
            "device_id", "kind_norm", "period_start", "_every", "slot",
            *[F.col(f"_pick.{m}").alias(m) for m in MEASURES],
            F.when(hourly, F.col("_pick.created_at"))
            .otherwise(F.coalesce(F.col("_pick.created_at"), F.col("day").cast("timestamp_ntz")))
            .alias("created_at"),
            none_int.alias("sysfan"), none_int.alias("wpump"), none_int.alias("led"),
        )
    )
    return per_device.unionByName(slots).withColumn("slot", F.col("slot").cast("int"))


def answer_requests(requests: DataFrame, readings: DataFrame, prune_partitions: bool = False) -> DataFrame:
    """Rows of every valid request's report, for its device or every device.

    ``latest`` gives one row as :func:`picks.latest_by_time`, ``first100``
    the rows of :func:`picks.top_n_by_idx`, ``hourly`` 24 slots, ``week`` 7
    days and ``month`` the month's length in days from its first Monday.
    ``slot`` numbers the rows of one report from 0.

    Each report is built once (:func:`report_rows`) and meets the requests for
    it as lists of their ids, so a row for each request is made only at the
    very end, where nothing is shuffled any more. The rows of a report over
    every device are spread over ``FAN_OUT_PARTS`` keys.
    """
    valid = resolve_requests(requests).filter("ok").drop("ok", "reject_reason")
    rows = report_rows(valid, readings, prune_partitions)
    no_device, no_part = F.lit(""), F.lit(-1)
    report = ["_device", "_part", "kind_norm", "_period"]
    period = F.coalesce(F.unix_date("period_start"), F.lit(0)).alias("_period")

    every = F.col("device_id").isNull()
    parts = F.when(every, F.sequence(F.lit(0), F.lit(FAN_OUT_PARTS - 1))).otherwise(F.array(no_part))
    no_ids = F.array_repeat(F.lit(None).cast("long"), F.count_if(F.col("request_id").isNull()).cast("int"))
    askers = (
        valid.groupBy("device_id", "kind_norm", period, position_bucket(F.col("request_id")).alias("_block"))
        .agg(F.concat(F.collect_list("request_id"), no_ids).alias("_ids"))
        .select(F.coalesce("device_id", no_device).alias("_device"), F.explode(parts).alias("_part"), "kind_norm", "_period", "_ids")
    )
    part = F.pmod(F.xxhash64("device_id", "slot"), F.lit(FAN_OUT_PARTS)).cast("int")
    # As many tasks as set, however few bytes they read: each writes many rows.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("_device", F.when(F.col("_every"), no_device).otherwise(F.col("device_id")))
        .withColumn("_part", F.when(F.col("_every"), part).otherwise(no_part))
        .withColumn("_period", period)
        .drop("_every", "period_start")
        .repartition(tasks, *report)
        .join(askers.repartition(tasks, *report).hint("merge"), report)
        .withColumn("request_id", F.explode("_ids"))
        .select(*_ANSWER_COLUMNS)
    )


def run_answer_report_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Answer the request table in bulk against the readings."""
    return answer_requests(read_table(spark, tables, "report_requests"), read_table(spark, tables, "readings"))


def legacy_hourly_report(readings: DataFrame) -> DataFrame:
    """Hourly report over the legacy readings, for every node and day.

    Days run from the first to the last date with a reading. A slot shows the
    node's earliest reading of that hour; of several at one time, the one with
    the least (ground1, ground2, humidity, temperature), nulls last. Every node
    and day has all 24 slots, without values where the hour has no reading.
    """
    first, last = readings.agg(F.min(F.to_date("time")), F.max(F.to_date("time"))).first()
    measures = ("ground1", "ground2", "humidity", "temperature")
    order = [part for m in measures for part in (F.col(m).isNull().alias(f"no_{m}"), F.col(m))]
    slot = F.lpad(F.hour("time").cast("string"), 2, "0")
    picked = (readings.filter(F.col("time").isNotNull())
              .groupBy("device_id", F.to_date("time").alias("day"), slot.alias("Hour_slot"))
              .agg(F.min(F.struct("time", *order)).alias("r")))
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    spine = (readings.select("device_id").distinct().select("device_id", F.explode(days).alias("day"))
             .select("device_id", "day", F.explode(F.array(*[F.lit(f"{h:02d}") for h in range(24)])).alias("Hour_slot")))
    return spine.join(picked, ["device_id", "day", "Hour_slot"], "left").select(
        "device_id", "day", "Hour_slot", F.col("r.temperature").alias("Hourly_temperature"),
        F.col("r.humidity").alias("Hourly_humidity"), F.col("r.ground1").alias("Hourly_ground1"),
        F.col("r.ground2").alias("Hourly_ground2"), F.col("r.time").alias("Created_at"))


def run_legacy_hourly_report(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly reports for every legacy node and day."""
    return legacy_hourly_report(read_table(spark, tables, "legacy_readings"))
