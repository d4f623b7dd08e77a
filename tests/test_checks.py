"""Rule checks, completeness filters and request handling against their
reference SQL, plus hand-derived rule cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from glasshouse.operators import requests as req
from glasshouse.operators import rules
from glasshouse.plans import checks, reports
from glasshouse.sql import reference_sql
from tests.compare import assert_same
from tests.conftest import duck

JOBS = {
    "fan_rule_check": checks.run_fan_rule_check,
    "pump_rule_check": checks.run_pump_rule_check,
    "invert_soil": checks.run_invert_soil,
    "actuator_mismatch_daily": checks.run_actuator_mismatch_daily,
    "actuator_duty_daily": checks.run_actuator_duty_daily,
    "reading_gaps": checks.run_reading_gaps,
    "require_complete_readings": checks.run_require_complete_readings,
    "purge_legacy_nulls": checks.run_purge_legacy_nulls,
    "validate_report_requests": checks.run_validate_report_requests,
    "week_dates": checks.run_week_dates,
    "answer_report_requests": reports.run_answer_report_requests,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, tables), reference_sql("glasshouse.plans", name), duck(tables))


def test_fan_rule_cases(spark):
    rows = [(29.9, 34.9), (30.0, 0.0), (0.0, 35.0), (float("nan"), 20.0), (None, 35.0), (None, None)]
    df = spark.createDataFrame(rows, "humidity double, temperature double")
    got = [r[0] for r in df.select(rules.fan_expected()).collect()]
    assert got == [False, True, True, False, True, False]


def test_pump_rule_cases(spark):
    rows = [(725, 725), (724, 1024), (1024, 724), (None, 725), (None, None)]
    df = spark.createDataFrame(rows, "ground1 int, ground2 int")
    got = [r[0] for r in df.select(rules.pump_expected()).collect()]
    assert got == [False, True, True, False, False]


def test_invert_soil_is_own_inverse(spark):
    df = spark.createDataFrame([(0,), (300,), (1023,), (None,), (-5,), (5000,)], "g int")
    once = df.select(rules.invert_soil_value(df.g).alias("g"))
    assert [r.g for r in once.collect()] == [1024, 724, 1, None, 1029, -3976]
    twice = once.select(rules.invert_soil_value(once.g).alias("g"))
    assert [r.g for r in twice.collect()] == [0, 300, 1023, None, -5, 5000]


def _requests(spark, rows):
    return spark.createDataFrame(rows, schema=T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("kind", T.StringType()),
         T.StructField("device_id", T.StringType()), T.StructField("day", T.StringType()),
         T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
         T.StructField("week", T.IntegerType())]))


def test_request_calendar_cases(spark):
    rows = [
        (1, "week", None, None, 2024, 3, 5),
        (2, "week", None, None, 2024, 12, 4),
        (3, " Week", None, None, 2024, 4, 1),
        (4, "week", None, None, 2024, 5, 1),
        (5, "WEEK", None, None, 2024, 12, 5),
        (6, "month", None, None, 2024, 12, None),
        (7, "month", None, None, 2024, 2, None),
        (8, "hourly", None, "2024-5-6", None, None, None),
        (9, "hourly", None, "2024-02-30", None, None, None),
        (10, "month", None, None, 1899, 1, None),
        (11, "month", None, None, 2024, 13, None),
        (12, "week", None, None, 2024, 1, 0),
        (13, "daily", None, None, None, None, None),
        (14, "hourly", None, " 2024-05-06", None, None, None),
    ]
    got = {r.request_id: r for r in req.validate_requests(_requests(spark, rows)).collect()}
    assert got[1].reject_reason == "no_such_week"
    assert (got[2].period_start, got[2].period_days) == (dt.date(2024, 12, 23), 7)
    assert got[3].period_start == dt.date(2024, 4, 1)
    assert got[4].period_start == dt.date(2024, 5, 6)
    assert got[5].period_start == dt.date(2024, 12, 30)
    assert (got[6].period_start, got[6].period_days) == (dt.date(2024, 12, 2), 31)
    assert (got[7].period_start, got[7].period_days) == (dt.date(2024, 2, 5), 29)
    assert got[8].ok and got[8].period_start == dt.date(2024, 5, 6)
    assert got[9].reject_reason == "day"
    assert got[10].reject_reason == "year"
    assert got[11].reject_reason == "month"
    assert got[12].reject_reason == "week"
    assert got[13].reject_reason == "kind"
    assert got[14].reject_reason == "day"
    weeks = req.week_dates(_requests(spark, rows)).filter("request_id in (1, 5)").orderBy("request_id", "position")
    dates = [(r.request_id, r.created_at) for r in weeks.collect()]
    assert dates[:7] == [(1, None)] * 7
    assert [d for _, d in dates[7:]] == [
        "2024-12-30", "2024-12-31", "2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04", "2025-01-05"]


def test_equal_requests_share_one_report(spark):
    """Forty requests for one day, over every device and for one device."""
    day = dt.datetime(2024, 5, 6, 7, 30)
    readings = spark.createDataFrame([(d, 1, True, True, False, True, 40.0, 20.0, 1, 2, day) for d in "ab"],
        "device_id string, idx long, is_run boolean, sysfan boolean, wpump boolean, led boolean, humidity double, "
        "temperature double, ground1 int, ground2 int, created_at timestamp_ntz")
    requests = _requests(spark, [(i, kind, "a" if i % 2 else None, "2024-5-6", None, None, None)
                                 for i in range(40) for kind in ("hourly", "latest")])
    valid = req.resolve_requests(requests).filter("ok")
    assert reports.report_rows(valid, readings).count() == 3 * (24 + 1)
    rows = reports.answer_requests(requests, readings).collect()
    assert len(rows) == (20 * 2 + 20) * (24 + 1)
    assert {(r.request_id, r.device_id) for r in rows} == {(i, d) for i in range(40) for d in ("a" if i % 2 else "ab")}
    assert {(r.slot, r.sysfan) for r in rows if r.created_at} == {(7, None), (0, 1)}
