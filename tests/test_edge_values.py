"""Values at the edge of what the tables may hold, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glasshouse.operators import profiles, requests, rules
from glasshouse.plans import periods, reports

T = dt.datetime(2024, 5, 1, 3, 0)


def test_text_after_a_payload_is_not_json(spark):
    # Made-up payloads.
    payloads = ['{"id":"1"}', ' {"id":"1"}\n', '{"id":"1"} xyz', '{"id":"1"}{}', '{"id":"1"},1', '{"id":"1"}]', '{"id":"1"}}', "", "[1]", '{"id":']
    events = spark.createDataFrame([(i, T, p) for i, p in enumerate(payloads)], "event_id bigint, received_at timestamp_ntz, payload string")
    parsed = {r.event_id for r in profiles.parse_profile_events(events).collect() if r.parsed}
    assert parsed == {0, 1}


def test_a_day_ends_with_its_text(spark):
    days = spark.createDataFrame([("2024-5-6",), ("2024-05-06\n",), ("2024-02-30",)], "day string")
    assert [r[0] for r in days.select(requests.request_day(F.col("day"))).collect()] == [dt.date(2024, 5, 6), None, None]
    with pytest.raises(ValueError):
        periods.parse_day("2024-05-06\n")


def test_weeks_far_outside_a_month(spark):
    rows = spark.createDataFrame([(1, "week", 2024, 4, 400_000_000), (2, "week", 2024, 4, -5), (3, "week", 2024, 4, 1)],
                                 "request_id int, kind string, year int, month int, week int")
    found = requests.week_dates(rows).filter("position = 0").orderBy("request_id").collect()
    assert [r.created_at for r in found] == [None, None, "2024-04-01"]


def test_duty_without_recorded_states(spark):
    rows = spark.createDataFrame([("a", 1, T, None, True, None), ("a", 2, T, None, False, None)],
                                 "device_id string, idx bigint, created_at timestamp_ntz, sysfan boolean, wpump boolean, led boolean")
    row = rules.actuator_duty_daily(rows).collect()[0]
    assert (row.reading_count, row.fan_on_share, row.pump_on_share, row.lamp_on_share) == (2, None, 0.5, None)


def test_out_of_range_counts(spark):
    schema = "device_id string, idx bigint, created_at timestamp_ntz, humidity double, ground1 int, ground2 int"
    stored = spark.createDataFrame([("a", 1, T, 50.0, 1, 1024), ("a", 2, T, float("nan"), 0, None), ("a", 2, T, float("nan"), 0, None),
                                    ("a", 3, None, -1.0, 0, 0), ("b", 1, T, 100.0, None, 5)], schema)
    cards = spark.createDataFrame([("a", 2, T, 100.5, 5, 1025)], schema)
    assert [tuple(r) for r in rules.out_of_range_daily([stored, cards]).collect()] == [("a", T.date(), 3, 2, 2, 1, 1)]


def test_legacy_hours(spark):
    later, next_day = T + dt.timedelta(minutes=5), T + dt.timedelta(days=2)
    rows = spark.createDataFrame([("a", T, None, 2, 1.0, 1.0), ("a", T, 9, 2, 1.0, 2.0), ("a", later, 1, 1, 1.0, 1.0),
                                  ("b", next_day, 1, None, None, 3.0), ("c", None, 1, 1, 1.0, 1.0)],
                                 "device_id string, time timestamp_ntz, ground1 int, ground2 int, humidity double, temperature double")
    out = reports.legacy_hourly_report(rows)
    assert out.count() == 3 * 3 * 24
    assert sorted(tuple(r) for r in out.filter("Created_at is not null").collect()) == [
        ("a", T.date(), "03", 2.0, 1.0, 9, 2, T), ("b", next_day.date(), "03", 3.0, None, 1, None, next_day)]
