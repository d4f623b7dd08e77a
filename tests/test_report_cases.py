"""Hand-derived report cases with ties, backfills and gaps; row order is
asserted too."""

from __future__ import annotations

import datetime as dt

import pytest

from glasshouse import schemas
from glasshouse.operators import picks
from glasshouse.plans import reports

ROWS = [  # idx, created_at, temperature
    (1, "2024-05-06 00:30:00", 20.0),
    (2, "2024-05-06 00:10:00", 21.0),
    (3, "2024-05-06 00:10:00", 22.0),
    (4, "2024-05-06 23:59:59", 23.0),
    (5, "2024-05-12 12:00:00", 24.0),
    (6, "2024-05-13 00:00:00", 25.0),
    (7, "2024-06-05 08:00:00", 26.0),
    (8, "2024-05-01 09:00:00", 27.0),
]


@pytest.fixture(scope="module")
def readings(spark):
    data = []
    for idx, ts, temp in ROWS:
        t = dt.datetime.fromisoformat(ts)
        data.append(("d1", idx, True, True, False, True, 50.0, temp, 500, 500, t, t, None, t.date()))
    # A second, silent device still gets its gap rows.
    data.append(("d2", 1, True, True, False, True, 50.0, 30.0, 500, 500, None, None, None, None))
    return spark.createDataFrame(data, schemas.READINGS)


def test_latest_by_time_and_idx(readings):
    assert picks.latest_by_time(readings).filter("device_id = 'd1'").collect()[0].latest_temperature == 26.0
    assert picks.latest_by_idx(readings).filter("device_id = 'd1'").collect()[0].temperature == 27.0
    assert picks.latest_by_time(readings).filter("device_id = 'd2'").count() == 0


def test_hourly(readings):
    rows = reports.hourly_report(readings, "2024-05-06").filter("device_id = 'd1'").collect()
    assert [r.Hour_slot for r in rows] == [f"{h:02d}" for h in range(24)]
    assert rows[0].Hourly_temperature == 21.0 and rows[23].Hourly_temperature == 23.0
    assert sum(r.Created_at is None for r in rows) == 22
    assert reports.hourly_report(readings, "2024-5-6").filter("device_id = 'd2'").count() == 24


def test_weekly_and_monthly(readings):
    week = reports.weekly_report(readings, 2024, 5, 1).filter("device_id = 'd1'").collect()
    assert [r.day for r in week] == [dt.date(2024, 5, 6) + dt.timedelta(days=i) for i in range(7)]
    assert [r.temperature for r in week] == [21.0, None, None, None, None, None, 24.0]
    assert week[1].created_at == dt.datetime(2024, 5, 7)
    month = reports.monthly_report(readings, 2024, 5).filter("device_id = 'd1'").collect()
    assert len(month) == 31 and month[0].day == dt.date(2024, 5, 6) and month[-1].day == dt.date(2024, 6, 5)
    assert [r.temperature for r in month if r.temperature is not None] == [21.0, 24.0, 25.0, 26.0]
    calendar = reports.monthly_report(readings, 2024, 5, anchor="calendar").filter("device_id = 'd1'").collect()
    assert [r.temperature for r in calendar if r.temperature is not None] == [27.0, 21.0, 24.0, 25.0]
    assert reports.weekly_report(readings, 2024, 5, 1).filter("device_id = 'd2'").count() == 7


def test_no_such_week_raises(readings):
    with pytest.raises(ValueError):
        reports.weekly_report(readings, 2024, 3, 5)


def test_last_per_day_prefers_arrival(readings):
    rows = {r.day: r for r in picks.last_per_day(readings).filter("device_id = 'd1'").collect()}
    assert rows[dt.date(2024, 5, 6)].idx == 4


def test_first_and_newest_n(readings):
    first = picks.top_n_by_idx(readings, 3).filter("device_id = 'd1'").orderBy("index").collect()
    assert [(r["index"], r.Date_temperature) for r in first] == [(0, 20.0), (1, 21.0), (2, 22.0)]
    newest = picks.top_n_by_idx(readings, 2, newest=True).filter("device_id = 'd1'").orderBy("index").collect()
    assert [r.Date_temperature for r in newest] == [27.0, 26.0]


def test_day_filters_and_latest_n(readings):
    assert reports.filter_day(readings, "2024-05-06").count() == 4
    assert reports.filter_date_range(readings, "2024-05-06", 7).count() == 5
    newest = picks.latest_by_idx(readings, n=2).filter("device_id = 'd1'").orderBy("rank").collect()
    assert [r.idx for r in newest] == [8, 7]


def test_local_time_and_rule_columns(spark):
    from glasshouse.operators import frames, rules

    df = spark.createDataFrame([(dt.datetime(2024, 1, 16, 15, 0, 0, 500000), 35.0, 50.0, 724, 725)],
                               "t timestamp_ntz, temperature double, humidity double, ground1 int, ground2 int")
    assert frames.to_local_time(df, "t").collect()[0].t == dt.datetime(2024, 1, 17)
    row = rules.pump_rule(rules.fan_rule(df)).collect()[0]
    assert row.fan_expected and row.pump_expected


def test_spines(spark):
    dates = spark.createDataFrame([(dt.date(2024, 5, 6),)], "date date")
    hours = reports.hour_spine(dates).collect()
    assert [r.Hour_slot for r in hours] == [f"{h:02d}" for h in range(24)]
    periods = spark.createDataFrame([(dt.date(2024, 6, 30), 31), (dt.date(2024, 1, 1), 0)], "start date, days int")
    days = reports.day_spine_rows(periods).collect()
    assert len(days) == 31 and days[-1].day == dt.date(2024, 7, 30)
