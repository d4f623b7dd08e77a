"""The fan rule replayed with other settings: reference SQL and a case by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from glasshouse.operators import sampling
from glasshouse.operators.fan_trial import fan_threshold_trial
from glasshouse.plans import checks
from glasshouse.sql import reference_sql
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(checks.run_fan_threshold_trial(spark, tables), reference_sql("glasshouse.plans", "fan_threshold_trial"), duck(tables))


def test_state_crosses_buckets(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_BUCKET_BITS", 1)  # buckets of two readings
    start, nan = dt.datetime(2024, 5, 1), float("nan")
    humidity = [49.0, 50.0, 49.0, 48.0, 49.5, 47.9, None, 50.0, nan, 60.0]  # on from 50, off below 48
    rows = [("n", i, start + dt.timedelta(minutes=10 * i), h, 0.0) for i, h in enumerate(humidity)]
    rows += [rows[1], ("n", 10, start + dt.timedelta(hours=5), 60.0, 0.0), ("n", 11, None, 99.0, 99.0)]
    readings = spark.createDataFrame(rows, "device_id string, idx long, created_at timestamp_ntz, humidity double, temperature double")
    # On after readings 1 to 4, 7, 9 and 10: 40 + 10 + 30 minutes, the last state lasting 0.
    assert [tuple(r) for r in fan_threshold_trial(readings, [50], [30], [2]).collect()] == [("n", 50.0, 30.0, 2.0, 11, 7, 5, 80 / 60)]
