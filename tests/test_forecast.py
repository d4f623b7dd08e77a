"""Soil forecasts: what they may depend on, and how close they come."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glasshouse.operators.forecast import soil_forecast
from glasshouse.plans import checks
from glasshouse.sources.tables import read_table
from tests.compare import normalize, spark_rows
from tests.conftest import duck

DAY = dt.date(2024, 6, 24)
COLUMNS = "device_id string, idx long, created_at timestamp_ntz, ground1 int, ground2 int"

MEASURED = """
WITH r AS (SELECT DISTINCT device_id, idx, created_at, ground1, ground2 FROM readings WHERE created_at IS NOT NULL),
v AS (SELECT device_id, idx, created_at, 'ground1' AS sensor, ground1 AS v FROM r WHERE ground1 IS NOT NULL
      UNION ALL SELECT device_id, idx, created_at, 'ground2', ground2 FROM r WHERE ground2 IS NOT NULL),
s AS (SELECT device_id, sensor, arg_max(v, (created_at, idx)) AS last FROM v WHERE created_at < DATE '2024-06-24' GROUP BY ALL),
d AS (SELECT device_id, sensor, CAST(created_at AS DATE) AS day, avg(v) AS actual FROM v GROUP BY ALL)
SELECT s.device_id, s.sensor, CAST(DATE '2024-06-24' + CAST(i AS INT) AS DATE) AS day, actual, last
FROM s CROSS JOIN range(7) n(i) LEFT JOIN d ON d.device_id = s.device_id AND d.sensor = s.sensor AND d.day = DATE '2024-06-24' + CAST(i AS INT)
"""


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_rows_and_error(spark, request, which):
    tables = request.getfixturevalue(which)
    found = spark_rows(checks.run_soil_forecast(spark, tables))
    expected = duck(tables).sql(MEASURED).fetchall()
    assert normalize([(*r[:3], r[4]) for r in found]) == normalize([r[:4] for r in expected])
    assert all(1 <= r[3] <= 1024 for r in found)
    last = {r[:3]: r[4] for r in expected}
    seen = [(abs(r[3] - r[4]), abs(last[r[:3]] - r[4])) for r in found if r[4] is not None]
    assert sum(e for e, _ in seen) <= sum(e for _, e in seen)


def test_later_readings_change_no_forecast(spark, sf0001):
    readings = read_table(spark, sf0001, "readings")
    early = readings.where(F.col("created_at") < F.lit(DAY).cast("timestamp_ntz"))
    a, b = (soil_forecast(r, DAY).drop("actual") for r in (readings, early))
    assert normalize(spark_rows(a)) == normalize(spark_rows(b))


def test_choice_fits_the_sensor(spark):
    noon = dt.datetime(2024, 6, 24, 12)
    rows = []
    for back in range(-7, 80):  # ground1 falls by 10 a day, ground2 jumps between 400 and 600
        rows.append(("n", 100 - back, noon - dt.timedelta(days=back), 100 + 10 * back, 400 + 200 * (back % 2)))
    rows += [("n", 200, None, 1, 1), rows[20], ("young", 1, noon - dt.timedelta(days=1), 7000, None), ("late", 1, noon, 5, 5)]
    found = {}
    for r in soil_forecast(spark.createDataFrame(rows, COLUMNS), DAY).orderBy("day").collect():
        found.setdefault((r.device_id, r.sensor), []).append((r.forecast, r.actual))
    assert found.keys() == {("n", "ground1"), ("n", "ground2"), ("young", "ground1")}
    assert found["n", "ground1"] == [(110.0, 100.0 - 10 * i) for i in range(7)]
    assert all(abs(f - 500) < 5 for f, _ in found["n", "ground2"])
    assert found["young", "ground1"] == [(1024.0, None)] * 7


def test_no_readings(spark):
    assert soil_forecast(spark.createDataFrame([], COLUMNS), DAY).collect() == []
