"""Typed scans of table exports and the write helpers."""

from __future__ import annotations

import pytest

from glasshouse.sources.tables import (
    append_partitioned,
    export_json,
    new_scratch_dir,
    read_table,
    scan_readings,
    snapshot_table,
    without_stored,
)
from tests.compare import normalize, spark_rows


@pytest.mark.parametrize("fmt", ["json", "csv", "orc", "parquet"])
def test_scan_exports(spark, sf0001, fmt):
    readings = read_table(spark, sf0001, "readings")
    dest = new_scratch_dir(spark, f"export-{fmt}")
    writer = readings.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(dest)
    back = scan_readings(spark, dest, fmt)
    assert back.schema == readings.schema
    assert normalize(spark_rows(back)) == normalize(spark_rows(readings))


def test_snapshot_refuses_existing_and_json_keeps_nulls(spark, sf0001):
    import json

    df = read_table(spark, sf0001, "legacy_readings")
    dest = new_scratch_dir(spark, "snap")
    snapshot_table(df, dest)
    with pytest.raises(Exception):
        snapshot_table(df, dest)
    out = new_scratch_dir(spark, "json")
    export_json(df, out)
    records = [json.loads(line.value) for line in spark.read.text(out).collect()]
    assert all(set(r) == set(df.columns) for r in records)
    assert any(v is None for r in records for v in r.values())


def test_stored_rows_are_looked_up_in_affected_dates_only(spark):
    path = new_scratch_dir(spark, "stored")
    rows = spark.sql("select id, date_add(date'2024-05-01', cast(id as int)) as day from range(10)")
    assert without_stored(rows, path, ["id", "day"], "day").count() == 10
    append_partitioned(rows.where("id <> 4"), path, "day")
    left = without_stored(rows.where("id between 3 and 5"), path, ["id", "day"], "day")
    assert [r.id for r in left.collect()] == [4]
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-05-04" in plan
    assert without_stored(rows.where("id < 0"), path, ["id", "day"], "day").count() == 0
