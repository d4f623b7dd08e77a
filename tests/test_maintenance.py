"""Bulk test fill, insert defaults and JSON export."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from glasshouse import schemas
from glasshouse.plans import maintenance as m
from glasshouse.plans import reports
from glasshouse.sources.tables import new_scratch_dir, read_table
from tests.compare import normalize, spark_rows


def test_fill_test_month_laws(spark, sf0001):
    devices = read_table(spark, sf0001, "devices").filter(F.col("collector") == "frame")
    filled = m.generate_readings(devices)
    n_dev = devices.count()
    stats = filled.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("device_id", "idx").alias("keys"),
        F.min("humidity").alias("h0"), F.max("humidity").alias("h1"),
        F.min("temperature").alias("t0"), F.max("temperature").alias("t1"),
        F.min(F.least("ground1", "ground2")).alias("g0"), F.max(F.greatest("ground1", "ground2")).alias("g1"),
        F.min("created_at").alias("c0"), F.max("created_at").alias("c1"),
        F.max(F.col("humidity") % 1).alias("frac"),
    ).collect()[0]
    assert stats.n == stats.keys == 44641 * n_dev
    assert (stats.h0, stats.h1, stats.t0, stats.t1, stats.g0, stats.g1) == (50, 70, 20, 28, 40, 80)
    assert (stats.c0, stats.c1) == (dt.datetime(2024, 5, 15), dt.datetime(2024, 6, 15))
    assert stats.frac == 0
    assert filled.filter(F.col("is_run") | ~F.col("sysfan") | ~F.col("led")).count() == 0
    # The same rows whatever the partitioning.
    again = m.generate_readings(devices.repartition(3).sortWithinPartitions(F.desc("device_id")))
    assert filled.exceptAll(again).count() == 0


def test_apply_defaults_keeps_explicit_nulls(spark):
    inserts = spark.createDataFrame(
        [("d1", 1, None, 50.5), ("d1", 2, True, None)], "device_id string, idx long, sysfan boolean, humidity double")
    now = F.lit(dt.datetime(2024, 5, 6, 12, 0, 0)).cast("timestamp_ntz")
    rows = m.apply_defaults(inserts, now).orderBy("idx").collect()
    assert [f.name for f in m.apply_defaults(inserts, now).schema.fields] == schemas.READING_COLUMNS
    assert rows[0].sysfan is None and rows[0].humidity == 50.5
    assert rows[1].sysfan is True and rows[1].humidity is None
    assert all(r.created_at == r.updated_at == dt.datetime(2024, 5, 6, 12) for r in rows)
    assert all(r.deleted_at is None and r.temperature is None for r in rows)
    assert all(r.reading_date == dt.date(2024, 5, 6) for r in rows)
    # An explicit null timestamp is kept, not replaced by now.
    explicit = spark.createDataFrame([("d1", 3, None)], "device_id string, idx long, created_at timestamp_ntz")
    row = m.apply_defaults(explicit, now).collect()[0]
    assert row.created_at is None and row.updated_at == dt.datetime(2024, 5, 6, 12)


def test_export_hourly_json_round_trips(spark, sf001):
    readings = read_table(spark, sf001, "readings")
    out = m.export_hourly_json(readings, "2024-05-16", new_scratch_dir(spark, "json-test"))
    got = []
    for r in out.collect():
        rec = json.loads(r.record)
        assert set(rec) == {"device_id", "Hour_slot", "Hourly_temperature", "Hourly_humidity",
                            "Hourly_ground1", "Hourly_ground2", "Created_at"}
        assert (rec["device_id"], rec["Hour_slot"]) == (r.device_id, r.Hour_slot)
        created = dt.datetime.strptime(rec["Created_at"], "%Y-%m-%d %H:%M:%S") if rec["Created_at"] else None
        got.append((rec["device_id"], rec["Hour_slot"], rec["Hourly_temperature"], rec["Hourly_humidity"],
                    rec["Hourly_ground1"], rec["Hourly_ground2"], created))
    expected = spark_rows(reports.hourly_report(readings, "2024-05-16"))
    assert normalize(got) == normalize(expected)
