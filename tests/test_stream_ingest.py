"""Streaming ingest equals the batch rules, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glasshouse import schemas
from glasshouse.plans import streams
from glasshouse.sources.tables import new_scratch_dir, read_path, read_table
from glasshouse.streaming.ingest import start_stream_field_snapshots, start_stream_ingest_frames
from glasshouse.streaming.io import run_until_caught_up
from glasshouse.streaming.state import  runs
from tests import brute
from tests.compare import normalize, spark_rows

COLS = ["device_id", "idx", "is_run", "sysfan", "wpump", "led", "humidity", "temperature",
        "ground1", "ground2", "created_at", "updated_at", "deleted_at", "reading_date"]


def _dicts(spark, tables, name):
    return [r.asDict() for r in read_table(spark, tables, name).collect()]


def _expected_frames(spark, tables):
    rows = _dicts(spark, tables, "frame_log")
    late = brute.late_frames(rows)
    kept = [r for r in brute.first_deliveries(rows) if (r["device_id"], r["seq"]) not in late]
    clocks = {r["device_id"]: r["log_clock"] for r in _dicts(spark, tables, "devices")}
    return brute.ingest_frames(kept, clocks), late


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frame_stream_equals_batch_without_late_lines(spark, request, which):
    tables = request.getfixturevalue(which)
    expected, _ = _expected_frames(spark, tables)
    got = streams.run_stream_ingest_frame_logs(spark, tables).select(*COLS)
    assert normalize(spark_rows(got)) == normalize(expected)


def test_frame_stream_across_batches_and_restart(spark, odd):
    work = new_scratch_dir(spark, "frames-restart")
    log = read_table(spark, odd, "frame_log")
    cuts = log.select(F.percentile_approx("landed_at", [0.3, 0.6]).alias("q")).collect()[0].q
    bounds = [None, *cuts, None]
    for k in range(3):
        part = log
        if bounds[k] is not None:
            part = part.filter(F.col("landed_at") >= bounds[k])
        if bounds[k + 1] is not None:
            part = part.filter(F.col("landed_at") < bounds[k + 1])
        part.orderBy("landed_at").coalesce(1).write.parquet(f"{work}/in/part-{k}")
    devices = read_table(spark, odd, "devices")
    for upto in ("{0,1}", "{0,1,2}"):
        stream = (spark.readStream.schema(schemas.FRAME_LOG).option("maxFilesPerTrigger", 1)
                  .parquet(f"{work}/in/part-{upto}"))
        run_until_caught_up(lambda: start_stream_ingest_frames(
            stream, devices, f"{work}/t", f"{work}/r", f"{work}/cp"))
    expected, late = _expected_frames(spark, odd)
    got = read_path(spark, f"{work}/t", "readings").select(*COLS)
    assert normalize(spark_rows(got)) == normalize(expected)
    rejected_late = {(r.device_id, r.seq) for r in spark.read.parquet(f"{work}/r").filter("reason = 'late'").collect()}
    assert rejected_late == late


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_field_stream_equals_batch(spark, request, which):
    tables = request.getfixturevalue(which)
    expected = brute.ingest_fields(_dicts(spark, tables, "field_log"))
    got = streams.run_stream_field_snapshots(spark, tables).select(*COLS)
    assert normalize(spark_rows(got)) == normalize(expected)


def test_field_stream_across_restart(spark, odd):
    work = new_scratch_dir(spark, "fields-restart")
    log = read_table(spark, odd, "field_log")
    mid = log.select(F.percentile_approx("seq", 0.5)).collect()[0][0]
    log.filter(F.col("seq") < mid).orderBy("device_id", "seq").coalesce(1).write.parquet(f"{work}/in/part-0")
    log.filter(F.col("seq") >= mid).orderBy("device_id", "seq").coalesce(1).write.parquet(f"{work}/in/part-1")
    for upto in ("{0}", "{0,1}"):
        stream = spark.readStream.schema(schemas.FIELD_LOG).parquet(f"{work}/in/part-{upto}")
        run_until_caught_up(lambda: start_stream_field_snapshots(stream, f"{work}/t", f"{work}/r", f"{work}/cp"))
    expected = brute.ingest_fields(_dicts(spark, odd, "field_log"))
    got = read_path(spark, f"{work}/t", "readings").select(*COLS)
    assert normalize(spark_rows(got)) == normalize(expected)


def test_far_off_years(spark):
    """Lines received before 1989 and in 2300, on a collector clock in UTC."""
    work = new_scratch_dir(spark, "far-years")
    times = [dt.datetime(1988, 7, 1), dt.datetime(2300, 1, 1)]
    line = "IsRun: 1, SYSFAN: 0, WPUMP: 0, LED: 0, Humidity: 50.00 %, Temperature: 20.00 *C, Ground1: 1, Ground2: 2"
    spark.createDataFrame([("n", i, t, line, t) for i, t in enumerate(times)], schemas.FRAME_LOG).write.parquet(f"{work}/in")
    devices = spark.createDataFrame([("n", "utc")], "device_id string, log_clock string")
    stream = spark.readStream.schema(schemas.FRAME_LOG).parquet(f"{work}/in")
    run_until_caught_up(lambda: start_stream_ingest_frames(stream, devices, f"{work}/t", f"{work}/r", f"{work}/cp"))
    got = read_path(spark, f"{work}/t", "readings").orderBy("idx").collect()
    assert [r.created_at for r in got] == [t + dt.timedelta(hours=9) for t in times]


def test_frame_stream_cut_between_lines_that_land_together(spark):
    """A line may be late against an earlier batch, not against one that landed
    with it; a batch writes one file for each date, whatever its devices."""
    work = new_scratch_dir(spark, "cut-landing")
    at = [dt.datetime(2024, 5, 6, 7, 0, s) for s in range(3)]
    devices = spark.createDataFrame([], "device_id string, log_clock string")
    # Lines made up for this test: (seq, landing) of every device, for each batch.
    for k, part in enumerate([[(1, 0), (5, 1)], [(3, 1), (4, 2), (5, 2), (6, 2), (2, 2)]]):
        rows = [(f"n{d}", seq, at[0], f"Ground1: {seq}", at[t]) for d in range(12) for seq, t in part]
        spark.createDataFrame(rows, schemas.FRAME_LOG).coalesce(1).write.parquet(f"{work}/in/part-{k}")
        stream = spark.readStream.schema(schemas.FRAME_LOG).parquet(f"{work}/in/part-{{{','.join(map(str, range(k + 1)))}}}")
        run_until_caught_up(lambda: start_stream_ingest_frames(stream, devices, f"{work}/t", f"{work}/r", f"{work}/cp"))
        assert len(read_path(spark, f"{work}/t", "readings").inputFiles()) == k + 1
    got = read_path(spark, f"{work}/t", "readings").orderBy("device_id", "idx").collect()
    assert [(r.idx, r.ground1) for r in got] == [(1, 1), (2, 5), (3, 3), (4, 6)] * 12
    late = spark.read.parquet(f"{work}/r").where("reason = 'late'").collect()
    assert sorted({r.seq for r in late}) == [2, 4] and len(late) == 24
