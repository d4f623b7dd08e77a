"""Streams equal their batch definitions, over several micro-batches and
across a restart from the checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from glasshouse import schemas
from glasshouse.plans import streams
from glasshouse.sources.tables import new_scratch_dir, read_table
from glasshouse.sql import reference_sql
from glasshouse.streaming import readings as sr
from glasshouse.streaming.io import read_stream, run_until_caught_up
from tests import brute
from tests.compare import assert_same, normalize, spark_rows
from tests.conftest import duck


def _arrival_files(spark, tables, folder, parts):
    """Write the readings as ``parts`` files cut by arrival number, so each
    device's rows arrive in idx order across files."""
    readings = read_table(spark, tables, "readings")
    bounds = readings.agg(F.min("idx"), F.max("idx")).collect()[0]
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + parts - 1) // parts
    for k in range(parts):
        chunk = readings.filter((F.col("idx") >= lo + k * step) & (F.col("idx") < lo + (k + 1) * step))
        chunk.coalesce(1).write.parquet(f"{folder}/part-{k:03d}")


def test_min_gap_stream_equals_batch_across_restart(spark, odd):
    work = new_scratch_dir(spark, "gap-restart")
    _arrival_files(spark, odd, f"{work}/in", 4)
    checkpoint, dest = f"{work}/cp", f"{work}/out"
    for upto in (2, 4):
        # Restart from the same checkpoint with more files present.
        src = f"{work}/in/part-{{{','.join(f'{k:03d}' for k in range(upto))}}}"
        stream = spark.readStream.schema(schemas.READINGS).option("maxFilesPerTrigger", 1).parquet(src)
        run_until_caught_up(lambda: sr.start_stream_min_gap(stream, dest, checkpoint))
    got = sorted((r.device_id, r.idx) for r in spark.read.parquet(dest).collect())
    readings = read_table(spark, odd, "readings").filter(F.col("created_at").isNotNull())
    expected = sorted(brute.min_gap([(r.device_id, r.idx, r.created_at) for r in readings.collect()], 10))
    assert got == expected


def test_latest_stream_equals_batch_across_batches(spark, sf001):
    from glasshouse.operators import picks

    work = new_scratch_dir(spark, "latest-batches")
    _arrival_files(spark, sf001, f"{work}/in", 3)
    stream = spark.readStream.schema(schemas.READINGS).option("maxFilesPerTrigger", 1).parquet(f"{work}/in/part-*")
    run_until_caught_up(lambda: sr.start_stream_latest(stream, f"{work}/changes", f"{work}/cp"))
    got = sr.current_latest(spark, f"{work}/changes")
    expected = picks.latest_by_time(read_table(spark, sf001, "readings"))
    assert normalize(spark_rows(got)) == normalize(spark_rows(expected))


def test_profile_stream_equals_batch_across_batches(spark, odd):
    from glasshouse.streaming.profiles import current_profiles, start_stream_upsert_profiles

    work = new_scratch_dir(spark, "profiles-stream")
    events = read_table(spark, odd, "profile_events")
    # Later logins in earlier files: the greatest (received_at, event_id) must still win.
    events.filter(F.col("event_id") % 3 == 0).coalesce(1).write.parquet(f"{work}/in/part-0")
    events.filter(F.col("event_id") % 3 == 1).coalesce(1).write.parquet(f"{work}/in/part-1")
    events.filter(F.col("event_id") % 3 == 2).coalesce(1).write.parquet(f"{work}/in/part-2")
    for upto in ("{0,1}", "{0,1,2}"):
        stream = (spark.readStream.schema(schemas.PROFILE_EVENTS).option("maxFilesPerTrigger", 1)
                  .parquet(f"{work}/in/part-{upto}"))
        run_until_caught_up(lambda: start_stream_upsert_profiles(stream, f"{work}/w", f"{work}/r", f"{work}/cp"))
    start = read_table(spark, odd, "profiles")
    got = current_profiles(start, spark, f"{work}/w")
    current = [tuple(r) for r in start.collect()]
    expected = brute.upsert(current, [(r.event_id, r.received_at, r.payload) for r in events.collect()])
    assert normalize(spark_rows(got)) == normalize(expected)
    assert normalize(spark_rows(streams.run_stream_upsert_profiles(spark, odd))) == normalize(expected)


def test_compactions(spark, odd):
    from glasshouse.operators import picks
    from glasshouse.streaming.profiles import start_stream_upsert_profiles, write_profiles_snapshot

    work = new_scratch_dir(spark, "compact")
    stream = read_stream(spark, f"{odd}/readings.parquet", "readings")
    run_until_caught_up(lambda: sr.start_stream_latest(stream, f"{work}/changes", f"{work}/cp"))
    compacted = sr.compact_latest(spark, f"{work}/changes", f"{work}/latest")
    assert normalize(spark_rows(picks.latest_by_time(compacted))) == normalize(
        spark_rows(picks.latest_by_time(read_table(spark, odd, "readings"))))
    events = read_stream(spark, f"{odd}/profile_events.parquet", "profile_events")
    run_until_caught_up(lambda: start_stream_upsert_profiles(events, f"{work}/w", f"{work}/r", f"{work}/cp2"))
    snap = write_profiles_snapshot(read_table(spark, odd, "profiles"), spark, f"{work}/w", f"{work}/profiles")
    assert normalize(spark_rows(snap)) == normalize(spark_rows(streams.run_stream_upsert_profiles(spark, odd)))


def test_hourly_stream_across_batches_and_restart(spark, sf001):
    work = new_scratch_dir(spark, "hourly-batches")
    readings = read_table(spark, sf001, "readings")
    cuts = readings.select(F.percentile_approx("created_at", [0.33, 0.66]).alias("q")).collect()[0].q
    bounds = [None, *cuts, None]
    for k in range(3):
        part = readings
        if bounds[k] is not None:
            part = part.filter(F.col("created_at") >= bounds[k])
        if bounds[k + 1] is not None:
            part = part.filter(F.col("created_at") < bounds[k + 1])
        if k == 0:
            part = part.unionByName(readings.filter(F.col("created_at").isNull()))
        part.coalesce(1).write.parquet(f"{work}/in/part-{k}")
    for upto in ("{0,1}", "{0,1,2}"):
        stream = (spark.readStream.schema(schemas.READINGS).option("maxFilesPerTrigger", 1)
                  .parquet(f"{work}/in/part-{upto}"))
        run_until_caught_up(lambda: sr.start_stream_hourly(stream, f"{work}/out", f"{work}/cp"))
    got = spark.read.parquet(f"{work}/out").drop("hour_date", "batch_id")
    assert_same(got, reference_sql("glasshouse.plans", "stream_hourly"), duck(sf001))


def test_min_gap_stream_started_clock(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 5, 6)
    work = new_scratch_dir(spark, "gap-start")
    rows = [("d", i + 1, t0 + dt.timedelta(seconds=s)) for i, s in enumerate([4, 12, 19, 21, 22, 31, 32])]
    spark.createDataFrame(rows, "device_id string, idx long, created_at timestamp_ntz").write.parquet(f"{work}/in")
    stream = spark.readStream.schema("device_id string, idx long, created_at timestamp_ntz").parquet(f"{work}/in")
    run_until_caught_up(lambda: sr.start_stream_min_gap(stream, f"{work}/out", f"{work}/cp", started_at=t0))
    kept = sorted(int((r.created_at - t0).total_seconds()) for r in spark.read.parquet(f"{work}/out").collect())
    assert kept == [12, 22, 32]


def test_min_gap_stream_takes_any_year(spark):
    import datetime as dt

    times = [dt.datetime(1, 1, 1), dt.datetime(1600, 2, 29, 1, 2, 3, 999999), None, dt.datetime(2300, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59, 999999)]
    work = new_scratch_dir(spark, "gap-years")
    schema = "device_id string, idx long, created_at timestamp_ntz"
    spark.createDataFrame([("d", i, t) for i, t in enumerate(times)], schema).write.parquet(f"{work}/in")
    stream = spark.readStream.schema(schema).parquet(f"{work}/in")
    run_until_caught_up(lambda: sr.start_stream_min_gap(stream, f"{work}/out", f"{work}/cp"))
    assert sorted(r.created_at for r in spark.read.parquet(f"{work}/out").collect()) == [t for t in times if t]
