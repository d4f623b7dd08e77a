"""Minimum-gap sampling against a sequential restatement, across bucket
sizes, orders with backfilled times, and the worked example."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from glasshouse.operators.sampling import chain_ends, min_gap_keep, range_buckets, successors
from glasshouse.plans import sampling
from glasshouse.sources.tables import read_table
from tests import brute

T0 = dt.datetime(2024, 5, 6, 0, 0, 0)


def test_successors_and_chain_ends():
    t = np.array([4, 12, 19, 21, 22, 31, 32], dtype=np.int64)
    nxt = successors(t, 10)
    assert nxt.tolist() == [2, 4, 5, 5, 6, 7, 7]
    assert chain_ends(nxt).tolist() == [5, 6, 5, 5, 6, 5, 6]
    back = np.array([5, 1, 30, 2, 50], dtype=np.int64)
    assert successors(back, 10).tolist() == [2, 2, 4, 4, 5]


def test_worked_example(spark):
    secs = [4, 12, 19, 21, 22, 31, 32]
    df = spark.createDataFrame(
        [("d", i + 1, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)],
        "device_id string, idx long, created_at timestamp_ntz")
    kept = sampling.min_gap_sample(df).orderBy("idx").collect()
    assert [int((r.created_at - T0).total_seconds()) for r in kept] == [4, 19, 31]


def _brute(readings, order):
    rows = [(r.device_id, (r.created_at, r.idx) if order == "time" else r.idx, r.created_at)
            for r in readings.filter(F.col("created_at").isNotNull()).collect()]
    kept = brute.min_gap(rows, 10)
    if order == "time":
        return sorted((k, o[1]) for k, o in kept)
    return sorted(kept)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_time_order_matches_brute_force(spark, request, which):
    readings = read_table(spark, request.getfixturevalue(which), "readings")
    got = sorted((r.device_id, r.idx) for r in sampling.min_gap_sample(readings).collect())
    assert got == _brute(readings, "time")


@pytest.mark.parametrize("bucket_rows", [3, 50, 1 << 16])
def test_arrival_order_matches_brute_force(spark, odd, bucket_rows):
    readings = read_table(spark, odd, "readings")
    got = sorted((r.device_id, r.idx) for r in
                 sampling.min_gap_sample_by_arrival(readings, bucket_rows=bucket_rows).collect())
    assert got == _brute(readings, "arrival")


def test_small_time_buckets_match(spark, sf001):
    readings = read_table(spark, sf001, "readings").filter(F.col("created_at").isNotNull()).select(
        "device_id", "idx", "created_at")
    hour_bucket = F.floor(F.unix_micros(F.col("created_at").cast("timestamp")) / F.lit(3_600_000_000)).cast("long")
    for gap in (10, 1800):
        got = sorted((r.device_id, r.idx) for r in
                     min_gap_keep(readings, ["device_id"], ["created_at", "idx"], "created_at", gap, hour_bucket).collect())
        rows = [(r.device_id, (r.created_at, r.idx), r.created_at) for r in readings.collect()]
        assert got == sorted((k, o[1]) for k, o in brute.min_gap(rows, gap))


def test_started_clock(spark):
    secs = [4, 12, 19, 21, 22, 31, 32]
    df = spark.createDataFrame(
        [("d", i + 1, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)],
        "device_id string, idx long, created_at timestamp_ntz")
    kept = sampling.min_gap_sample(df, started_at=T0).orderBy("idx").collect()
    assert [int((r.created_at - T0).total_seconds()) for r in kept] == [12, 22, 32]
    # A start after some rows: those rows are never kept.
    kept = sampling.min_gap_sample(df, started_at=T0 + dt.timedelta(seconds=20)).orderBy("idx").collect()
    assert [int((r.created_at - T0).total_seconds()) for r in kept] == [31]


def test_chain_lengths():
    from glasshouse.operators.sampling import chain_ends_and_lengths

    t = np.array([4, 12, 19, 21, 22, 31, 32], dtype=np.int64)
    ends, lengths = chain_ends_and_lengths(successors(t, 10))
    assert ends.tolist() == [5, 6, 5, 5, 6, 5, 6]
    assert lengths.tolist() == [3, 3, 2, 2, 2, 1, 1]


def test_times_far_from_today(spark):
    """Years that nanoseconds since 1970 can't hold are times like any other."""
    times = [dt.datetime(1600, 1, 1), dt.datetime(1600, 1, 1, 0, 0, 5), T0, dt.datetime(2300, 1, 1), dt.datetime(9999, 12, 31)]
    df = spark.createDataFrame([("d", i, t) for i, t in enumerate(times)], "device_id string, idx long, created_at timestamp_ntz")
    assert sorted(r.idx for r in sampling.min_gap_sample(df).collect()) == [0, 2, 3, 4]


def test_range_buckets_stay_small(spark):
    """One device with many rows, some at one instant, gets buckets of at most 65,536 rows."""
    seconds = F.when(F.col("id") < 100_000, 0).otherwise(F.col("id") - 100_000)
    df = spark.range(300_000).select(
        F.lit("d").alias("device_id"), F.col("id").alias("idx"),
        F.timestamp_add("SECOND", seconds.cast("int"), F.lit(T0).cast("timestamp_ntz")).alias("created_at"))
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        sizes = range_buckets(df, ["device_id"], ["created_at", "idx"]).groupBy("_bucket").count().collect()
        kept = sampling.min_gap_sample(df).select("idx").toPandas().idx
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert sum(r["count"] for r in sizes) == 300_000 and max(r["count"] for r in sizes) <= 65_536
    assert sorted(kept) == [0, *range(100_010, 300_000, 10)]
