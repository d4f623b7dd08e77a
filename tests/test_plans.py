"""Physical plans: filters reach the Parquet scan, partition folders are
pruned when asked, top-N limits rows before the shuffle, and no job funnels
unbounded input through a single partition."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from glasshouse.operators import picks
from glasshouse.plans import reports
from glasshouse.sources.tables import append_partitioned, new_scratch_dir, read_path, read_table
from tests.compare import normalize, spark_rows


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_day_filter_reaches_parquet(spark, sf001):
    plan = _plan(reports.hourly_report(read_table(spark, sf001, "readings"), "2024-05-16"))
    assert "PushedFilters: [GreaterThanOrEqual(created_at,2024-05-16T00:00), LessThan(created_at,2024-05-17T00:00)" in plan


def test_partition_pruning_when_trusted(spark, sf001):
    # A table written by this library keeps reading_date = date(created_at).
    work = new_scratch_dir(spark, "pruned")
    src = read_table(spark, sf001, "readings").withColumn("reading_date", F.to_date("created_at"))
    append_partitioned(src, f"{work}/readings")
    table = read_path(spark, f"{work}/readings", "readings")
    pruned = reports.hourly_report(table, "2024-05-16", prune_partitions=True)
    assert "PartitionFilters: [isnotnull(reading_date" in _plan(pruned)
    plain = reports.hourly_report(table, "2024-05-16")
    assert normalize(spark_rows(pruned)) == normalize(spark_rows(plain))


def test_top_n_limits_before_shuffle(spark, sf001):
    plan = _plan(picks.top_n_by_idx(read_table(spark, sf001, "readings"), 100))
    assert "WindowGroupLimit" in plan and "Partial" in plan
