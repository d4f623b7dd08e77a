"""Results do not depend on partitioning, and a keyed result is the union
of the per-device results."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from glasshouse.operators import picks
from glasshouse.plans import reports, sampling
from glasshouse.sources.tables import read_table
from tests.compare import normalize, spark_rows


def test_reports_ignore_partitioning(spark, odd):
    readings = read_table(spark, odd, "readings")
    for job in (reports.hourly_reports_all_days, reports.weekly_reports_all_weeks, picks.latest_by_time,
                lambda r: picks.top_n_by_idx(r, 5)):
        one = normalize(spark_rows(job(readings.repartition(1))))
        many = normalize(spark_rows(job(readings.repartition(7, "idx"))))
        assert one == many


def test_keyed_result_is_union_of_devices(spark, sf001):
    readings = read_table(spark, sf001, "readings")
    whole = normalize(spark_rows(sampling.min_gap_sample(readings)))
    devices = sorted(r.device_id for r in readings.select("device_id").distinct().collect())[:4]
    parts = []
    for d in devices:
        parts.extend(spark_rows(sampling.min_gap_sample(readings.filter(F.col("device_id") == d))))
    wanted = {("str", d) for d in devices}
    assert normalize(parts) == Counter({k: v for k, v in whole.items() if k[0] in wanted})
