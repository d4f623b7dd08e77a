"""Thinning stored readings to a minimum gap between kept readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.operators.carry import DEFAULT_BUCKET_ROWS, position_bucket
from glasshouse.operators.sampling import min_gap_keep
from glasshouse.sources.tables import read_table


def _distinct_timed(readings: DataFrame) -> DataFrame:
    """Readings with a time, one row per ``(device_id, idx)``. Copies are
    combined before the shuffle, so a reading appended many times cannot
    crowd one task."""
    return (
        readings.filter(F.col("created_at").isNotNull())
        .select("device_id", "idx", "created_at")
        .dropDuplicates(["device_id", "idx"])
    )


def min_gap_sample(
    readings: DataFrame, seconds: float = 10.0, started_at: dt.datetime | None = None
) -> DataFrame:
    """Each device's readings thinned so kept readings are at least
    ``seconds`` apart, measured from the last kept one, in
    ``(created_at, idx)`` order. Rows without ``created_at`` are ignored;
    copies of a reading share its time, so at most one of them is kept.
    With ``started_at`` the first reading is kept only once ``seconds`` have
    passed since that start."""
    rows = _distinct_timed(readings)
    return min_gap_keep(rows, ["device_id"], ["created_at", "idx"], "created_at", seconds, None, started_at)


def min_gap_sample_by_arrival(
    readings: DataFrame, seconds: float = 10.0, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """The same thinning in arrival (``idx``) order: a backfilled reading
    older than the last kept one is dropped."""
    rows = _distinct_timed(readings)
    return min_gap_keep(rows, ["device_id"], ["idx"], "created_at", seconds, position_bucket(F.col("idx"), bucket_rows))


def run_min_gap_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Readings thinned to a ten-second minimum gap per device."""
    return min_gap_sample(read_table(spark, tables, "readings"))
