"""Stream jobs run to completion over a folder of tables: each reads its
table as a stream, processes everything available with checkpointed state,
and returns the sink's content. Checkpoints and sinks live in a fresh
folder under the shared scratch root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glasshouse.sources.tables import new_scratch_dir, read_path, read_table
from glasshouse.streaming import readings as sr
from glasshouse.streaming.ingest import start_stream_field_snapshots, start_stream_ingest_frames
from glasshouse.streaming.io import read_table_stream, run_until_caught_up
from glasshouse.streaming.profiles import current_profiles, start_stream_upsert_profiles


def run_stream_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's current reading after the readings stream is consumed."""
    work = new_scratch_dir(spark, "stream-latest")
    stream = read_table_stream(spark, tables, "readings")
    run_until_caught_up(lambda: sr.start_stream_latest(stream, f"{work}/changes", f"{work}/checkpoint"))
    return sr.current_latest(spark, f"{work}/changes")


def run_stream_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """First reading of every closed hour per device, from the readings stream."""
    work = new_scratch_dir(spark, "stream-hourly")
    stream = read_table_stream(spark, tables, "readings")
    run_until_caught_up(lambda: sr.start_stream_hourly(stream, f"{work}/hours", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/hours").drop("hour_date")


def run_stream_min_gap_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Readings thinned to a ten-second gap in arrival order, as a stream."""
    work = new_scratch_dir(spark, "stream-gap")
    stream = read_table_stream(spark, tables, "readings")
    run_until_caught_up(lambda: sr.start_stream_min_gap(stream, f"{work}/kept", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/kept").drop("batch_id")


def run_stream_ingest_frame_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Readings table written by streaming frame ingest over the frame log."""
    work = new_scratch_dir(spark, "stream-frames")
    stream = read_table_stream(spark, tables, "frame_log")
    devices = read_table(spark, tables, "devices")
    run_until_caught_up(lambda: start_stream_ingest_frames(
        stream, devices, f"{work}/readings", f"{work}/rejects", f"{work}/checkpoint"))
    return read_path(spark, f"{work}/readings", "readings")


def run_stream_field_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Readings table written by streaming legacy snapshots over the field log."""
    work = new_scratch_dir(spark, "stream-fields")
    stream = read_table_stream(spark, tables, "field_log")
    run_until_caught_up(lambda: start_stream_field_snapshots(
        stream, f"{work}/readings", f"{work}/rejects", f"{work}/checkpoint"))
    return read_path(spark, f"{work}/readings", "readings")


def run_stream_upsert_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles after the login stream is consumed."""
    work = new_scratch_dir(spark, "stream-profiles")
    stream = read_table_stream(spark, tables, "profile_events")
    run_until_caught_up(lambda: start_stream_upsert_profiles(
        stream, f"{work}/winners", f"{work}/rejects", f"{work}/checkpoint"))
    return current_profiles(read_table(spark, tables, "profiles"), spark, f"{work}/winners")
