"""Frame parsing, quarantine, clock conversion, rendering and ingest,
checked against hand-derived cases and a brute-force restatement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glasshouse.operators import frames
from glasshouse.sources.tables import  read_table
from tests import brute

T0 = dt.datetime(2024, 5, 6, 8, 0, 0)


def _frame_log(spark, lines, device="gh01-0001", start=T0):
    rows = [(device, i + 1, start + dt.timedelta(seconds=i), line, start + dt.timedelta(seconds=i, milliseconds=500))
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "device_id string, seq long, received_at timestamp_ntz, line string, landed_at timestamp_ntz")


# Made-up frame lines for the test, several deliberately malformed.
FIXTURE_LINES = [
    "Humidity: 41.00 %",
    "IsRun: 1, SYSFAN: 1, WPUMP: 1, LED: 0, Humidity: 50.50 %, Temperature: 22.50 *C, Ground1: 500, Ground2: 500",
    "ground1: 7, Ground 1: 8, LED: 2",
    "Humidity: 60.00 %, Ground1: x, Ground2: 9",
    "Foo: 1",
    "",
    "Humidity: nan %",
    "Ground1: 1,Ground2: 2",
    "Ground2: 3",
]


def test_utc_clock_is_shifted(spark):
    log = _frame_log(spark, ["Humidity: 1"], device="gh09-0009", start=dt.datetime(2024, 1, 16, 15, 0, 0, 250000))
    devices = spark.createDataFrame([("gh09-0009", "utc")], "device_id string, log_clock string")
    got = frames.localize_times(log, devices).collect()[0].received_at
    assert got == dt.datetime(2024, 1, 17, 0, 0, 0)


def test_format_then_parse_round_trips(spark, sf001):
    readings = read_table(spark, sf001, "readings")
    lines = frames.format_frames(readings).withColumnRenamed("idx", "seq")
    parsed = frames.parse_frames(lines)
    stored = readings.dropDuplicates(["device_id", "idx"]).select(
        "device_id", F.col("idx").alias("seq"),
        *[F.col(c).alias(f"s_{c}") for c in ("is_run", "sysfan", "wpump", "led", "humidity", "temperature", "ground1", "ground2")])
    back = parsed.join(stored, ["device_id", "seq"])
    same = F.col("ok")
    for c in ("is_run", "sysfan", "wpump", "led", "ground1", "ground2"):
        same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    for c in ("humidity", "temperature"):
        same = same & F.col(c).eqNullSafe(F.round(F.col(f"s_{c}"), 2))
    assert back.count() == stored.count()
    assert back.filter(~same).count() == 0


def _frame_dicts(spark, tables):
    return [r.asDict() for r in read_table(spark, tables, "frame_log").collect()]


def _clocks(spark, tables):
    return {r.device_id: r.log_clock for r in read_table(spark, tables, "devices").collect()}
