"""Watering runs, site climate and the legacy migration: reference SQL and
cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from glasshouse import schemas
from glasshouse.operators import sampling
from glasshouse.operators.climate import site_climate_daily
from glasshouse.operators.runs import irrigation_runs


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minute)


def test_runs_cross_buckets(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_BUCKET_BITS", 1)  # buckets of two rows
    pump = [(1, 0, True), (2, 10, True), (3, 20, True), (4, 50, True), (5, 60, True), (6, 70, False),  # one run, stopped
            (7, 80, True), (8, 111, True),  # a silence of 31 minutes splits these
            (9, 142, False)]  # too late to be the stop
    rows = [("n", idx, at(m), on, idx * 10, None) for idx, m, on in pump] + [("n", 2, at(10), True, 20, None), ("n", 10, None, True, 1, 1)]
    readings = spark.createDataFrame(rows, "device_id string, idx long, created_at timestamp_ntz, wpump boolean, ground1 int, ground2 int")
    assert [tuple(r)[1:] for r in irrigation_runs(readings).orderBy("first_idx").collect()] == [
        (1, at(0), at(60), at(70), 5, 10, None, 50, None),
        (7, at(80), at(80), None, 1, 70, None, 70, None),
        (8, at(111), at(111), None, 1, 80, None, 80, None)]


def test_site_means_weigh_readings_equally(spark):
    nan, inf = float("nan"), float("inf")
    readings = spark.createDataFrame(
        [("a", 1, at(0), 10.0, 50.0, 1, None), ("a", 1, at(0), 10.0, 50.0, 1, None), ("a", 2, at(5), 20.0, nan, 2, None),
         ("b", 1, at(9), 60.0, inf, 6, None), ("lost", 1, at(1), nan, nan, None, None), ("a", 3, None, 99.0, 99.0, 9, 9)],
        "device_id string, idx long, created_at timestamp_ntz, temperature double, humidity double, ground1 int, ground2 int")
    legacy = spark.createDataFrame([("old", at(7), 3, 5, 70.0, 30.0)] * 2, schemas.LEGACY_READINGS)
    devices = spark.createDataFrame([(d, "s") for d in ("a", "b", "old")], "device_id string, site string")
    found = {r.site: tuple(r)[2:] for r in site_climate_daily(readings, legacy, devices).collect()}
    assert found == {
        "s": (3, 4, 10.0, 30.0, 60.0, 50.0, 60.0, 70.0, 1, 3.0, 6, 5, 5.0, 5),
        None: (1, 1, *[None] * 12)}
