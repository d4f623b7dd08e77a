"""Jobs over a folder of tables for rule checks, soil conversion, the
completeness filters and request validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from glasshouse.operators import climate, gaps
from glasshouse.operators.fan_trial import fan_threshold_trial
from glasshouse.operators.forecast import soil_forecast
from glasshouse.operators import requests as req
from glasshouse.operators import rules, runs
from glasshouse.sources.tables import new_scratch_dir, read_table, snapshot_table, table_path


def run_fan_rule_check(spark: SparkSession, tables: str) -> DataFrame:
    """Fan rule evaluated on every stored reading."""
    return rules.fan_rule_check(read_table(spark, tables, "readings"))


def run_pump_rule_check(spark: SparkSession, tables: str) -> DataFrame:
    """Irrigation rule evaluated on every stored reading."""
    return rules.pump_rule_check(read_table(spark, tables, "readings"))


def run_invert_soil(spark: SparkSession, tables: str) -> DataFrame:
    """Stored soil values converted back to raw readings."""
    return rules.invert_soil(read_table(spark, tables, "readings"))


def run_actuator_mismatch_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily counts of readings whose actuators disagree with the rules."""
    return rules.actuator_mismatch_daily(read_table(spark, tables, "readings"))


def run_actuator_duty_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily on-shares of the fan, pump and lamp per device."""
    return rules.actuator_duty_daily(read_table(spark, tables, "readings"))


def run_reading_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Silences of more than 30 minutes between consecutive readings."""
    return gaps.reading_gaps(read_table(spark, tables, "readings"))


def run_require_complete_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Stored readings that pass the collector's insert check."""
    return rules.require_complete(read_table(spark, tables, "readings"))


def purge_legacy_nulls(legacy: DataFrame, dest: str) -> DataFrame:
    """Copy the legacy readings without incomplete rows to a new location.

    The write fails if ``dest`` exists, and the source is only read.
    Returns the copy as read back from ``dest``.
    """
    snapshot_table(rules.purge_null_rows(legacy), dest)
    return legacy.sparkSession.read.schema(legacy.schema).parquet(dest)


def run_purge_legacy_nulls(spark: SparkSession, tables: str) -> DataFrame:
    """Purged copy of the legacy readings, written under the scratch root."""
    return purge_legacy_nulls(read_table(spark, tables, "legacy_readings"), new_scratch_dir(spark, "legacy-purged"))


def run_validate_report_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every report request checked, with reasons and resolved periods."""
    return req.validate_requests(read_table(spark, tables, "report_requests"))


def run_week_dates(spark: SparkSession, tables: str) -> DataFrame:
    """The seven dates of every requested week."""
    return req.week_dates(read_table(spark, tables, "report_requests"))


def run_out_of_range_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Daily counts of impossible sensor values, over stored readings and those
    copied off memory cards."""
    cards = spark.read.parquet(table_path(tables, "card_readings"))
    return rules.out_of_range_daily([read_table(spark, tables, "readings"), cards])


def run_irrigation_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Watering runs of every device, a silence of 30 minutes ending one."""
    return runs.irrigation_runs(read_table(spark, tables, "readings"))


def run_site_climate_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Climate and soil of every site and day over all its nodes."""
    return climate.site_climate_daily(*[read_table(spark, tables, t) for t in ("readings", "legacy_readings", "devices")])


def run_soil_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Soil of every sensor forecast for the week from 2024-06-24, next to what was measured."""
    return soil_forecast(read_table(spark, tables, "readings"), dt.date(2024, 6, 24))


def run_fan_threshold_trial(spark: SparkSession, tables: str) -> DataFrame:
    """Every device's fan replayed under 24 settings."""
    return fan_threshold_trial(read_table(spark, tables, "readings"))
