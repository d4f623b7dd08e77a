"""Profile jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glasshouse.operators import profiles as pr
from glasshouse.sources.tables import new_scratch_dir, read_table, snapshot_table


def write_profile_snapshot(current: DataFrame, events: DataFrame, dest: str, rejects_dest: str) -> DataFrame:
    """Write the upserted profiles as a new snapshot at ``dest`` (the current
    snapshot stays readable) and quarantine invalid events at
    ``rejects_dest``; both writes fail rather than replace existing data.
    Returns the new snapshot as read back."""
    snapshot_table(pr.upsert_profiles(current, events), dest)
    snapshot_table(pr.invalid_logins(events), rejects_dest)
    return current.sparkSession.read.schema(current.schema).parquet(dest)


def run_upsert_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles after applying every login event, written as a new snapshot
    under the scratch root."""
    work = new_scratch_dir(spark, "profiles")
    return write_profile_snapshot(
        read_table(spark, tables, "profiles"),
        read_table(spark, tables, "profile_events"),
        f"{work}/profiles",
        f"{work}/rejected_events",
    )


def run_parse_profile_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every login payload parsed leniently."""
    return pr.parse_profile_events(read_table(spark, tables, "profile_events"))


def run_validate_profile_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every login payload checked strictly, with reasons."""
    return pr.validate_profile_events(read_table(spark, tables, "profile_events"))


def run_profile_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each profile that the login payloads tell."""
    return pr.profile_history(read_table(spark, tables, "profile_events"))
