"""Table maintenance: bulk test fills, insert defaults and JSON export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse import schemas
from glasshouse.operators.frames import FARM_ZONE, whole_seconds
from glasshouse.plans.reports import hourly_report
from glasshouse.sources.tables import new_scratch_dir, read_table

TEST_MONTH_START = dt.datetime(2024, 5, 15, 0, 0, 0)
TEST_MONTH_END = dt.datetime(2024, 6, 15, 0, 0, 0)


def _draw(seed: int, tag: str, lo: int, hi: int) -> Column:
    """Uniform whole number in ``[lo, hi]`` from a hash of the seed, the
    device, the row number and the field, so the value does not depend on
    how rows are partitioned."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), F.col("device_id"), F.col("_k"))
    return F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))


def generate_readings(
    devices: DataFrame,
    start: dt.datetime = TEST_MONTH_START,
    end: dt.datetime = TEST_MONTH_END,
    step_s: int = 60,
    seed: int = 42,
) -> DataFrame:
    """Test readings for every device in ``devices``: one row every
    ``step_s`` seconds from ``start`` to ``end``, both included.

    Fan and lamp are on, ``is_run`` is false (test data), the pump is random,
    humidity a whole number 50-70, temperature 20-28 and soil 40-80.
    Devices are spread over tasks before their rows are generated.
    """
    if step_s < 1 or end < start:
        raise ValueError("need step_s >= 1 and end >= start")
    n = int((end - start).total_seconds()) // step_s + 1
    parts = int(devices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A text literal keeps the wall time exact whatever the process or
    # session time zone.
    origin = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    t = F.timestamp_add("SECOND", F.col("_k") * F.lit(step_s), origin)
    rows = (
        devices.select("device_id")
        .repartition(parts, "device_id")
        .select("device_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"))
        .withColumn("_t", t)
    )
    return rows.select(
        "device_id",
        (F.col("_k") + 1).cast("long").alias("idx"),
        F.lit(False).alias("is_run"),
        F.lit(True).alias("sysfan"),
        (_draw(seed, "wpump", 0, 1) == 1).alias("wpump"),
        F.lit(True).alias("led"),
        _draw(seed, "humidity", 50, 70).cast("double").alias("humidity"),
        _draw(seed, "temperature", 20, 28).cast("double").alias("temperature"),
        _draw(seed, "ground1", 40, 80).cast("int").alias("ground1"),
        _draw(seed, "ground2", 40, 80).cast("int").alias("ground2"),
        F.col("_t").alias("created_at"),
        F.col("_t").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
        F.to_date("_t").alias("reading_date"),
    )


def run_fill_test_month(spark: SparkSession, tables: str) -> DataFrame:
    """A month of per-minute test readings for every frame device."""
    devices = read_table(spark, tables, "devices").filter(F.col("collector") == "frame")
    return generate_readings(devices)


def local_now(zone: str = FARM_ZONE) -> Column:
    """Current farm-local wall time, whole seconds, zone-less."""
    return whole_seconds(F.convert_timezone(None, F.lit(zone), F.localtimestamp()))


def apply_defaults(inserts: DataFrame, now: Column | None = None) -> DataFrame:
    """Complete partial reading inserts to the readings schema.

    Omitted ``created_at`` and ``updated_at`` become ``now`` (farm-local
    time by default); every other omitted column is null; a column that is
    present keeps its values, explicit nulls included. An omitted
    ``reading_date`` is the date of ``created_at``.
    """
    now = local_now() if now is None else now
    present = set(inserts.columns)
    cols = []
    for field in schemas.READINGS.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in ("created_at", "updated_at"):
            cols.append(now.cast(field.dataType).alias(field.name))
        elif field.name == "reading_date":
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    out = inserts.select(*cols)
    if "reading_date" not in present:
        out = out.withColumn("reading_date", F.to_date("created_at"))
    return out


def hourly_json_records(report: DataFrame) -> DataFrame:
    """Hourly report rows as JSON objects with every key present, nulls as
    JSON null and ``Created_at`` as ``yyyy-MM-dd HH:mm:ss`` text."""
    body = F.struct(
        "device_id",
        "Hour_slot",
        "Hourly_temperature",
        "Hourly_humidity",
        "Hourly_ground1",
        "Hourly_ground2",
        F.date_format("Created_at", "yyyy-MM-dd HH:mm:ss").alias("Created_at"),
    )
    return report.select(
        "device_id", "Hour_slot", F.to_json(body, {"ignoreNullFields": "false"}).alias("record")
    )


def export_hourly_json(readings: DataFrame, day: str, dest: str) -> DataFrame:
    """Write the hourly report for ``day`` as JSON lines at ``dest`` (failing
    if it exists) and return the records as read back."""
    records = hourly_json_records(hourly_report(readings, day))
    records.select("record").write.mode("errorifexists").text(dest)
    back = readings.sparkSession.read.text(dest).withColumnRenamed("value", "record")
    return back.select(
        F.get_json_object("record", "$.device_id").alias("device_id"),
        F.get_json_object("record", "$.Hour_slot").alias("Hour_slot"),
        "record",
    )


def run_export_hourly_json(spark: SparkSession, tables: str, day: str = "2024-05-16") -> DataFrame:
    """The hourly report for one day exported as JSON lines under the scratch root."""
    return export_hourly_json(read_table(spark, tables, "readings"), day, new_scratch_dir(spark, "hourly-json"))
