"""Firmware rules re-evaluated over stored readings.

The fan runs when humidity >= 30 % or temperature >= 35 degrees C; the
pump runs when either soil sensor reads raw >= 300. Soil values are stored
as ``1024 - raw``, so the pump rule reads ``stored <= 724``. Each side of a
rule is false for a null or NaN input (a C comparison with NaN is false,
whereas Spark orders NaN above every number), so an expected state is never
null. There is no hysteresis: each reading stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOIL_FULL_SCALE = 1024
FAN_HUMIDITY = 30.0
FAN_TEMPERATURE = 35.0
PUMP_RAW = 300


def _at_least(c: Column, threshold: float) -> Column:
    return F.coalesce((c >= F.lit(threshold)) & ~F.isnan(c), F.lit(False))


def fan_expected(humidity: float = FAN_HUMIDITY, temperature: float = FAN_TEMPERATURE) -> Column:
    """Fan state the firmware would choose for this reading."""
    return _at_least(F.col("humidity"), humidity) | _at_least(F.col("temperature"), temperature)


def pump_expected(raw_threshold: int = PUMP_RAW) -> Column:
    """Pump state the firmware would choose: either raw soil value >= threshold."""
    stored_max = SOIL_FULL_SCALE - raw_threshold
    return F.coalesce(F.col("ground1") <= stored_max, F.lit(False)) | F.coalesce(
        F.col("ground2") <= stored_max, F.lit(False)
    )


def fan_rule(df: DataFrame, humidity: float = FAN_HUMIDITY, temperature: float = FAN_TEMPERATURE) -> DataFrame:
    """Add ``fan_expected`` to every reading."""
    return df.withColumn("fan_expected", fan_expected(humidity, temperature))


def pump_rule(df: DataFrame, raw_threshold: int = PUMP_RAW) -> DataFrame:
    """Add ``pump_expected`` to every reading."""
    return df.withColumn("pump_expected", pump_expected(raw_threshold))


def invert_soil_value(c: Column) -> Column:
    """Convert between raw and stored soil values (``1024 - x``); its own inverse."""
    return F.try_subtract(F.lit(SOIL_FULL_SCALE), c).cast("int")


def distinct_readings(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ``(device_id, idx)``: copies from retried appends are
    equal in every column, so any one stands for all. The shuffle is hashed
    on the pair, which spreads even a very busy device evenly."""
    return df.select("device_id", "idx", *cols).dropDuplicates(["device_id", "idx"])


def fan_rule_check(df: DataFrame, humidity: float = FAN_HUMIDITY, temperature: float = FAN_TEMPERATURE) -> DataFrame:
    """Expected fan state of every reading and whether the recorded state agrees."""
    expected = fan_expected(humidity, temperature)
    return distinct_readings(df, ["created_at", "sysfan", "humidity", "temperature"]).select(
        "device_id",
        "idx",
        "created_at",
        "sysfan",
        expected.alias("fan_expected"),
        (F.col("sysfan") == expected).alias("fan_agrees"),
    )


def pump_rule_check(df: DataFrame, raw_threshold: int = PUMP_RAW) -> DataFrame:
    """Expected pump state of every reading and whether the recorded state agrees."""
    expected = pump_expected(raw_threshold)
    return distinct_readings(df, ["created_at", "wpump", "ground1", "ground2"]).select(
        "device_id",
        "idx",
        "created_at",
        "wpump",
        expected.alias("pump_expected"),
        (F.col("wpump") == expected).alias("pump_agrees"),
    )


def invert_soil(df: DataFrame) -> DataFrame:
    """Stored soil values with their raw sensor readings."""
    return distinct_readings(df, ["ground1", "ground2"]).select(
        "device_id",
        "idx",
        "ground1",
        "ground2",
        invert_soil_value(F.col("ground1")).alias("raw_ground1"),
        invert_soil_value(F.col("ground2")).alias("raw_ground2"),
    )


def actuator_mismatch_daily(df: DataFrame) -> DataFrame:
    """Per device and day, readings whose recorded fan or pump state
    disagrees with the firmware rules.

    After the de-duplication shuffle the counts are partial aggregates, so
    the second shuffle carries one small row per task, device and day.
    """
    rows = distinct_readings(
        df.filter(F.col("created_at").isNotNull()),
        ["created_at", "sysfan", "wpump", "humidity", "temperature", "ground1", "ground2"],
    )
    fan_miss = F.col("sysfan") != fan_expected()
    pump_miss = F.col("wpump") != pump_expected()
    return rows.groupBy("device_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count("sysfan").alias("fan_checked"),
        F.count(F.when(fan_miss, 1)).alias("fan_mismatches"),
        F.count("wpump").alias("pump_checked"),
        F.count(F.when(pump_miss, 1)).alias("pump_mismatches"),
    )


COMPLETE_COLUMNS = (
    "sysfan", "wpump", "led", "humidity", "temperature", "ground1", "ground2", "created_at", "updated_at",
)

LEGACY_COMPLETE_COLUMNS = ("time", "ground1", "ground2", "humidity", "temperature")


def all_present(cols) -> Column:
    """True when every column is non-null; NaN, zero and false count as present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_complete(df: DataFrame, cols=COMPLETE_COLUMNS) -> DataFrame:
    """Readings whose flags, measures and timestamps are all present, as the
    collector's insert check requires. ``is_run`` and ``deleted_at`` may be null."""
    return df.filter(all_present(cols))


def purge_null_rows(df: DataFrame, cols=LEGACY_COMPLETE_COLUMNS) -> DataFrame:
    """Legacy readings without a null time or measure."""
    return df.filter(all_present(cols))


def actuator_duty_daily(df: DataFrame) -> DataFrame:
    """Per device and day, how often the fan, pump and lamp were on: the
    share of readings with a recorded state whose state is on (null when no
    reading of the day records that actuator). Rows without ``created_at``
    are ignored and copies count once."""
    rows = distinct_readings(df.filter(F.col("created_at").isNotNull()), ["created_at", "sysfan", "wpump", "led"])

    return rows.groupBy("device_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.avg(F.col("sysfan").cast("int")).alias("fan_on_share"),
        F.avg(F.col("wpump").cast("int")).alias("pump_on_share"),
        F.avg(F.col("led").cast("int")).alias("lamp_on_share"),
    )


def out_of_range_daily(tables: list[DataFrame]) -> DataFrame:
    """Per device and day, readings with an impossible humidity or soil value.

    Humidity lies from 0 to 100 and stored soil values from 1 to 1024; NaN and
    infinite values are out of range, nulls are not. Copies (rows of one table
    with equal ``device_id`` and ``idx``) count once, rows without
    ``created_at`` not at all. Days without a value out of range are left out.
    """
    bad = {
        "humidity": ~F.col("humidity").between(0.0, 100.0),
        "ground1": ~F.col("ground1").between(1, 1024),
        "ground2": ~F.col("ground2").between(1, 1024),
    }
    rows = None
    for table in tables:
        own = (table.select("device_id", "idx", "created_at", *bad).filter(F.col("created_at").isNotNull())
               .dropDuplicates(["device_id", "idx"]))
        rows = own if rows is None else rows.union(own)
    flags = {name: F.coalesce(flag, F.lit(False)) for name, flag in bad.items()}
    some = flags["humidity"] | flags["ground1"] | flags["ground2"]
    return (
        rows.groupBy("device_id", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("reading_count"), F.count_if(some).alias("out_of_range_count"),
             *[F.count_if(flag).alias(f"{name}_count") for name, flag in flags.items()])
        .filter(F.col("out_of_range_count") > 0)
    )
