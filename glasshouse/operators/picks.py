"""Picking one reading per group: earliest per hour or day, latest per device,
last-arrived per day, and the first or newest N by arrival number.

Rows that share ``(device_id, idx)`` are copies from retried appends and are
equal in every column, so a pick ordered by a key that ends in ``idx`` is the
same whichever copy it lands on; no separate de-duplication shuffle is
needed. Picks are aggregates (``min``/``max`` of a struct whose leading
fields are the order), which Spark computes partially on the map side, so a
busy device contributes one partial winner per task and group rather than
all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("temperature", "humidity", "ground1", "ground2")
DEVICE = ("device_id",)


def _struct_fields(name: str, fields: Sequence[str]) -> list[Column]:
    return [F.col(f"{name}.{f}").alias(f) for f in fields]


def first_per_group(
    df: DataFrame,
    groups: dict[str, Column],
    payload: Sequence[str] = MEASURES,
    keys: Sequence[str] = DEVICE,
) -> DataFrame:
    """Row with the least ``(created_at, idx)`` per keys and named groups.

    Rows with a null ``created_at`` are ignored. Returns the keys, the group
    columns, ``created_at``, ``idx`` and the payload columns.
    """
    pick = F.min(F.struct("created_at", "idx", *payload)).alias("_pick")
    return (
        df.filter(F.col("created_at").isNotNull())
        .groupBy(*keys, *[c.alias(name) for name, c in groups.items()])
        .agg(pick)
        .select(*keys, *groups, *_struct_fields("_pick", ["created_at", "idx", *payload]))
    )


def daily_first(df: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Each device's first reading of every day that has readings.

    Columns: keys, ``day``, ``idx``, the four measures and ``created_at``.
    """
    picked = first_per_group(df, {"day": F.to_date("created_at")}, MEASURES, keys)
    return picked.select(*keys, "day", "idx", *MEASURES, "created_at")


def last_per_day(df: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Each device's last-arrived reading (greatest ``idx``) of every day.

    Rows with a null ``created_at`` are ignored; the last to arrive wins even
    when another row of that day has a later ``created_at``.
    """
    pick = F.max(F.struct("idx", "created_at", *MEASURES)).alias("_pick")
    return (
        df.filter(F.col("created_at").isNotNull())
        .groupBy(*keys, F.to_date("created_at").alias("day"))
        .agg(pick)
        .select(*keys, "day", *_struct_fields("_pick", ["idx", *MEASURES, "created_at"]))
    )


def _flag_int(c: str) -> Column:
    return F.col(c).cast("int")


def latest_by_time(df: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Each device's most recent reading by ``(created_at, idx)``, flags as 0/1.

    A backfilled row with a high ``idx`` but an old ``created_at`` does not
    win. Devices whose rows all lack ``created_at`` have no row.
    """
    payload = [*MEASURES, "sysfan", "wpump", "led"]
    pick = F.max(F.struct("created_at", "idx", *payload)).alias("_pick")
    picked = df.filter(F.col("created_at").isNotNull()).groupBy(*keys).agg(pick)
    return picked.select(
        *keys,
        F.col("_pick.temperature").alias("latest_temperature"),
        F.col("_pick.humidity").alias("latest_humidity"),
        F.col("_pick.ground1").alias("latest_ground1"),
        F.col("_pick.ground2").alias("latest_ground2"),
        F.col("_pick.sysfan").cast("int").alias("latest_sysfan"),
        F.col("_pick.wpump").cast("int").alias("latest_wpump"),
        F.col("_pick.led").cast("int").alias("latest_led"),
        F.col("_pick.created_at").alias("created_at"),
    )


LATEST_BY_IDX_COLUMNS = (
    "idx", "sysfan", "wpump", "led", "humidity", "temperature",
    "ground1", "ground2", "created_at", "updated_at", "deleted_at",
)


def latest_by_idx(df: DataFrame, keys: Sequence[str] = DEVICE, n: int = 1) -> DataFrame:
    """Each device's last-arrived row (greatest ``idx``), all stored columns,
    whatever its ``created_at``. With ``n > 1``, the ``n`` last-arrived rows,
    with ``rank`` 1 for the newest."""
    if n == 1:
        pick = F.max(F.struct(*LATEST_BY_IDX_COLUMNS)).alias("_pick")
        return df.groupBy(*keys).agg(pick).select(*keys, *_struct_fields("_pick", LATEST_BY_IDX_COLUMNS))
    if n < 1:
        raise ValueError("n must be >= 1")
    w = Window.partitionBy(*keys).orderBy(F.col("idx").desc())
    return (
        df.select(*keys, *LATEST_BY_IDX_COLUMNS)
        .withColumn("rank", F.dense_rank().over(w))
        .filter(F.col("rank") <= n)
        .dropDuplicates([*keys, "idx"])
    )


def top_n_by_idx(
    df: DataFrame, n: int, newest: bool = False, keys: Sequence[str] = DEVICE
) -> DataFrame:
    """Each device's ``n`` rows with the least (or, with ``newest``, the
    greatest) ``idx``, numbered from 0 in that order as ``index``.

    ``dense_rank`` gives copies of one ``idx`` the same number, and a filter
    on it lets Spark insert a partial per-partition group limit before the
    shuffle, so at most ``n`` distinct arrivals per device and task cross
    the network. Copies are then collapsed within that small result.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    order = F.col("idx").desc() if newest else F.col("idx").asc()
    w = Window.partitionBy(*keys).orderBy(order)
    ranked = (
        df.select(*keys, "idx", *MEASURES, "created_at")
        .withColumn("_rank", F.dense_rank().over(w))
        .filter(F.col("_rank") <= n)
        .dropDuplicates([*keys, "idx"])
    )
    return ranked.select(
        *keys,
        (F.col("_rank") - 1).cast("int").alias("index"),
        F.col("temperature").alias("Date_temperature"),
        F.col("humidity").alias("Date_humidity"),
        F.col("ground1").alias("Date_ground1"),
        F.col("ground2").alias("Date_ground2"),
        F.col("created_at").alias("Created_at"),
    )
