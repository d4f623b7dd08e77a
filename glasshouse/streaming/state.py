"""State of streams as tables, one version for each micro-batch.

A micro-batch starts from the version that the batch before it completed. If it
is delivered again after a failure, it starts from the same version and so
gives the same rows. State is spread over the cluster like any other table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glasshouse.operators.carry import assign_idx, fill_forward, position_bucket
from glasshouse.sources.tables import completed_folders

#: The position of rows that carry state into a batch: before all others.
SEED = -(1 << 60)


def load_state(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The newest state saved before micro-batch ``batch_id``; empty at first."""
    root = root.rstrip("/")
    found = completed_folders(spark, f"{root}/{batch_id - 1:012d}-*")
    if not found:
        found = [f for f in completed_folders(spark, f"{root}/*") if int(f.rpartition("/")[2][:12]) < batch_id]
    return spark.read.schema(schema).parquet(found[-1]) if found else spark.createDataFrame([], schema)


def save_state(state: DataFrame, root: str, batch_id: int) -> None:
    """Save the state after a micro-batch. Every attempt has its own folder;
    those that complete are equal."""
    state.write.parquet(f"{root.rstrip('/')}/{batch_id:012d}-{uuid.uuid4().hex}")


def outside_ranges(rows: DataFrame, ranges: DataFrame, bucket: str = "_bucket") -> DataFrame:
    """Rows whose ``seq`` lies in none of their device's ranges.

    ``ranges`` has ``device_id``, ``start`` and ``end``, both included, without
    overlaps. The last range that starts at or before a row is carried forward
    to it, bucket by bucket, so a device with many rows or ranges uses many tasks.
    """
    starts = ranges.select("device_id", position_bucket(F.col("start")).alias(bucket), F.col("start").alias("seq"), F.col("end").alias("_end"))
    both = rows.withColumn("_row", F.lit(True)).unionByName(starts, allowMissingColumns=True).withColumn("_row", F.coalesce("_row", F.lit(False)))
    filled = fill_forward(both, ["device_id"], bucket, ["seq", "_row"], ["_end"])
    return filled.where(F.col("_row") & (F.col("_end").isNull() | (F.col("_end") < F.col("seq")))).drop("_row", "_end")


def runs(rows: DataFrame, bucket: str = "_bucket") -> DataFrame:
    """Ranges of consecutive ``seq`` among rows with distinct numbers, cut
    where a bucket ends."""
    place = F.row_number().over(Window.partitionBy("device_id", bucket).orderBy("seq"))
    numbered = rows.select("device_id", bucket, "seq").withColumn("_run", F.col("seq") - place)
    return (numbered.groupBy("device_id", bucket, "_run").agg(F.min("seq").alias("start"), F.max("seq").alias("end"))
            .select("device_id", "start", "end"))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges without overlaps, those that touch joined into one."""
    starts = ranges.join(ranges.select("device_id", (F.col("end") + 1).alias("start")), ["device_id", "start"], "left_anti")
    ends = ranges.join(ranges.select("device_id", (F.col("start") - 1).alias("end")), ["device_id", "end"], "left_anti")
    # The n-th start belongs to the n-th end.
    starts, ends = assign_idx(starts.select("device_id", "start"), ["start"]), assign_idx(ends.select("device_id", "end"), ["end"])
    return starts.join(ends, ["device_id", "idx"]).select("device_id", "start", "end")
