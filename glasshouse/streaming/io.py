"""Stream sources, idempotent micro-batch sinks and a run helper."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from glasshouse import schemas
from glasshouse.sources.tables import append_partitioned, path_exists, table_path, without_stored


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream source needs a folder or a glob; a single file is
    turned into a glob that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder, name = posixpath.split(path.rstrip("/"))
        return f"{folder}/[{name[0]}]{name[1:]}"
    return path


def read_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of table ``name`` at ``path`` with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def read_table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` from folder ``base``."""
    return read_stream(spark, table_path(base, name), name, max_files_per_trigger)


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str], date_col: str) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet stored at ``path``.

    A re-delivered micro-batch therefore adds nothing, and a batch whose
    earlier attempt failed half-way adds only what is missing. The lookup
    reads only the partitions between the batch's first and last date, so its
    cost follows the batch and not the whole history.
    """
    append_partitioned(without_stored(df, path, keys, date_col), path, date_col)


def append_batch(df: DataFrame, path: str, batch_id: int, keys: Sequence[str]) -> None:
    """Append one micro-batch's rows under ``<path>/batch_id=<batch_id>``.

    A re-delivered batch carries the same id and the same rows, so only that
    batch's own folder is checked for rows already written; the check costs
    one batch, not the whole history. Readers of ``path`` see ``batch_id``
    as a partition column.
    """
    spark = df.sparkSession
    dest = f"{path.rstrip('/')}/batch_id={batch_id}"
    if path_exists(spark, dest):
        done = spark.read.schema(df.schema).parquet(dest).select(*keys)
        df = df.join(done, list(keys), "left_anti")
    df.write.mode("append").parquet(dest)


def run_until_caught_up(start: Callable[[], StreamingQuery]) -> None:
    """Start a query (built with ``trigger(availableNow=True)``) and wait
    until it has processed everything available, re-raising its error."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
