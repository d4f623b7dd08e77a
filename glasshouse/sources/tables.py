"""Reading and writing the telemetry tables.

Every scan applies a declared schema. Writers never delete anything they did
not create: snapshots fail if the destination exists, appends only add files,
and job scratch space is a fresh folder under the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` from folder ``base`` with its declared schema."""
    return read_path(spark, table_path(base, name), name, fmt)


def read_path(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table stored at ``path`` with the declared schema of ``name``.

    Parquet, ORC, JSON-lines and CSV exports with a header are supported;
    columns are matched by name.
    """
    reader = spark.read.schema(schemas.TABLES[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def scan_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of a readings table (a file or a ``reading_date``-partitioned folder)."""
    return read_path(spark, path, "readings", fmt)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage output write only below this folder,
    never to a machine-local temporary directory. Raises ``ValueError`` when
    the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not-yet-existing folder name under the shared scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob ``pattern`` whose write finished (they hold
    a ``_SUCCESS`` marker), sorted by name."""
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(glob) or []
    return sorted(str(st.getPath().getParent().toString()) for st in statuses)


def without_stored(df: DataFrame, path: str, keys: Sequence[str], date_col: str) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are not yet stored at ``path``, a table
    partitioned by ``date_col`` (one of the keys). Reads the keys of stored
    partitions from the first to the last date in ``df`` only; finding these
    two dates evaluates ``df`` once more, so persist what is costly in it."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        return df
    day = F.unix_date(date_col)
    first, last = df.agg(F.min(day), F.max(day)).first()
    if first is None:
        return df
    dates = F.col(date_col).between(F.date_from_unix_date(F.lit(first)), F.date_from_unix_date(F.lit(last)))
    stored = spark.read.schema(df.schema).parquet(path).where(dates).select(*keys)
    return df.join(stored, list(keys), "left_anti")


def append_partitioned(df: DataFrame, path: str, partition_col: str = "reading_date") -> None:
    """Append rows to a table partitioned by ``partition_col``, creating it if absent.

    A rebalance by the partition column clusters each partition value's rows
    into few tasks, so few files are written per partition, while adaptive
    execution splits a value with very many rows (a busy day) over several
    tasks instead of funnelling it through one.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("append")
        .partitionBy(partition_col)
        .parquet(path)
    )


def snapshot_table(df: DataFrame, dest: str, partition_col: str | None = None) -> None:
    """Write ``df`` to a new location, failing if it already exists."""
    writer = df.write.mode("errorifexists")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(dest)


def export_json(df: DataFrame, dest: str) -> None:
    """Write rows as JSON lines that keep every key, nulls written as JSON null."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(dest)
