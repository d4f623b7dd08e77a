"""Intermediate tables and Arrow functions that extend rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glasshouse.sources.tables import new_scratch_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder of ``spark.checkpoint.dir`` and read
    it back: later steps neither repeat its work nor depend on executors that
    may be lost, and Spark knows the table's size when it picks joins."""
    path = new_scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def extend_rows(
    docs: DataFrame,
    text_col: str,
    work: Callable[[pa.Array, pa.Array], dict[str, pa.Array]],
    fields: str,
    keep: list[str] | None = None,
    given: tuple[str, ...] = (),
) -> DataFrame:
    """Add columns that ``work`` computes from a text column, batch by batch.

    ``work`` gets the texts and a struct array of the columns ``given``; it
    returns one array per name in ``fields`` (a DDL string). Only these go
    through Python; kept columns, by default all of ``docs``, stay where they
    are. A new column replaces a kept one of the same name.
    """
    added = StructType.fromDDL(fields)
    names = [f.name for f in added]
    taken = {n.lower() for n in names}
    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep) if c.lower() not in taken]

    def run(texts: pa.Array, rows: pa.Array) -> pa.Array:
        out = work(texts, rows)
        return pa.StructArray.from_arrays([out[n] for n in names], names)

    # Spark may repeat a deterministic function's work in a later filter.
    once = F.arrow_udf(run, added).asNondeterministic()
    new = free_name(docs, "new")
    rows = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in given])
    return docs.select(*kept, once(F.col(f"`{text_col}`").cast("string"), rows).alias(new)).select(*kept, f"{new}.*")
