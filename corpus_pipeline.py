"""Clean a corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``docs``; the last adds how often each one enters the mix.
``run`` applies all stages to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.llm import decontaminate, mixing, near_duplicates, quality, queries
from glasshouse.llm.staging import saved


#: Rows of text that Python workers get at once, instead of Spark's 10,000:
#: texts are long, and a batch is held several times while it is worked on.
ROWS_AT_ONCE = 1000


def _limit_batches(spark: SparkSession) -> None:
    """Lower the session's batch size. It stays so, since stages run when their
    result is used."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, min(ROWS_AT_ONCE, int(spark.conf.get(name))))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that don't read like those labelled good."""
    _limit_batches(spark)
    labels = queries.good_labels(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    model = quality.fit_text_model(docs, labels)
    return quality.resample(docs, model).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows that share an id count by their own texts. Of rows equal in id and text,
    the first in the order of their columns stays. Rows without an id stay.
    """
    _limit_batches(spark)
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_id")), "repeated")
    # Numbers from 2**62 on stand for a text under an id that several rows have.
    own = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1) + (1 << 62)
    numbered = docs.join(repeated, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "_id", F.when(F.col("_id").isNull(), F.col("doc_id").cast("bigint")).otherwise(own))
    groups = near_duplicates.similar_groups(numbered, "_id")
    # The smallest number isn't that of the smallest id where several rows have it.
    first = (groups.where(F.col("_id") >= 1 << 62).join(numbered.where(F.col("_id") >= 1 << 62).select("_id", "doc_id"), "_id")
             .groupBy("component_id").agg(F.min(F.struct("doc_id", "_id")).alias("first"))
             .where((F.col("component_id") >= 1 << 62) | (F.col("first.doc_id") < F.col("component_id"))))
    stays = F.coalesce("first._id", "component_id")
    dropped = saved(groups.join(first, "component_id", "left").where(F.col("_id") != stays).select("_id").distinct(), "copies")
    left = numbered.join(dropped, "_id", "left_anti")
    once = left.where(F.col("_id") >= 1 << 62).groupBy("_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return left.where(F.col("_id").isNull() | (F.col("_id") < 1 << 62)).select(*docs.columns).unionByName(once)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that are mostly such passages."""
    _limit_batches(spark)
    clean = decontaminate.remove_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources by weight; ``repeats`` tells how often a document enters."""
    return mixing.mix_sources(docs, queries.source_weights(docs)).where("repeats > 0").select(*docs.columns, "repeats")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("mixing sources", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written and read again."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir.rstrip("/")), name.replace(" ", "-"))
    return docs
