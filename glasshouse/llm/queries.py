"""The corpus jobs over a folder of tables, one function each.

Every function takes (spark, tables_dir), reads whole tables and returns one
DataFrame; the operators behind them are general and live beside this module.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glasshouse.llm import (
    chat, chat_repair, decontaminate, language_model, licenses, mixing, near_duplicates, quality, token_counts, vector_search, warc, whitening)

from glasshouse.sources.tables import new_scratch_dir


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words belong to passages of benchmark
    items, and a digest of those items' ids."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _read(spark, tables_dir, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % 3
    return docs.select("source").distinct().select("source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), place + 1).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words a mix of 150 % of the corpus takes from it."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, source_weights(docs))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates.similar_groups(_read(spark, tables_dir, "documents"))


def good_labels(labels: DataFrame) -> DataFrame:
    """Labelled documents; the target is text of good quality that isn't toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("target"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that read like those labelled good, with their log ratio."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_text_model(docs, good_labels(_read(spark, tables_dir, "labels")))
    return quality.resample(docs, model, keep=["doc_id"])


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.quantized(_read(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    path = new_scratch_dir(spark, "archives")
    warc.write_archives(_read(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def chat_digests(examples: DataFrame) -> DataFrame:
    """What formatted examples hold, by conversation: its turns, and all text
    that is trained on, both read back from the examples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, loss, last, rows = None, None, "", []
        for batch in batches:
            for key, text, start, end in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if loss is None or key != conv:
                    if loss is not None:
                        rows.append(summary(conv, last, loss, chars, formatted))
                    conv, loss, chars, formatted = key, hashlib.sha256(), 0, 0
                reply = chat.unescape(text[start:end])
                loss.update(reply.encode())
                chars, formatted, last = chars + len(reply), formatted + len(text), text
            yield table(rows)
            rows = []
        if loss is not None:
            yield table([summary(conv, last, loss, chars, formatted)])

    def summary(conv, last, loss, chars, formatted) -> tuple:
        turns = chat.read_turns(last)
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        return conv, len(turns), digest.hexdigest(), chars, loss.hexdigest(), formatted

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                 "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    # The last example of a conversation holds all of its turns.
    return (examples.repartition("conv_id").sortWithinPartitions("conv_id", "example")
            .select("conv_id", "text", "loss_start", "loss_end")
            .mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common license notices in documents."""
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    return licenses.find_licenses(_read(spark, tables_dir, "documents"), notices)


def fluency_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score by a language model of the whole corpus."""
    return language_model.score_documents(_read(spark, tables_dir, "documents"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What it takes to repair each conversation of ``turns``, and a digest of
    the repaired one. Conversations that have no turns left get zeros."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, found = None, None
        for batch in batches:
            keys, digests = [], []
            for key, line in zip(*(batch.column(i).to_pylist() for i in range(2))):
                if found is not None and key == conv:
                    found.update(b"\n")
                else:
                    if found is not None:
                        keys.append(conv)
                        digests.append(found.hexdigest())
                    conv, found = key, hashlib.sha256()
                found.update(line.encode())
            yield table(keys, digests)
        if found is not None:
            yield table([conv], [found.hexdigest()])

    def table(keys: list, digests: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])

    summaries, repaired = chat_repair.repair_chats(turns)
    digests = (repaired.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
               .mapInArrow(digest, "conv_id bigint, repaired_sha256 string"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversations.select("conv_id").distinct().join(summaries, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and in tokens, and whether it exceeds a
    context of 1,024 tokens. ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(_read(spark, tables_dir, "documents"), path, keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's first 32 whitened coordinates."""
    vectors = whitening.whole_numbers(_read(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return whitening.whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
