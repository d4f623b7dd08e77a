"""Mix sources to target weights without sorting documents.

Every document has a 64-bit hash of its key. A source that gives part of its
documents gives those with the lowest hashes, up to a threshold. The threshold
comes from a histogram of sizes over ranges of the hash; only the range in
which the budget runs out is refined, until single documents decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glasshouse.llm.staging import saved

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Each level splits a range of the hash into 2**12 parts; three levels tell
#: 2**36 ranges apart.
LEVELS, LEVEL_BITS = 3, 12


def word_count(text: Column) -> Column:
    """Number of words in a text; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _source_key(source: Column) -> Column:
    """A source's name as a join key that also holds nulls."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _place(key: Column, text: Column) -> Column:
    """A document's place in its source: the top bits of its key's hash, or of
    its text's if it has no key."""
    return F.shiftrightunsigned(F.xxhash64(key, F.when(key.isNull(), text)), 64 - LEVELS * LEVEL_BITS)


def share_budget(sources: DataFrame, budget: Column, max_repeat: float) -> DataFrame:
    """Share a budget among sources by weight.

    ``sources`` has a row for each source with ``source_key``, ``source_size``
    and ``weight``. No target exceeds ``max_repeat`` times its source's size;
    what a full source can't take goes to the others by their weights. Adds
    ``target``.
    """
    limit = F.col("source_size") * F.lit(float(max_repeat))
    filling = Window.orderBy(limit / F.col("weight"), "source_key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # If this source and all that fill up later shared what is left, this is
    # what each unit of weight would get.
    level = ((budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = sources.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), F.col("_level")))
    ranked = ranked.withColumn("_first", F.min(fits).over(everything)["_level"])
    return ranked.withColumn(
        "target", F.coalesce(F.least(limit, F.col("_first") * F.col("weight")), limit)).drop("_level", "_first")


def thresholds(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each source's last, partial repeat ends.

    ``sized`` has ``source_key``, ``size`` and ``place`` for each document.
    Returns the sources with ``repeats``, which all documents get, and
    ``threshold``: documents with a lower place get one more.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    edge = (sources.withColumn("repeats", F.floor(ratio))
            .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
            .withColumn("threshold", F.lit(0).cast("bigint")))
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * LEVEL_BITS
        prefix = F.shiftrightunsigned("place", shift)
        inside = sized.join(edge.select("source_key", F.col("threshold").alias("_at")), "source_key").where(
            F.shiftrightunsigned(prefix, LEVEL_BITS) == F.col("_at"))
        histogram = inside.groupBy("source_key", prefix.alias("_range")).agg(F.sum("size").alias("_size"))
        upto = Window.partitionBy("source_key").orderBy("_range")
        histogram = histogram.withColumn("_end", F.sum("_size").over(upto))
        last = level == LEVELS - 1
        # The range where the budget runs out; at the end, the nearer side of it.
        over = F.col("_end") - F.col("_size") / 2 > F.col("rest") if last else F.col("_end") > F.col("rest")
        first = (histogram.join(edge.select("source_key", "rest"), "source_key")
                 .groupBy("source_key")
                 .agg(F.min(F.when(over, F.struct("_range", (F.col("_end") - F.col("_size")).alias("_used"))))
                      .alias("_edge"), F.max("_range").alias("_top")))
        edge = (edge.join(first, "source_key", "left")
                .withColumn("threshold", F.coalesce(
                    F.col("_edge._range"), F.col("_top") + (1 if last else 0),
                    F.shiftleft("threshold", LEVEL_BITS)))
                .withColumn("rest", F.col("rest") - F.coalesce(F.col("_edge._used"), F.lit(0)))
                .drop("_edge", "_top"))
        edge = saved(edge, "mix-edges")
    return edge.drop("rest")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_repeat: float = 2.0,
    key_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How many times each document enters a mix of its sources.

    ``weights`` has ``source`` and a positive ``weight`` for each source; the
    mix takes ``share`` times all words. Adds to every row of ``docs``:
    ``size`` (its words), ``source_size``, ``target`` (words wanted of its
    source) and ``repeats`` (0: left out). A source's ``size * repeats`` sums
    to its target up to about half a document. The choice depends on the
    documents' keys, or texts where a key is null, so reruns agree; rows that
    share a key enter together. A null source is a source of its own, a null text has size 0.
    """
    sized = saved(docs.select(
        _source_key(F.col(source_col)).alias("source_key"), word_count(F.col(text_col)).alias("size"),
        _place(F.col(key_col), F.col(text_col)).alias("place")), "mix-sizes")
    sizes = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(weights.select(
        _source_key(F.col("source")).alias("source_key"), F.col("weight").cast("double").alias("weight")), "source_key")
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    plan = thresholds(sized, saved(share_budget(weighted.withColumn("_total", total), F.col("_total"), max_repeat)
                                   .drop("_total"), "mix-targets"))
    added = ["size", "source_size", "target", "repeats"]
    rows = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added],
        word_count(F.col(text_col)).alias("size"), _source_key(F.col(source_col)).alias("_source_key"),
        _place(F.col(key_col), F.col(text_col)).alias("_place"))
    plan = plan.select(
        F.col("source_key").alias("_source_key"), "source_size", "target", F.col("repeats").alias("_all"), F.col("threshold").alias("_threshold"))
    return (rows.join(plan, "_source_key")
            .withColumn("repeats", F.col("_all") + (F.col("_place") < F.col("_threshold")).cast("bigint"))
            .drop("_source_key", "_place", "_all", "_threshold"))
