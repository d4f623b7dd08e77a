"""Score documents with a bigram language model of their corpus.

A pair of words that other documents hold too scores its share among all uses
of its first word; any other pair backs off to a part of the second word's
share of all words (stupid backoff). The count tables hold every word and
every pair of the corpus.

Pairs of each document meet their counts in partitions by hash, and the sums
for each document are joined to the word counts. The most frequent pairs and words would make
some of these joins very uneven. Their number is limited, so their exact
counts are sent to all tasks instead, which leaves the joins to all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glasshouse.llm.staging import saved
from glasshouse.llm.words import ALPHANUMERIC, Words, mix, slices, words_of

#: Pairs, and words, that all tasks get the counts of. This only sets how a
#: count is looked up, never what it is.
FREQUENT = 1 << 18
#: Stands before the first word of a text.
START = 0
#: Factor of the score when a pair backs off.
BACKOFF = 0.4
#: Words that a task counts before it hands the counts on.
WORDS_AT_ONCE = 4_000_000
_LOW = 0xFFFFFFFF


def _ids(words: Words) -> np.ndarray:
    """A 32-bit hash of every word, so that a pair of them makes one key."""
    return np.maximum(words.hashes >> np.uint64(32), np.uint64(START + 1))


def _pairs(words: Words) -> np.ndarray:
    """Each word with the one before it, or with the start of its text."""
    second = _ids(words)
    first = np.concatenate((np.full(1, START, np.uint64), second[:-1]))[:len(second)]
    first[words.first[:-1][words.counts > 0]] = START
    return ((first << np.uint64(32)) | second).view(np.int64)


def _words_and_starts(words: Words) -> np.ndarray:
    starts = np.full(np.count_nonzero(words.counts), START, np.int64)
    return np.concatenate((_ids(words).view(np.int64), starts))


def _totals(texts: DataFrame, values: Callable[[Words], np.ndarray], least: int = 1) -> DataFrame:
    """How often each value that ``values`` makes of words occurs in all texts;
    occurrences among a few million words count from ``least`` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, part in slices(batch.column(1)):
                held.append(values(words_of(part, ALPHANUMERIC)))
                size += len(held[-1])
                if size > WORDS_AT_ONCE:
                    yield table(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield table(np.concatenate(held))

    def table(found: np.ndarray) -> pa.RecordBatch:
        found, counts = np.unique(found, return_counts=True)
        often = counts >= least
        return pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(counts[often].astype(np.int64))], ["entry", "n"])

    return texts.mapInArrow(run, "entry bigint, n bigint").groupBy("entry").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.desc("n"), "entry").limit(FREQUENT)


def _first(entry: Column) -> Column:
    return F.shiftrightunsigned(entry, 32)


def _second(entry: Column) -> Column:
    return entry.bitwiseAND(F.lit(_LOW))


def _find(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the sorted ``known``, and whether it does."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def _frequent_pairs(texts: DataFrame, word_counts: DataFrame, total: int) -> tuple[np.ndarray, ...]:
    """The most frequent pairs in order, their exact counts, and the logarithms
    of their first words' counts and of their scores when they back off."""
    likely = np.sort(_most_frequent(_totals(texts, _pairs, least=3)).select("entry").toArrow().column(0).to_numpy())
    shared = texts.sparkSession.sparkContext.broadcast(likely)

    def frequent(words: Words) -> np.ndarray:
        pairs = _pairs(words)
        return pairs[_find(pairs, shared.value)[1]]

    counts = saved(_totals(texts, frequent), "frequent-pairs")
    firsts = word_counts.select(F.col("entry").alias("first"), F.log("n").alias("uses"))
    seconds = word_counts.select(F.col("entry").alias("second"), F.log(F.col("n") * (BACKOFF / total)).alias("alone"))
    rows = (counts.withColumn("first", _first(F.col("entry"))).withColumn("second", _second(F.col("entry")))
            .join(firsts, "first").join(seconds, "second").select("entry", "n", "uses", "alone").toArrow().sort_by("entry"))
    return tuple(rows.column(i).to_numpy() for i in range(4))


def _exploded(texts: DataFrame, frequent: tuple[np.ndarray, ...]) -> DataFrame:
    """A row for each distinct pair of a document, with ``times``. Frequent
    pairs are scored at once and make one row for each document, with their
    number as ``known`` and their ``score``."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, together, uses, alone = shared.value
        for batch in batches:
            for low, part in slices(batch.column(1)):
                words = words_of(part, ALPHANUMERIC)
                pairs, owner = _pairs(words), words.owners()
                _, spot, times = np.unique(
                    mix(pairs.view(np.uint64)) + mix(owner.astype(np.uint64)), return_index=True, return_counts=True)
                pairs, owner = pairs[spot], owner[spot]
                at, known = _find(pairs, entries)
                at, n, own = at[known], times[known], owner[known]
                elsewhere = together[at] - n
                score = n * np.where(elsewhere > 0, np.log(np.maximum(elsewhere, 1)) - uses[at], alone[at])
                docs, rare = len(part), np.flatnonzero(~known)
                none = np.zeros(len(rare), np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(low + np.concatenate((np.arange(docs), owner[rare])))),
                    pa.array(np.concatenate((np.zeros(docs, np.int64), pairs[rare])), mask=np.arange(docs + len(rare)) < docs),
                    pa.array(np.concatenate((np.zeros(docs, np.int64), times[rare]))),
                    pa.array(np.concatenate((np.bincount(own, weights=n, minlength=docs).astype(np.int64), none))),
                    pa.array(np.concatenate((np.bincount(own, weights=score, minlength=docs).astype(np.float64), none)))],
                    ["doc", "entry", "times", "known", "score"])

    none = F.lit(0).cast("bigint")
    schema = texts.select("doc", F.when(none == 0, none).alias("entry"), none.alias("times"), none.alias("known"),
                          F.lit(0.0).alias("score")).schema
    # Rows of frequent pairs have no key; that of their document spreads them.
    return texts.mapInArrow(run, schema).withColumn("entry", F.coalesce("entry", F.xxhash64("doc")))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_words`` and ``log_score``, the sum of the words' log scores, for each id.

    Words are runs of digits, letters and non-ASCII characters, ASCII letters
    in lower case, told apart by 32-bit hashes. Null and empty texts have no
    words and a score of 0. Each row counts as a document of its own when its
    pairs are looked for elsewhere; rows that share an id are summed up.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    word_counts = saved(_totals(texts, _words_and_starts), "word-counts")
    total = word_counts.where(F.col("entry") != START).agg(F.sum("n")).first()[0] or 1
    pairs = _exploded(texts, _frequent_pairs(texts, word_counts, total))
    # Counts of pairs and the documents' pairs meet in one shuffle by the pairs' hash.
    pairs = pairs.withColumn("elsewhere", F.sum("times").over(Window.partitionBy("entry")) - F.col("times"))
    elsewhere = F.col("elsewhere")

    # log(elsewhere / uses of the first word), or log(BACKOFF * second word / total):
    # either takes the count of one word, which is joined after summing up.
    rated = pairs.select(
        "doc", "known", "times",
        F.when(elsewhere > 0, _first(F.col("entry"))).otherwise(_second(F.col("entry"))).alias("word"),
        F.when(elsewhere > 0, -F.col("times")).otherwise(F.col("times")).alias("sign"),
        (F.col("score") + F.col("times") * F.when(elsewhere > 0, F.log(elsewhere)).otherwise(F.log(F.lit(BACKOFF / total)))).alias("score"))
    common = saved(_most_frequent(word_counts), "common-words").select(F.col("entry").alias("word"), F.log("n").alias("common"))
    settled = F.col("common").isNotNull() | (F.col("times") == 0)
    summed = (rated.join(F.broadcast(common), "word", "left")
              .withColumn("score", F.col("score") + F.coalesce(F.col("sign") * F.col("common"), F.lit(0.0)))
              # Negative keys match no word and keep a document's rows together.
              .withColumn("word", F.when(settled, F.shiftrightunsigned(F.xxhash64("doc"), 1) * -1 - 1).otherwise(F.col("word")))
              .groupBy("doc", "word")
              .agg(F.sum(F.col("known") + F.col("times")).alias("n_words"), F.sum("sign").alias("sign"), F.sum("score").alias("score")))
    rest = word_counts.select(F.col("entry").alias("word"), F.log("n").alias("uncommon"))
    return (summed.join(rest, "word", "left")
            .groupBy(F.col("doc").alias(id_col))
            .agg(F.sum("n_words").alias("n_words"),
                 F.sum(F.col("score") + F.coalesce(F.col("sign") * F.col("uncommon"), F.lit(0.0))).alias("log_score")))
