"""Keep documents that read like a set of good ones, by importance resampling.

Two generative models over hashed features, one of target texts and one of
raw texts, give each document the log ratio of its probabilities. Documents
are then drawn without replacement, in proportion to a power of that ratio:
each gets Gumbel noise on top of its scaled log ratio and the highest stay.

Features are the words of a text, its runs of symbols and its immediately
repeated words, each with the order of magnitude of its count, so that one
odd mark and hundreds of them are different things.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.staging import extend_rows, free_name, saved
from glasshouse.llm.words import ALPHANUMERIC, byte_table, mix, slices, words_of

FEATURE_BITS = 20
#: Most labelled rows that the models are fitted on.
SAMPLE_ROWS = 20_000
#: Standard errors by which a feature's log ratio is drawn towards 0.
CAUTION = 1.5
#: The noise is this many times weaker than in plain resampling.
SHARPNESS = 10.0

_SYMBOLS = byte_table(bytes(b for b in range(256) if not 33 <= b < 127 or chr(b).isalnum()))
_REPEATED = np.uint64(0x2545F4914F6CDD1D)


def _features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of texts: where it starts, its length, and the distinct
    features of its texts with the text that each belongs to."""
    for low, part in slices(texts):
        words, marks = words_of(part, ALPHANUMERIC), words_of(part, _SYMBOLS)
        owner = words.owners()
        again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))
        cells = np.concatenate((words.hashes, marks.hashes, np.full(len(again), _REPEATED)))
        owners = np.concatenate((owner, marks.owners(), owner[again]))
        keys = np.sort((owners << FEATURE_BITS) | (cells >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        size = np.log2(np.diff(np.append(start, len(keys))) + 0.5).astype(np.uint64)
        keys = keys[start]
        cell = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.uint64)
        yield low, len(part), (mix(cell + (size << np.uint64(32))) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), keys >> FEATURE_BITS


@dataclass
class TextModel:
    """Log ratio of each feature between target and raw texts, and the lowest
    log ratio of a document that counts as a target text."""

    weights: np.ndarray
    cut: float


def _log_ratios(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    out = [np.bincount(owner, weights=weights[cells], minlength=n) for _, n, cells, owner in _features(texts)]
    # Without any features, numpy counts in integers.
    return np.concatenate([np.zeros(0), *out]).astype(np.float64)


def fit_text_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> TextModel:
    """Fit on labelled documents: ``labels`` has the id and a boolean ``target``.

    At most ``SAMPLE_ROWS`` labelled rows are used, picked by a hash of their
    id. Three quarters of them give the models: raw texts are all of these,
    target texts those labelled so. The rest place the cut between the two
    kinds. Without rows of both kinds every document counts as a target text.
    """
    order = F.xxhash64(F.lit("sample"), "id")
    sample = (labels.select(F.col(id_col).cast("string").alias("id"), "target").dropna().orderBy(order, "id", "target")
              .limit(SAMPLE_ROWS).withColumn("fit", F.pmod(order, F.lit(4)) > 0).collect())
    known = docs.sparkSession.sparkContext.broadcast({r.id: (r.target, r.fit) for r in sample})
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))

    def labelled(batch: pa.RecordBatch, fit: bool) -> tuple[pa.Array, np.ndarray]:
        marks = [known.value.get(i) for i in batch.column(0).to_pylist()]
        at = [i for i, m in enumerate(marks) if m and m[1] == fit]
        return batch.column(1).take(pa.array(at, pa.int64())), np.array([marks[i][0] for i in at], bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(1 << FEATURE_BITS, np.int64), np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            found, good = labelled(batch, True)
            for low, n, cells, owner in _features(found):
                raw += np.bincount(cells, minlength=len(raw))
                target += np.bincount(cells[good[low: low + n][owner]], minlength=len(raw))
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["cell", "raw", "target"])

    counts = (texts.mapInArrow(count, "cell bigint, raw bigint, target bigint")
              .groupBy("cell").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    raw, target = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    raw[counts.column(0).to_numpy()], target[counts.column(0).to_numpy()] = (counts.column(i).to_numpy() for i in (1, 2))
    if not 0 < target.sum() < raw.sum():
        return TextModel(np.zeros(1 << FEATURE_BITS, np.float32), -np.inf)
    expected = raw * (target.sum() / raw.sum())
    ratio = np.log((target + 1) / (expected + 1))
    error = np.sqrt(1 / (target + 1) + 1 / (expected + 1))
    weights = (np.sign(ratio) * np.maximum(0, np.abs(ratio) - CAUTION * error)).astype(np.float32)
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, good = labelled(batch, False)
            yield pa.RecordBatch.from_arrays([pa.array(_log_ratios(found, model.value)), pa.array(good)], ["ratio", "target"])

    rated = texts.mapInArrow(rate, "ratio double, target boolean").toArrow()
    return TextModel(weights, _best_cut(rated.column(0).to_numpy(), rated.column(1).to_numpy(zero_copy_only=False)))


def _best_cut(ratios: np.ndarray, good: np.ndarray) -> float:
    """The cut that gets the largest shares of both kinds right; halfway to the
    next lower ratio, so that documents just like known ones pass."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(-ratios, kind="stable")
    ratios, good = ratios[order], good[order]
    right = np.cumsum(good) / good.sum() - np.cumsum(~good) / (~good).sum()
    ends = np.append(np.flatnonzero(np.diff(ratios)), len(ratios) - 1)
    best = ends[np.argmax(right[ends])]
    return float((ratios[best] + ratios[best + 1]) / 2) if best + 1 < len(ratios) else -np.inf


def _with_keys(docs: DataFrame, model: TextModel, id_col: str, text_col: str, keep: list[str] | None, key: str = "_key") -> DataFrame:
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    rated = extend_rows(docs, text_col, lambda texts, rows: {"log_ratio": pa.array(_log_ratios(texts, weights.value))},
                        "log_ratio double", keep)
    return rated.withColumn(key, F.col("log_ratio") * SHARPNESS + _gumbel(F.col(id_col)))


def _gumbel(key: Column) -> Column:
    """Gumbel noise that depends on a row's key alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("draw"), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def _kth_highest(keys: DataFrame, k: int) -> float:
    """The value that ``k`` keys reach, by histograms that narrow in on it."""
    low, high = keys.agg(F.min("_key"), F.max("_key")).first()
    for _ in range(5):
        width = (high - low) / 1024
        if width <= 0 or low + width == low:
            break
        cell = F.least(F.lit(1023), F.floor((F.col("_key") - low) / width))
        counts = dict(keys.where((F.col("_key") >= low) & (F.col("_key") <= high)).groupBy(cell.alias("c")).count().collect())
        for c in range(1023, -1, -1):
            if counts.get(c, 0) >= k:
                break
            k -= counts.get(c, 0)
        low, high = low + c * width, min(high, low + (c + 1) * width)
    return low


def resample(
    docs: DataFrame, model: TextModel, k: int | None = None, id_col: str = "doc_id", text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """The ``k`` documents drawn by importance, with their ``log_ratio``.

    ``k`` defaults to the number of documents that the model counts as target
    texts. ``keep`` names the columns to return, all by default. The draw
    depends on ids and texts only, so reruns agree; rows equal in both stay or
    go together. Null and empty texts have a log ratio of 0.
    """
    rated = saved(_with_keys(docs, model, id_col, text_col, [id_col]).select("log_ratio", "_key"), "ratios")
    if k is None:
        k = rated.where(F.col("log_ratio") >= F.lit(model.cut)).count()
    least = _kth_highest(rated, k) if 0 < k and rated.count() > k else (-np.inf if k else np.inf)
    columns = None if keep is None else [*dict.fromkeys([*keep, id_col])]
    key = free_name(docs, "key")
    drawn = _with_keys(docs, model, id_col, text_col, columns, key).where(F.col(key) >= F.lit(float(least))).drop(key)
    return drawn if keep is None else drawn.select(*keep, "log_ratio")
