"""Exact search for the vectors with the highest inner products.

Queries are sparse rows of integer weights. Each of a query's terms scatters
its weight, times the posting weights of that term, into a dense array of
scores over a block of vectors. The best of each block are selected without
sorting it, then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasshouse.llm.staging import saved

#: Queries sent to all tasks at once; more queries take several passes.
QUERY_BLOCK = 16_384
#: Vectors scored at once.
VECTOR_BLOCK = 4_096


def quantized(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Whole-number weights, floor(256 x) of each component x. Vectors that are
    null, or hold a null or non-finite component, are left out, as are those
    without an id."""
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad)
            .select(F.col(id_col).cast("bigint").alias("vec_id"), F.transform(x, lambda v: F.floor(v * 256).cast("bigint")).alias("weights")))


def _matrix(weights: pa.Array) -> np.ndarray:
    """Rows of weights, the shorter ones filled up with zeros."""
    lengths = np.diff(weights.offsets.to_numpy())
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = weights.flatten().to_numpy()
    return out


def _scores(queries: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Term-at-a-time scores of a block: postings has a row for each term."""
    scores = np.zeros((len(queries), postings.shape[1]), np.int64)
    lists = [(np.flatnonzero(row), row) for row in postings]
    for row, query in zip(scores, queries):
        for term in np.flatnonzero(query[:len(lists)]):
            held, weights = lists[term]
            if len(held) == len(weights):
                row += query[term] * weights
            else:
                row[held] += query[term] * weights[held]
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k highest scores, ties to smaller ids."""
    least = np.full((len(scores), 1), np.iinfo(np.int64).min)
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
    row, col = np.nonzero(scores >= least)
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], col[keep]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` other vectors with the highest scores.

    Both tables have ``vec_id`` and ``weights``, as ``quantized`` makes them. A
    query's own id is no match for it; of queries that share an id, the one with
    the least weights, compared in order, is answered. Missing components count as 0. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id.
    """
    total = queries.count()
    blocks = max(1, -(-total // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = []
    for number in range(blocks):
        rows = queries.where(block == number).groupBy("vec_id").agg(F.min("weights").alias("weights")).toArrow().combine_chunks()
        ids, weights = (rows.column(c).combine_chunks() for c in ("vec_id", "weights"))
        weights = weights.chunk(0) if isinstance(weights, pa.ChunkedArray) and weights.num_chunks else weights
        ids = ids.to_numpy()
        shared = queries.sparkSession.sparkContext.broadcast((ids, _matrix(weights) if len(ids) else np.zeros((0, 0), np.int64)))
        found.append(_search(vectors, shared, k))
        if blocks > 1:
            found[-1] = saved(found[-1], "matches")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _search(vectors: DataFrame, shared, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        for batch in batches:
            for low in range(0, batch.num_rows, VECTOR_BLOCK):
                part = batch.slice(low, VECTOR_BLOCK)
                ids, postings = part.column(0).to_numpy(), np.ascontiguousarray(_matrix(part.column(1)).T)
                for first in range(0, len(queries), 256):
                    names = query_ids[first: first + 256]
                    scores = _scores(queries[first: first + 256], postings)
                    row, col = _best(np.where(names[:, None] == ids, np.iinfo(np.int64).min, scores), ids, k)
                    other = names[row] != ids[col]
                    row, col = row[other], col[other]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[row]), pa.array(ids[col]), pa.array(scores[row, col])], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.select("vec_id", "weights").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
