"""Whiten vectors: project them on their principal components, at variance 1.

The covariance comes from variances alone. For two dimensions a and b,
``2 cov(a, b) = var(a + b) - var(a) - var(b)``, so one pass sums the squares of
every centred dimension and of every sum of two. Entries are whole numbers and
so are all sums; the matrix is exact until it is rounded to floating point for
the eigenvectors. Its size depends on the vectors' length only.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors handled at once; their sums of squares fit 64 bits.
BLOCK = 4096
#: Centred entries up to this size are summed in 64 bits, others as Python's
#: unbounded whole numbers.
SMALL = 1 << 20
#: Components with less than this share of the total variance count as empty.
EMPTY = 1e-13

_EXACT = pa.decimal128(38, 0)


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``entries``, floor(scale c) + shift of each component c.

    Vectors that are null or hold a null or non-finite component are left out,
    as are those with a component beyond 2**50, which has no exact value.
    """
    c = F.col(f"`{vector_col}`").cast("array<double>")
    bad = F.exists(c, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) > float(1 << 50)))
    return (vectors.where(c.isNotNull() & ~bad)
            .select(F.col(f"`{id_col}`").alias("vec_id"), F.transform(c, lambda v: F.floor(v * scale).cast("bigint") + shift).alias("entries")))


def _blocks(batches: Iterator[pa.RecordBatch], column: str, width: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of vectors as matrices; missing entries are 0."""
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK):
            part = batch.slice(low, BLOCK)
            lists = part.column(column)
            lengths = np.diff(lists.offsets.to_numpy())
            out = np.zeros((len(lengths), lengths.max(initial=0) if width is None else width), np.int64)
            out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
            yield part, out


def _rows(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the sum of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(0, object)
        for _, block in _blocks(batches, "entries"):
            count += len(block)
            part = block.astype(object).sum(axis=0) if np.abs(block).max(initial=0) > 1 << 50 else block.sum(axis=0).astype(object)
            if len(part) > len(total):
                part, total = total, part
            total[:len(part)] += part
        if count:
            yield _rows({"at": ([-1, *range(len(total))], pa.int32()), "total": ([Decimal(int(t)) for t in (count, *total)], _EXACT)})

    found = vectors.select("entries").mapInArrow(add, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    sums = {at: int(total) for at, total in found.collect()}
    return sums.pop(-1, 0), [sums[i] for i in range(len(sums))]


def _centred(block: np.ndarray, middle: list[int]) -> np.ndarray:
    """Entries less the whole part of their mean, in 64 bits if they are small."""
    z = block - np.array(middle, np.int64)
    return z if np.abs(z).max(initial=0) <= SMALL else z.astype(object)


def _covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance matrix, divisor n, each entry rounded once."""
    width, middle = len(sums), [s // n for s in sums]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = np.zeros((width, width), object)
        seen = False
        for _, block in _blocks(batches, "entries", width):
            seen, z = True, _centred(block, middle)
            for a in range(width):
                pairs = z[:, a:] + z[:, a:a + 1]
                pairs[:, 0] = z[:, a]
                squares[a, a:] += (pairs * pairs).sum(axis=0).astype(object)
        if seen:
            a, b = np.triu_indices(width)
            yield _rows({"a": (a, pa.int32()), "b": (b, pa.int32()), "squares": ([Decimal(int(s)) for s in squares[a, b]], _EXACT)})

    found = (vectors.select("entries").mapInArrow(add, "a int, b int, squares decimal(38,0)")
             .groupBy("a", "b").agg(F.sum("squares").alias("squares")).collect())
    # What is left of each sum after its mean's whole part makes centring exact.
    left = [s - n * m for s, m in zip(sums, middle)]
    spread = {(a, b): n * int(q) - (left[a] if a == b else left[a] + left[b]) ** 2 for a, b, q in found}
    out = np.zeros((width, width))
    for (a, b), both in spread.items():
        twice = 2 * both if a == b else both - spread[a, a] - spread[b, b]
        out[a, b] = out[b, a] = twice / (2 * n * n)
    return out


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector's whitened coordinates, one row for each component.

    ``vectors`` has ``vec_id`` and ``entries``, as ``whole_numbers`` makes
    them; missing entries of shorter vectors are 0. The fit covers all of them.
    Components are numbered from 1 by falling variance. Returns ``vec_id``,
    ``component``, ``n`` (vectors), ``deviation`` (the vector's squared distance
    from the mean, times n squared, exact), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``, the largest
    difference between the whitened vectors' covariance and the identity. A
    component without variance has a null ``whitened`` and is left out of
    ``identity_error``. No vectors give no rows.
    """
    spark, schema = vectors.sparkSession, (
        f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double")
    n, sums = _sums(vectors)
    if not sums:
        return spark.createDataFrame([], schema)
    width, middle = len(sums), [s // n for s in sums]
    covariance = _covariance(vectors, n, sums)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    full = values > EMPTY * total
    project = directions[:, full] / np.sqrt(values[full])
    left = np.array([s - n * m for s, m in zip(sums, middle)], object)
    rest = np.array([int(x) / n for x in left])

    def whitened(z: np.ndarray) -> np.ndarray:
        return (z.astype(float) - rest) @ project

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((full.sum() + 1, full.sum()))
        for _, block in _blocks(batches, "entries", width):
            y = whitened(_centred(block, middle))
            held += np.vstack((y.T @ y, y.sum(axis=0)))
        a, b = np.indices(held.shape).reshape(2, -1)
        yield _rows({"a": (a, pa.int32()), "b": (b, pa.int32()), "total": (held.ravel(), pa.float64())})

    error = 0.0
    if full.any():
        products = np.zeros((full.sum() + 1, full.sum()))
        for a, b, value in (vectors.select("entries").mapInArrow(multiply, "a int, b int, total double")
                            .groupBy("a", "b").agg(F.sum("total")).collect()):
            products[a, b] = value / n
        error = float(np.abs(products[:-1] - np.outer(products[-1], products[-1]) - np.eye(full.sum())).max())
    explained = np.clip(values / total, 0, None) if total else np.zeros(len(values))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for part, block in _blocks(batches, "entries", width):
            z = _centred(block, middle)
            farthest = n * (int(np.abs(z).max(initial=0)) + 1)
            wide = z if width * farthest**2 < 1 << 63 else z.astype(object)
            deviation = ((wide * n - left.astype(wide.dtype)) ** 2).sum(axis=1)
            out = np.full((len(z), count), np.nan)
            out[:, full] = whitened(z)
            at = np.repeat(np.arange(len(z)), count)
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id").take(pa.array(at)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(z))),
                pa.array(np.full(len(at), n)), pa.array([Decimal(int(d)) for d in deviation], _EXACT).take(pa.array(at)),
                pa.array(out.ravel(), mask=np.tile(~full, len(z))), pa.array(np.tile(explained, len(z))), pa.array(np.full(len(at), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "entries").mapInArrow(rows, schema)
