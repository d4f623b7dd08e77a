"""Whitening against numpy on small matrices."""

from __future__ import annotations

import numpy as np
import pytest

from glasshouse.llm import whitening


def whitened(spark, rows, components=32):
    vectors = spark.createDataFrame(rows, "id long, v array<double>, component string").repartition(3)
    return whitening.whiten(whitening.whole_numbers(vectors, "id", "v"), components)


@pytest.mark.parametrize("size", [1, 1e5])
def test_equals_numpy(spark, size):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * size
    odd = [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, "")]
    found = whitened(spark, [(i, v.tolist(), "") for i, v in enumerate(values)] + odd, 4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(values * 64).astype(np.int64) + 1_000_000
    deviation = [sum(int(e) ** 2 for e in 300 * row - x.sum(axis=0)) for row in x]
    assert [int(d) for d in found.deviation[::4]] == deviation
    centred = x - x.mean(axis=0)
    e, u = np.linalg.eigh(centred.T @ centred / 300)
    e, u = e[::-1], u[:, ::-1]
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(centred @ u / np.sqrt(e))[:, :4], atol=1e-7)
    assert np.allclose(got.T @ got / 300, np.eye(4), atol=1e-9)
    assert np.allclose(found.explained[:4], e[:4] / e.sum())
    assert found.identity_error.nunique() == 1 and found.identity_error.iloc[0] < 1e-9


def test_vectors_without_variance(spark):
    # Repeated ids and rows stay, and the third entry is missing once.
    found = whitened(spark, [(1, [1.0, 2.0, 0.0], ""), (1, [1.0, 2.0, 0.0], ""), (None, [3.0, 2.0], "")]).orderBy("component").collect()
    assert len(found) == 9 and all(r.n == 3 for r in found)
    # The shift applies to whole entries only, so a missing one differs from 0.
    assert sum(r.whitened is None for r in found) == 6


def test_one_vector_and_none(spark):
    assert [(r.whitened, r.explained) for r in whitened(spark, [(1, [0.5], "")]).collect()] == [(None, 0.0)]
    assert whitened(spark, []).collect() == []
    assert whitened(spark, [(1, [], "")]).collect() == []
