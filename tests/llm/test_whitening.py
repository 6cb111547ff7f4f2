"""Components against a dense eigendecomposition, deviations against whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starloom.llm import whitening as W


@pytest.mark.parametrize("size, spread", [(3, 1.0), (40, 0.0), (40, 0.3), (200, 0.01), (200, 3.0)])
def test_eigenvectors_of_any_spectrum(size, spread):
    rng = np.random.default_rng(size)
    q = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = np.sort(np.exp(rng.normal(size=size) * spread))[::-1]
    matrix = (q * values) @ q.T
    found, vectors = W.leading_eigenvectors(lambda block: matrix @ block, size, 5)
    np.testing.assert_allclose(found, values[:5], rtol=1e-11)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-11 * values[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def embeddings():
    rng = np.random.default_rng(9)
    rows = (rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) / 5).tolist()
    rows[50:250] = [rows[50]] * 200
    rows[1], rows[2], rows[3], rows[4], rows[5], rows[6] = None, [None] * 20, [math.nan] * 20, [-math.inf] * 20, [], [0.5]
    return [(i, row, "other") for i, row in enumerate(rows)]


def test_equals_dense_decomposition(spark):
    rows = embeddings()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    got = W.whiten(W.whole_vectors(table, 64, 1_000_000), 4).toPandas().sort_values(["vec_id", "component"])
    kept = [(i, [math.floor(64 * c) + 1_000_000 for c in v]) for i, v, _ in rows if i not in range(1, 7)]
    fit = np.array(sorted({tuple(x) for _, x in kept}), float)
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]

    assert got.vec_id.tolist() == [i for i, _ in kept for _ in range(4)] and set(got.n) == {n}
    assert got.deviation.tolist()[::4] == [sum((n * a - s) ** 2 for a, s in zip(x, sums)) for _, x in kept]
    expected = (np.array([x for _, x in kept]) - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    white = got.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-8)
    np.testing.assert_allclose(got.explained[:4], values / np.square(centred).sum() * n, rtol=1e-10)
    assert got.identity_error.nunique() == 1 and got.identity_error.iloc[0] < 1e-9


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5, 1.0])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]):
        assert W.whiten(W.whole_vectors(spark.createDataFrame(rows, schema), 64, 0), 16).collect() == []


def test_fewer_dimensions_than_components(spark):
    table = spark.createDataFrame([(1, [0.0, 3.0]), (2, [1.0, 3.0]), (3, [3e30, 3.0])], "vec_id long, embedding array<double>")
    got = W.whiten(W.whole_vectors(table, 64, 0), 16).collect()
    assert {(r.vec_id, r.component) for r in got} == {(1, 1), (2, 1), (3, 1)}
