"""The largest inner products against all products of made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starloom.llm import top_products as T


def floors(vector, scale):
    return [min(T.LARGEST, max(-T.LARGEST, math.floor(scale * float(x)))) for x in vector]


def by_all_products(rows, every, k, scale):
    whole = {i: floors(v, scale) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], start=1)]
    return out


def some_vectors():
    """Directions around a few centres, lengths that differ widely, and many copies of one vector."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = centres[rng.integers(0, 6, 700)] + rng.normal(size=(700, 12)) * rng.choice([0.02, 0.5], (700, 1))
    rows *= rng.lognormal(0, 1, (700, 1))
    rows[200:400] = rows[200]
    rows = [r.tolist() for r in rows]
    rows[5], rows[7], rows[10], rows[20], rows[30] = None, [None] * 12, [math.nan] * 12, [math.inf] * 12, []
    rows[40], rows[50] = [0.0] * 12, rows[50][:4]
    return list(enumerate(rows))


@pytest.fixture()
def small_buckets(monkeypatch):
    monkeypatch.setattr(T, "BUCKET_VECTORS", 40)
    monkeypatch.setattr(T, "BLOCK_QUERIES", 16)


@pytest.mark.parametrize("scale", [256, 1 << 22])  # the larger one needs whole-number products
def test_equals_all_products(spark, small_buckets, scale):
    rows = some_vectors()
    vectors = T.whole_vectors(spark.createDataFrame(rows, "key long, x array<double>"), "key", "x", scale)
    got = T.largest_products(vectors, vectors.where("id % 10 = 0"), 5)
    assert sorted(map(tuple, got.collect())) == by_all_products(rows, 10, 5, scale)


def test_both_ways_of_leaving_out_are_used_and_lose_nothing():
    rng = np.random.default_rng(1)
    vectors = np.rint(rng.normal(size=(500, 8)) * 100)
    bucket = T.Bucket(np.arange(500).astype("<i8").tobytes(), vectors.astype("<i4").tobytes())
    queries = vectors[:20] * 2
    scores = queries @ vectors.T
    direction = queries[0] / np.linalg.norm(queries[0])
    assert bucket.in_range(direction, 0.999) is not None and bucket.in_range(direction, 0.1) is None
    bounds = np.sort(scores, axis=1)[:, -3].copy()
    got = sorted(T.best_of_bucket(bucket, np.arange(1000, 1020), queries, bounds, 3))
    assert got == sorted((1000 + q, int(i), int(scores[q, i])) for q in range(20) for i in np.argsort(-scores[q], kind="stable")[:3])


def test_few_or_no_vectors(spark):
    schema = "id long, v array<int>"
    none = spark.createDataFrame([], schema)
    one, two = spark.createDataFrame([(1, [3])], schema), spark.createDataFrame([(1, [3]), (2, [-4])], schema)
    assert T.largest_products(none, none, 5).collect() == []
    assert T.largest_products(one, one, 5).collect() == []
    assert sorted(map(tuple, T.largest_products(two, two, 5).collect())) == [(1, 1, 2, -12), (2, 1, 1, -12)]
