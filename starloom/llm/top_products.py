"""Exact search for the vectors with the largest inner products.

Vectors are sorted by length and cut into buckets of similar length.  A query
that already has ``k`` candidates only needs vectors whose product is at least
its ``k``-th best so far.  For a bucket, that is a least cosine: the product
divided by the lengths of the query and of the bucket's longest vector.

* Above 1, the whole bucket is left out.
* A high cosine leaves little room for each coordinate of a match, most of all
  for the query's largest one.  The bucket's vectors in that range are found
  by binary search in a sorted coordinate.
* A low cosine says little about coordinates; then vectors that are too short
  are left out.

Both ways only leave out vectors that cannot be among the ``k`` best.  All
others are verified by their product, in whole numbers.  The first bucket, with
the longest vectors, gives every query its first bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.storage import materialize, read_corpus

#: Vectors of a bucket and queries of a block: about 2 MB and 0.5 MB at 64 coordinates.
BUCKET_VECTORS = 8192
BLOCK_QUERIES = 2048
#: Buckets that share one copy of the query blocks when they are joined.
BUCKETS_PER_LANE = 4
#: Products of one bucket are computed for this many queries at a time.
QUERIES_AT_A_TIME = 256
#: Searching by coordinate handles queries one by one, so it must leave out all but this part of a bucket.
COORDINATE_SHARE = 1 / 16
#: Coordinates beyond this count as this, so that a product of up to 2048 coordinates fits a long.
LARGEST = 1 << 26

PACKED = "pack long, n int, length double, ids binary, vectors binary"


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``, each coordinate times ``scale`` and rounded down, up to ``LARGEST`` on either side of zero.

    Rows without an id or a vector, and vectors that hold null or non-finite
    coordinates, are left out.
    """
    scaled = F.transform(vector, lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int"))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(~odd).select(F.col(key).alias("id"), scaled.alias("v"))


def _pack(size: int):
    """Pack sorted rows (id, v) into matrices of up to ``size`` rows; shorter vectors end in zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                widths = np.diff(part.column(1).offsets.to_numpy())
                matrix = np.zeros((len(part), int(widths.max())), "<i4")
                matrix[np.arange(matrix.shape[1]) < widths[:, None]] = part.column(1).flatten().to_numpy()
                lengths = np.linalg.norm(matrix.astype(np.float64), axis=1)
                row = {"pack": number, "n": len(part), "length": float(lengths.max()), "ids": part.column(0).to_numpy().astype("<i8").tobytes(), "vectors": matrix.tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema=schema)
                number += 1

    schema = pa.schema([("pack", pa.int64()), ("n", pa.int32()), ("length", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())])
    return run


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Matrices of vectors (id, v) of similar length.  Equal lengths are spread by id."""
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    order = [F.col("square").desc(), F.col("id")]
    rows = vectors.withColumn("square", square).repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.select("id", "v").mapInArrow(_pack(size), PACKED)


class Bucket:
    """Vectors of similar length, in ascending order of their ids."""

    def __init__(self, ids: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, "<i8")
        order = np.argsort(self.ids, kind="stable")
        self.ids = self.ids[order]
        self.vectors = np.frombuffer(vectors, "<i4").reshape(len(order), -1)[order].astype(np.float64)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = float(self.lengths.max())
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _by_coordinate(self, f: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of the vectors by coordinate ``f`` of their directions, and its sorted values."""
        if f not in self._sorted:
            values = self.vectors[:, f] / np.maximum(self.lengths, 1)
            order = np.argsort(values)
            self._sorted[f] = order, values[order]
        return self._sorted[f]

    def in_range(self, direction: np.ndarray, cosine: float) -> np.ndarray | None:
        """The vectors whose largest coordinate allows ``cosine`` with ``direction``, or None if these are too many.

        With a coordinate q of the query and p of the vector, both of length 1,
        the cosine is at most q p + sqrt((1 - q^2) (1 - p^2)).
        """
        f = int(np.argmax(np.abs(direction[: self.vectors.shape[1]])))
        q = min(1.0, max(-1.0, float(direction[f])))
        room = np.sqrt(max(0.0, 1 - q * q) * max(0.0, 1 - cosine * cosine)) + 1e-9
        order, values = self._by_coordinate(f)
        low = np.searchsorted(values, q * cosine - room) if -q < cosine else 0
        high = np.searchsorted(values, q * cosine + room, "right") if q < cosine else len(values)
        return np.sort(order[low:high]) if high - low <= COORDINATE_SHARE * len(values) else None


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; in doubles where these hold every partial sum."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    if len(queries) and len(vectors) and np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max() >= 1 << 52:
        return queries.astype(np.int64) @ vectors.T.astype(np.int64)
    return queries @ vectors.T


def best_of_bucket(bucket: Bucket, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """Each query's ``k`` best vectors of the bucket (query, vector, score) that reach its bound; ties go to smaller ids."""
    lengths = np.linalg.norm(queries, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = np.where(lengths * bucket.longest > 0, bounds / (lengths * bucket.longest), np.where(bounds > 0, np.inf, -np.inf))
        shortest = np.where(bounds > 0, bounds / lengths, 0.0) * (1 - 1e-9)
    together = []
    for i in np.flatnonzero(cosines <= 1 + 1e-9).tolist():
        near = bucket.in_range(queries[i] / lengths[i], min(1.0, float(cosines[i]))) if cosines[i] > 0 else None
        if near is None:
            together.append(i)
        else:
            yield from _choose(ids[[i]], _products(queries[[i]], bucket.vectors[near]), bucket.ids[near], bounds[[i]], k)
    for start in range(0, len(together), QUERIES_AT_A_TIME):
        part = np.array(together[start : start + QUERIES_AT_A_TIME])
        long_enough = bucket.lengths >= shortest[part].min()
        vectors, names = (bucket.vectors, bucket.ids) if long_enough.all() else (bucket.vectors[long_enough], bucket.ids[long_enough])
        yield from _choose(ids[part], _products(queries[part], vectors), names, bounds[part], k)


def _choose(ids: np.ndarray, scores: np.ndarray, names: np.ndarray, bounds: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """The first ``k`` scores of each row, largest first.  ``names`` ascend, and argmax returns the first of equal scores."""
    if not scores.size:
        return
    low = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
    scores[ids[:, None] == names[None, :]] = low  # a query is no match of its own
    rows = np.arange(len(ids))
    for _ in range(min(k, len(names))):
        at = np.argmax(scores[rows], axis=1)
        best = scores[rows, at]
        some = (best > low) & (best >= bounds[rows])
        rows, at, best = rows[some], at[some], best[some]
        if not len(rows):
            return
        yield from zip(ids[rows].tolist(), names[at].tolist(), best.astype(np.int64).tolist())
        scores[rows, at] = low


def _search(k: int):
    """For rows of a bucket and a query block with its bounds: the best vectors of the bucket for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, bucket = None, None
        for batch in batches:
            for i in range(len(batch)):
                pack, block, *values = (column[i].as_py() for column in batch.columns)
                if pack != last:
                    last, bucket = pack, Bucket(values[0], values[1])
                ids = np.frombuffer(values[2], "<i8")
                queries = np.frombuffer(values[3], "<i4").reshape(len(ids), -1).astype(np.float64)
                bounds = np.frombuffer(values[4], "<f8") if values[4] else np.full(len(ids), -np.inf)
                hits = list(best_of_bucket(bucket, ids, queries, bounds, k))
                columns = [[block] * len(hits), *(zip(*hits) if hits else ([], [], []))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["block", "query_id", "vec_id", "score"])

    return run


def _best(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` first hits of each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _add_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """To each query block, the best known ``k``-th score per query and the least length of a vector that may reach one."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, known = np.frombuffer(row["query_ids"], "<i8"), {r["query_id"]: r["score"] for r in row["known"] or []}
            bounds = np.array([known.get(i, -np.inf) for i in ids.tolist()])
            lengths = np.linalg.norm(np.frombuffer(row["queries"], "<i4").reshape(len(ids), -1).astype(np.float64), axis=1)
            needed = np.where(bounds > 0, bounds / np.maximum(lengths, 1), 0.0).min() * (1 - 1e-9)
            yield pa.RecordBatch.from_pydict(
                {"block": [row["block"]], "query_ids": [row["query_ids"]], "queries": [row["queries"]], "bounds": [bounds.astype("<f8").tobytes()], "needed": [float(needed)]}
            )


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank (from 1), vec_id and score.

    Both tables have an ``id`` and a vector ``v`` of whole numbers, see
    ``whole_vectors``.  A query's own id is never among its results.  Ties go to
    the smaller id.  A query with fewer than ``k`` other vectors gets them all.
    Shorter vectors count as if they ended in zeros.  Rows of ``vectors`` that
    repeat an id are vectors of their own; of queries that do, the smallest
    vector counts.
    """
    buckets = materialize(packed(vectors, BUCKET_VECTORS), "buckets")
    blocks = packed(queries.groupBy("id").agg(F.min("v").alias("v")), BLOCK_QUERIES)
    blocks = materialize(blocks.select(F.col("pack").alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "query-blocks")
    found = buckets.agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("length", "pack")).alias("longest")).first()
    lanes, first = max(1, -(-found.n // BUCKETS_PER_LANE)), found.longest.pack if found.n else -1

    def search(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("pack", "block", "ids", "vectors", "query_ids", "queries", "bounds")
        return pairs.mapInArrow(_search(k), "block long, query_id long, vec_id long, score long")

    # One bucket at first, so its size is bounded; it meets every query block.
    one = F.broadcast(buckets.where(F.col("pack") == first).withColumn("lane", F.lit(0)))
    hits = materialize(search(blocks.withColumns({"lane": F.lit(0), "bounds": F.lit(None).cast("binary")}).join(one, "lane")), "first-hits")

    known = _best(hits, k).where(F.col("rank") == k).groupBy("block").agg(F.collect_list(F.struct("query_id", "score")).alias("known"))
    bounded = blocks.join(known, "block", "left").mapInArrow(_add_bounds, "block long, query_ids binary, queries binary, bounds binary, needed double")
    bounded = materialize(bounded, "bounded-queries").withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    others = buckets.where(F.col("pack") != first).withColumn("lane", F.pmod(F.xxhash64("pack"), F.lit(lanes)).cast("int"))
    more = search(others.join(bounded, (others.lane == bounded.lane) & (others.length >= bounded.needed)))
    return _best(hits.union(more), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches among all embeddings for each one whose id is divisible by ``every``."""
    vectors = whole_vectors(read_corpus(spark, source_dir, "embeddings"), "vec_id", "embedding", scale)
    return largest_products(vectors, vectors.where(F.col("id") % every == 0), k)
