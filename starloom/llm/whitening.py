"""Whitening of embeddings: uncorrelated components with variance 1.

The components are the leading eigenvectors of the vectors' covariance, found
without ever building the covariance.  A pass over the data multiplies it with
a block of a few vectors: every task centres its part X of the data and returns
the sum X'(XQ), as small as the block Q.  Chebyshev polynomials of the
covariance, evaluated by their recurrence with one pass a degree, shrink the
part of the block that belongs to small eigenvalues.  Rayleigh-Ritz then finds
the best eigenvectors within the block.  This is repeated until their residuals
show that they are exact to double precision.

Repeated vectors count once, so that copies do not pull the components towards
themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import materialize, read_corpus

#: Columns of the block for each component; the spare ones speed up the others.
BLOCK_PER_COMPONENT = 3
#: Polynomial degree, and so passes over the data, between two Rayleigh-Ritz steps.
DEGREE = 10
#: Passes with a single vector that find the range of the eigenvalues.
RANGE_PASSES = 8
#: Largest residual of a component, as a part of the largest eigenvalue.
RESIDUAL = 1e-13
#: Eigenvalues below this part of the largest one are zero up to rounding; such components have no variance to scale.
SMALLEST = 1e-10
#: Vectors that are packed into one matrix.
MATRIX_ROWS = 4096
#: Coordinates beyond this count as this.
LARGEST = 1 << 40

Multiply = Callable[[np.ndarray], np.ndarray]


def lower_end(multiply: Multiply, size: int, rng: np.random.Generator) -> float:
    """About the smallest eigenvalue, by a few Lanczos steps."""
    start = rng.normal(size=size)
    basis = (start / np.linalg.norm(start))[:, None]
    steps = min(RANGE_PASSES, size)
    projected = np.zeros((steps, steps))
    for i in range(steps):
        image = multiply(basis[:, i:])[:, 0]
        projected[: i + 1, i] = projected[i, : i + 1] = basis.T @ image
        for _ in range(2):
            image -= basis @ (basis.T @ image)
        length = np.linalg.norm(image)
        if length <= 1e-12 * max(1e-300, np.abs(projected).max()):
            return max(0.0, float(np.linalg.eigvalsh(projected[: i + 1, : i + 1])[0]))
        basis = np.column_stack([basis, image / length])
    return max(0.0, float(np.linalg.eigvalsh(projected)[0]))


def leading_eigenvectors(multiply: Multiply, size: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest eigenvalues of a symmetric, positive matrix given by its products, and their eigenvectors as columns.

    If a step gains less than a digit, the block is widened; at full width Rayleigh-Ritz is exact.
    """
    rng, n = np.random.default_rng(0), min(n, size)
    low, width, before = lower_end(multiply, size, rng), min(size, BLOCK_PER_COMPONENT * n), np.inf
    block = np.linalg.qr(rng.normal(size=(size, width)))[0]
    while True:
        image = multiply(block)
        projected = block.T @ image
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image[:, :n] - block[:, :n] * values[:n], axis=0).max()
        if residual <= RESIDUAL * values[0] or block.shape[1] == size:
            return values[:n], block[:, :n]
        if residual > before / 10:
            width = min(size, 2 * width)
        before = residual

        # The polynomial is at most 1 in size between ``low`` and the smallest value of the block, and grows fast above.
        low = min(low, values[-1])
        centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-3 * values[0])
        last, now = block, (image - centre * block) / half
        for _ in range(DEGREE - 1):
            scale = np.abs(now).max()
            last, now = now / scale, (2 * (multiply(now) - centre * now) / half - last) / scale
        fresh = rng.normal(size=(size, width - now.shape[1])) * np.abs(now).max() * 1e-3
        block = np.linalg.qr(np.column_stack([now, fresh]))[0]


@dataclass
class Whitening:
    """Components fitted to ``n`` distinct vectors with the coordinate sums ``sums``."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole numbers ``rows - base`` and the rest of the mean, a fraction below 1, so that no digit is lost."""
        return _centred(rows, self.n, self.sums)

    def project(self, rows: np.ndarray) -> np.ndarray:
        near, rest = self.centred(rows)
        return (near - rest) @ self.vectors / np.sqrt(self.values)


def _centred(rows: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    base = np.array([s // n for s in sums], np.int64)
    return rows - base, np.array([(s % n) / n for s in sums])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), MATRIX_ROWS):
            part = batch.column(0).slice(start, MATRIX_ROWS)
            yield pa.RecordBatch.from_pydict({"n": [len(part)], "rows": [part.flatten().to_numpy().astype("<i8").tobytes()]})


def _sum_of(matrices, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``compute(matrix)`` over all matrices, added up per task and then in a tree, so that the driver gets few of them."""

    def part(rows) -> Iterator[np.ndarray]:
        total = None
        for row in rows:
            value = compute(np.frombuffer(row.rows, "<i8").reshape(row.n, -1))
            total = value if total is None else total + value
        if total is not None:
            yield total

    return matrices.mapPartitions(part).treeReduce(lambda a, b: a + b)


def fit(vectors: DataFrame, n_components: int) -> Whitening | None:
    """Fit to the distinct vectors in column ``x`` (whole numbers, all of one length); None if there are none."""
    packed = materialize(vectors.select("x").distinct().mapInArrow(_pack, "n long, rows binary"), "distinct-vectors")
    if packed.isEmpty():
        return None
    matrices = packed.rdd
    # As objects, sums are exact at any size.
    n, *sums = _sum_of(matrices, lambda rows: np.array([len(rows), *rows.sum(axis=0).tolist()], object)).tolist()

    def multiply(block: np.ndarray) -> np.ndarray:
        def compute(rows: np.ndarray) -> np.ndarray:
            near, rest = _centred(rows, n, sums)
            centred = near - rest
            return centred.T @ (centred @ block)

        return _sum_of(matrices, compute) / n

    def squares(rows: np.ndarray) -> np.ndarray:
        near, rest = _centred(rows, n, sums)
        return np.square(near - rest).sum()

    total = float(_sum_of(matrices, squares)) / n
    if not total:
        return Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    values, components = leading_eigenvectors(multiply, len(sums), n_components)
    some = values > SMALLEST * values[0]
    fitted = Whitening(n, sums, values[some], components[:, some], total)
    fitted.identity_error = _identity_error(matrices, fitted)
    return fitted


def _identity_error(matrices, fitted: Whitening) -> float:
    """How far the covariance of the whitened fit vectors is from the identity, by its largest difference."""

    def moments(rows: np.ndarray) -> np.ndarray:
        white = fitted.project(rows)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    found = _sum_of(matrices, moments) / fitted.n
    covariance = found[:-1] - np.outer(found[-1], found[-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, n_components: int) -> DataFrame:
    """Fit to the vectors ``x`` (whole numbers) of all rows and return each row's components, a row for each.

    Returns vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (squared distance to the mean, times n squared; null
    where a long cannot hold it), whitened (the row's value), explained (the
    component's part of all variance) and identity_error (how far the whitened
    fit vectors' covariance is from the identity).

    Components without variance are left out, so equal vectors, or a single
    one, give no rows.  Rows that repeat a vec_id are kept.  All vectors must
    have the same length, see ``whole_vectors``.
    """
    fitted = fit(vectors, n_components)
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        k, offset = len(fitted.values), np.array([s % fitted.n for s in fitted.sums])
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            near, rest = fitted.centred(rows)
            # n times x, less the sum of all, without the large common part of both
            small = np.square(fitted.n * (near - rest)).sum(axis=1) < 2.0**62
            exact = near * fitted.n - offset
            deviations = [int(d) if ok else _long_or_none(r, offset, fitted.n) for d, ok, r in zip(np.square(exact).sum(axis=1), small, near)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(batch) * k, fitted.n)),
                    pa.array(deviations, pa.int64()).take(pa.array(np.repeat(np.arange(len(batch)), k))),
                    pa.array(fitted.project(rows).ravel()),
                    pa.array(np.tile(fitted.values / fitted.total_variance, len(batch))),
                    pa.array(np.full(len(batch) * k, fitted.identity_error)),
                ],
                names=[column.split()[0] for column in WHITENED.split(", ")],
            )

    return vectors.select("vec_id", "x").mapInArrow(apply, WHITENED)


def _long_or_none(near: np.ndarray, offset: np.ndarray, n: int) -> int | None:
    total = sum((x * n - o) ** 2 for x, o in zip(near.tolist(), offset.tolist()))
    return total if total < 1 << 63 else None


def whole_vectors(rows: DataFrame, scale: int, shift: int) -> DataFrame:
    """``vec_id`` and ``x``, each coordinate of ``embedding`` times ``scale``, rounded down, plus ``shift``.

    Vectors that are null, empty or hold null or non-finite coordinates are
    left out.  So are vectors of another length than most; of equally frequent
    lengths, the largest counts.
    """
    scaled = F.transform("embedding", lambda c: F.floor(F.least(F.greatest(c.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))) + shift)
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = rows.where(F.size("embedding") > 0).where(~odd)
    usual = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("embedding") == (usual.length if usual else 0)).select("vec_id", scaled.alias("x"))


def whitened_embeddings(spark: SparkSession, source_dir: str, n_components: int = 16) -> DataFrame:
    """The leading components of all embeddings, in steps of 1/64 of a coordinate."""
    vectors = whole_vectors(read_corpus(spark, source_dir, "embeddings"), 64, 1_000_000)
    return whiten(vectors, n_components)
