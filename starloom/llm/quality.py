"""A text-quality classifier.

Every text is described by a few statistics: sizes, shares of character
classes, and how much of it repeats.  Random Fourier features turn a linear
model over them into an approximation of one with a Gaussian kernel.  The
model is a ridge regression.  Its normal equations are sums over rows, so
each partition adds up its own and only matrices of fixed size are combined.
The sums are kept by fold; leaving one out gives, without another pass over
the data, a model that has not seen the fold's rows.  Scores from those
models are calibrated against the labels by isotonic regression.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.bit_filter import build_filter, keep_listed
from starloom.llm.storage import materialize, read_corpus

FEATURES = 200  # random Fourier features
BANDWIDTH = 3.0  # of the Gaussian kernel, in standard deviations of a statistic
RIDGE = 0.3
FOLDS = 5
GRID = 1000  # steps that scores are rounded to for the calibration
ACCEPTED = 0.7

#: Classes of bytes; then those of letters outside ASCII, and all other bytes.
_CLASSES = [string.ascii_uppercase, string.ascii_lowercase, string.digits, " ", "\n", ".,;:", "!?", "'\"()-"]
_CLASS_OF = np.full(256, len(_CLASSES) + 1)
_CLASS_OF[128:] = len(_CLASSES)
for _number, _class in enumerate(_CLASSES):
    _CLASS_OF[list(_class.encode())] = _number
STATISTICS = 8 + len(_CLASSES) + 2


def text_statistics(text: str) -> np.ndarray:
    """Statistics of a text, finite for any text."""
    words, lines = text.split(), [x for x in text.split("\n") if x]
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(_CLASS_OF[data], minlength=len(_CLASSES) + 2) / max(1, len(data))
    distinct = Counter(words)
    n = max(1, len(words))
    return np.array(
        [
            np.log1p(len(text)),
            np.log1p(len(words)),
            np.log1p(len(text) / n),
            np.log1p(len(words) / max(1, len(lines))),
            len(distinct) / n,
            max(distinct.values(), default=0) / n,
            len(set(lines)) / max(1, len(lines)),
            sum(len(w) == 1 for w in distinct) / max(1, len(distinct)),
            *shares,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Scores statistics between 0 and 1; higher means that a good label is likelier."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        raw = fourier_features((statistics - self.mean) / self.scale) @ self.weights
        # A small part of the raw score keeps texts apart that share a calibrated level.
        return 0.999 * np.interp(raw, self.steps, self.levels) + 0.001 * np.clip(raw, 0, 1)


def fourier_features(x: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    random = np.random.default_rng(11)
    directions = random.normal(0, 1 / BANDWIDTH, (x.shape[1], FEATURES))
    waves = np.cos(np.clip(x, -10, 10) @ directions + random.uniform(0, 2 * np.pi, FEATURES))
    return np.hstack([waves * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, v, n), (b, w, m) = blocks[-2:]
            blocks[-2:] = [[(a * v + b * w) / (v + w), v + w, n + m]]
    return np.concatenate([np.full(n, mean) for mean, _, n in blocks]) if blocks else np.zeros(0)


def _sum_of_rows(rows: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of what ``add`` makes of (statistics, labels, folds): summed per partition, then in a tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                total += add(x, batch.column(1).to_numpy(), batch.column(2).to_numpy())
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]}, schema=pa.schema([("total", pa.binary())]))

    sums = rows.select("statistics", "label", "fold").mapInArrow(run, "total binary").rdd
    return sums.map(lambda r: np.frombuffer(r.total)).treeReduce(np.add).reshape(shape)


def fit(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier.

    ``described`` has doc_id and statistics, ``labels`` has doc_id and quality
    (1 good, 0 bad).  All labelled rows are used; those with a null label or id
    are not.  Without any, every text scores 1, so that nothing is rejected.
    """
    rows = described.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id").select(
        "statistics", F.col("quality").cast("double").alias("label"), F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")
    )
    rows = materialize(rows, "labelled-statistics")
    moments = _sum_of_rows(rows, (3, STATISTICS), lambda x, y, f: np.array([np.full(STATISTICS, len(x)), x.sum(0), (x**2).sum(0)]))
    n = moments[0, 0]
    if not n:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.eye(FEATURES + 1)[-1], np.zeros(1), np.ones(1))
    mean = moments[1] / n
    scale = np.sqrt(np.maximum(moments[2] / n - mean**2, 1e-8))
    width = FEATURES + 1

    def equations(x: np.ndarray, y: np.ndarray, folds: np.ndarray) -> np.ndarray:
        z = fourier_features((x - mean) / scale)
        return np.array([z[folds == k].T @ np.column_stack([z, y])[folds == k] for k in range(FOLDS)])

    by_fold = _sum_of_rows(rows, (FOLDS, width, width + 1), equations)

    def solve(sums: np.ndarray) -> np.ndarray:
        return np.linalg.solve(sums[:, :-1] + np.diag([RIDGE] * FEATURES + [1e-6]), sums[:, -1])

    total = by_fold.sum(0)
    unseen = np.array([solve(total - by_fold[k]) for k in range(FOLDS)])

    @F.pandas_udf("double")
    def raw_score(statistics: pd.Series, fold: pd.Series) -> pd.Series:
        z = fourier_features((np.vstack(statistics) - mean) / scale)
        return pd.Series((z * unseen[fold.to_numpy()]).sum(1))

    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw_score("statistics", "fold"))) * GRID)
    # At most 3 * GRID + 1 rows.
    steps = rows.groupBy(step.alias("step")).agg(F.avg("label").alias("label"), F.count(F.lit(1)).alias("n")).orderBy("step").toPandas()
    levels = isotonic(steps["label"].to_numpy(), steps["n"].to_numpy())
    return QualityModel(mean, scale, solve(total), steps["step"].to_numpy() / GRID, levels)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def describe(texts: pd.Series) -> pd.Series:
    """The statistics of every text; null counts as empty."""
    return texts.map(lambda text: text_statistics(text or ""))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_statistics(model: QualityModel) -> Callable[[Column], Column]:
    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.vstack(statistics)) if len(statistics) else np.zeros(0))

    return score


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score ACCEPTED or more, unchanged; the model is fitted on their labelled ones."""
    # Only texts that may have a label are described to fit the model.
    low_bits = F.col("doc_id").cast("long").bitwiseAND(F.lit((1 << 62) - 1)).alias("low")
    labelled = build_filter(labels.where("quality is not null and doc_id is not null").select(low_bits), "low")
    learned = keep_listed(docs.where(~is_held_out(F.col("doc_id"))).select("doc_id", "text", low_bits), "low", labelled)
    model = fit(learned.select("doc_id", describe("text").alias("statistics")), labels)

    @F.pandas_udf("boolean")
    def is_good(texts: pd.Series) -> pd.Series:
        statistics = [text_statistics(text or "") for text in texts]
        return pd.Series(model.score(np.vstack(statistics)) >= ACCEPTED if len(texts) else np.zeros(0, bool))

    return docs.where(is_good("text"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores for the whole ``documents`` table.

    Returns doc_id, held_out (whether the row's label was kept from the model),
    score and predicted (1 from ACCEPTED on).
    """
    docs = read_corpus(spark, source_dir, "documents")
    described = materialize(docs.select("doc_id", describe("text").alias("statistics")), "text-statistics")
    held_out = is_held_out(F.col("doc_id"))
    model = fit(described.where(~held_out), read_corpus(spark, source_dir, "labels"))
    scored = described.select("doc_id", held_out.alias("held_out"), score_statistics(model)("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
