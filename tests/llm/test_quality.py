"""The quality classifier on held-out labels and odd input."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import quality as Q


def test_held_out_accuracy(spark, sf01):
    scored = Q.document_quality(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").select((F.col("predicted") == F.col("quality")).cast("int").alias("right"))
    assert rows.agg(F.avg("right")).first()[0] > 0.93
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert scored.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()


def test_isotonic_is_monotone_and_keeps_the_mean():
    values, weights = np.array([0.0, 1.0, 0.0, 0.5, 0.4, 1.0]), np.array([1.0, 2.0, 1.0, 1.0, 3.0, 1.0])
    fitted = Q.isotonic(values, weights)
    assert (np.diff(fitted) >= 0).all() and np.isclose((fitted * weights).sum(), (values * weights).sum())
    assert Q.isotonic(np.zeros(0), np.zeros(0)).size == 0


def test_statistics_are_finite_for_odd_texts():
    for text in ("", " ", "\n\n", "x", "\ud800", "\0", "ß" * 300_000, "a\n" * 50_000):
        assert np.isfinite(Q.text_statistics(text)).all() and len(Q.text_statistics(text)) == Q.STATISTICS


def test_filter_keeps_rows_and_columns(spark):
    # Made-up documents: good ones of words, bad ones of symbols; odd rows beside them.
    good = [(i, f"These are plain words number {i} in a sentence. " * (i % 5 + 1), "en", 1) for i in range(120)]
    bad = [(i, "$$$ *** &&& ### %%% " * (i % 7 + 1), "en", 0) for i in range(120, 200)]
    rows = [(i, t, s, "c") for i, t, s, _ in good + bad] + [(None, "Plain words in a sentence here.", None, None), (500, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([(i, q, None) for i, _, _, q in good + bad] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    kept = Q.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(120))) >= 115 and len(ids & set(range(120, 200))) <= 2
    assert Q.keep_good_documents(docs.limit(0), labels).count() == 0
    assert Q.keep_good_documents(docs, labels.limit(0)).count() == len(rows)
