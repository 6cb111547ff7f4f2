"""The corpus pipeline from end to end on made-up documents, and on odd tables."""

from __future__ import annotations

import random

import corpus_pipeline as P


def tables(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_decisions_take_effect(spark, scratch):
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))

    item = prose(40)
    good = [(i, prose(150), "en", f"s{i % 3}", 1) for i in range(90)]
    bad = [(100 + i, "$$$ *** &&& " * 40, "en", "s0", 1) for i in range(30)]
    copies = [(200 + i, good[0][1] + f" tail{i}", "en", "s1", 1) for i in range(20)]
    leaks = [(300 + i, prose(60) + " " + item, "en", "s2", 1) for i in range(5)]
    tables(spark, scratch, good + bad + copies + leaks, [(d[0], int(d[0] < 100), 0) for d in good + bad], [(1, item)])
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in P.STAGES[:-1]:
        columns = docs.columns
        docs = P.materialize(stage(spark, docs, scratch), "test")
        assert docs.columns == columns, name
        kept.append(sorted({r.doc_id for r in docs.select("doc_id").collect()}))
    clean = {d[0] for d in good}
    assert not {d[0] for d in bad} & set(kept[0]) and clean <= set(kept[0])
    assert clean <= set(kept[1]) and not {d[0] for d in copies} & set(kept[1])
    assert set(kept[2]) == clean
    assert set(kept[3]) <= clean
    encoded = P.run(spark, scratch).collect()
    assert {r.doc_id for r in encoded} == set(kept[3])


def test_odd_and_empty_tables(spark, scratch):
    odd = [(1, None, None, None, None), (1, None, None, None, None), (None, "Some words here to keep.", None, "a", 5), (2, "", "x", "", 0)]
    tables(spark, f"{scratch}/odd", odd, [(None, None, None), (1, None, 0)], [(None, None)])
    assert P.run(spark, f"{scratch}/odd").count() > 0
    tables(spark, f"{scratch}/empty", [], [], [])
    assert P.run(spark, f"{scratch}/empty").count() == 0
