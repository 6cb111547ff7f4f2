"""Source mixing against a plain loop over the same order."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import mixing


def rows_of(n_sources: int = 5):
    # Made-up documents: sources of very different size, a null source, empty and repeated rows.
    rows = []
    for s in range(n_sources):
        name = None if s == n_sources - 1 else f"s{s}"
        rows += [(1000 * s + i, " ".join(["w"] * (i % 13 + 1)), name, "x") for i in range(4 ** (s % 4) + 2)]
    return rows + [(1, None, "s0", None), (1, "", "s0", None), (None, "a b\tc", "", "y"), (2001, "a b", "s2", "x"), (2001, "a b", "s2", "x")]


def test_budgets_are_met_and_reruns_agree(spark):
    docs = spark.createDataFrame(rows_of(), "doc_id long, text string, source string, size string")
    got = mixing.mix_sources(docs).select("row.*", *[f"`{c}`" for c in ("source_size", "target", "taken", "copies")]).collect()
    again = mixing.mix_sources(docs.repartition(7)).select("row.*", "source_size", "target", "taken", "copies").collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows_of())
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] += size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * size
    assert {r.source: r.source_size for r in got} == dict(sizes)
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    assert all(target[s] <= 3 * sizes[s] for s in sizes)


@pytest.mark.parametrize("log2", [1, 6, 14])
def test_every_document_as_in_a_plain_loop(spark, monkeypatch, log2):
    """A loop over each source in hash order takes the same words, however many ranges sources are cut into."""
    monkeypatch.setattr(mixing, "ranges_log2", lambda documents: log2)
    docs = spark.createDataFrame(rows_of(), "doc_id long, text string, source string, size string")
    keyed = docs.select("doc_id", "text", "source", F.xxhash64(F.lit(7), "doc_id", "text").alias("key")).collect()
    by_source = defaultdict(list)
    for r in keyed:
        by_source[r.source].append((r.key % 2**64, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")), str((r.doc_id, r.text))))
    names = sorted(by_source, key=lambda name: (name is None, name))
    sizes = [sum(size for _, size, _ in by_source[name]) for name in names]
    expected = []
    for i, name in enumerate(names):
        budget = round(mixing.word_budgets(sizes, [j % 3 + 1 for j in range(len(names))])[i])
        taken = [0] * len(by_source[name])
        while budget > 0:
            for j, (_, size, _) in enumerate(sorted(by_source[name])):
                taken[j] += min(size, budget)
                budget -= min(size, budget)
        expected += [(document, n) for (_, _, document), n in zip(sorted(by_source[name]), taken)]
    got = [(str((r.doc_id, r.text)), r.taken) for r in mixing.mix_sources(docs).select("row.doc_id", "row.text", "taken").collect()]
    assert sorted(got) == sorted(expected)


def test_ranges_grow_with_the_corpus():
    assert [mixing.ranges_log2(n) for n in (0, 1, 1 << 26, 1 << 27, 5 * 10**10)] == [10, 10, 10, 11, 20]


def test_whole_documents_stay_whole(spark):
    docs = spark.createDataFrame(rows_of(), "doc_id long, text string, source string, size string")
    got = mixing.mix_sources(docs, whole_documents=True).collect()
    assert all(r.taken == r.copies * r.size and r.copies <= 3 for r in got)
    by_source = defaultdict(int)
    for r in got:
        by_source[r.row.source, r.target] += r.taken
    assert all(abs(n - target) <= 7 for (_, target), n in by_source.items())


def test_budget_shares():
    assert [float(b) for b in mixing.word_budgets([10, 100, 100], [1, 2, 3])] == [30.0, 72.0, 108.0]
    assert mixing.word_budgets([0, 0], [1, 2]) == [0, 0] and mixing.word_budgets([], []) == []
    assert mixing.word_budgets([5], [3]) == [5]


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
