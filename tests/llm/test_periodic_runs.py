"""Runs against a search by definition, over all periods and starts."""

from __future__ import annotations

import random
import re

from starloom.llm.periodic_runs import periodic_runs


def runs_by_definition(words: list[str]) -> list[tuple[int, int, int]]:
    """All maximal stretches per period; of equal stretches, only the one with the smallest period."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def some_texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a b " * 3, "\x0ba b\x0c" * 4, "A a " * 9, "é é " * 7]
    for _ in range(150):
        words: list[str] = []
        while len(words) < rng.randint(1, 90):
            loop = rng.choices("abc", k=rng.randint(1, 6))
            words += (loop * rng.randint(1, 9))[: rng.randint(1, 40)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[-3:]  # repeated rows
    texts.append("x y z " * 20_000 + "end")
    return texts


def test_equals_the_definition(spark):
    texts = some_texts()
    rows = [(i if i else None, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id or 0: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        expected = runs_by_definition(words)
        assert [tuple(r) for r in got[i].runs] == expected, text
        assert got[i].n_words == len(words) and got[i].collapsed == collapse(words, expected), text
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(0, 60_000, 3)]
    assert got[len(texts) - 1].collapsed == "x y z end"


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
