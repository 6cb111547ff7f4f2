"""Near duplicates against all pairs of a few made-up texts; sampling against exact similarity."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm import near_dedup as N
from starloom.llm.components import connected_components
from starloom.llm.shingles import SLICE_CHARS, WordHasher, shingles, text_groups


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def some_text(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("aeioustrn", k=rng.randint(2, 9))) for _ in range(n)]


def edited(words: list[str], edits: int, seed: int) -> str:
    rng, words = random.Random(seed), list(words)
    for i in range(edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def test_shingles_equal_a_plain_loop():
    texts = ["A b  c\td\ne f", None, "", "one Two three", "x " * 9, "Éa é b c d", " lead and trail ", "a b c d e", "A B C D E F"]
    words, borders = WordHasher().words(texts)
    assert np.diff(borders).tolist() == [len((t or "").split()) for t in texts]
    values, of_text = shingles(words, borders, 5)
    got = [set(values[of_text == i].tolist()) for i in range(len(texts))]
    plain = [plain_shingles(t) for t in texts]
    assert [len(g) for g in got] == [len(p) for p in plain]
    for i in range(len(texts)):
        for j in range(i):
            assert len(got[i] & got[j]) == len(plain[i] & plain[j])
    assert list(text_groups(["a", "b" * SLICE_CHARS, None, "c"])) == [(0, 2), (2, 4)] and list(text_groups([])) == []


def test_draws_agree_as_often_as_texts_are_similar():
    rarity = np.ones(1 << N.COUNTERS_LOG2, np.float32)
    words = some_text(1, 400) + some_text(2, 50) * 3
    for edits in (2, 10, 40):
        pair = [" ".join(words), edited(words, edits, 5)]
        group = N.WeightedShingles(WordHasher(), pair)
        _, samples = N.draw(group, group.weights(rarity), 1500)
        similarity = N.weighted_similarity(pair[:1], pair[1:], rarity)[0]
        assert abs((samples[0] == samples[1]).mean() - similarity) < 0.05


@pytest.mark.parametrize("size", [2, 40])
def test_components_equal_union_find(spark, size):
    rng = random.Random(size)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] + [(500 + i, 501 + i) for i in range(size)] + [(900, 1000 + i) for i in range(size)]
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {n: root(n) for n in parent}


def test_classes_equal_links_between_all_pairs(spark):
    texts: dict[int, str | None] = {}
    for g in range(6):  # groups of edited copies of one text, and exact copies
        words = some_text(100 + g, 200)
        texts[1000 * g + 500] = " ".join(words)
        texts |= {1000 * g + i: edited(words, 3, 1000 * g + i) for i in range(g * 6)}
        texts |= {1000 * g + 700 + i: " ".join(words).upper() for i in range(3)}
    texts |= {9000 + i: " ".join(some_text(500 + i, 60)) for i in range(30)}
    texts |= {-5: "a few words", 9500: "a  few\nwords", 9501: "a few other", 9600: None, 9601: " ", 9700: " ".join(some_text(7, 30_000))}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "a few words", "x"), (9501, "a few other", "y")]
    got = {r.doc_id: r for r in N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, links string")).collect()}
    sets = {i: plain_shingles(t) for i, t in texts.items()}
    classes = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            same = len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
            if i < j and same and classes[i] != classes[j]:
                low, high = sorted((classes[i], classes[j]))
                classes = {k: low if c == high else c for k, c in classes.items()}
    assert {i: got[i].class_id for i in texts} == classes
    assert all(got[i].kept == (classes[i] == i) for i in texts) and got[None].kept and got[None].class_id is None


def test_similar_pairs_among_pages_of_one_template(spark):
    template, rows = some_text(1, 100), []
    for i in range(400):
        # Pages share two thirds of their shingles; two by two, most of the rest as well.
        own = some_text(1000 + i // 2, 24)
        rows.append((i, " ".join(template + own[: 24 - 6 * (i % 2)] + some_text(5000 + i, 6 * (i % 2)))))
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(400)}


def test_few_links_take_one_round_of_leaders(spark, monkeypatch):
    base, rounds, choose = some_text(1, 200), [], N.pairs_with_leaders
    monkeypatch.setattr(N, "pairs_with_leaders", lambda *args: rounds.append(args) or choose(*args))
    rows = [(i, edited(base, 5, i)) for i in range(60)] + [(100 + i, " ".join(some_text(100 + i, 60))) for i in range(5)]
    got = {r.doc_id: r.class_id for r in N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: plain_shingles(t) for i, t in rows}
    classes = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if j in sets and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((classes[i], classes[j]))
                classes = {k: low if c == high else c for k, c in classes.items()}
    assert got == classes and len(rounds) == 1


def test_no_text_is_lost_with_a_repeated_id(spark):
    copy, other = " ".join(some_text(1, 60)), " ".join(some_text(2, 60))
    rows = [(1, copy, "a"), (2, copy, "b"), (2, other, "c"), (3, other, "d"), (4, None, "e"), (None, copy, "f"), (2, " ".join(some_text(3, 60)), "g")]
    kept = N.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    assert kept.columns == ["doc_id", "text", "n"] and {r.n for r in kept.collect()} == set("adefg")


def test_empty_table(spark):
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
