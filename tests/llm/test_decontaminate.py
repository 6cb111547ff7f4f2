"""Edited benchmark passages in made-up texts; alignment against a cell-by-cell table."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm import decontaminate as D


def plain_score(item, passage) -> float:
    table = np.zeros((len(item) + 1, len(passage) + 1))
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            step = D.MATCH if a == b else D.MISMATCH
            table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] + D.GAP, table[i, j - 1] + D.GAP)
    return table.max() / (D.MATCH * max(1, len(item)))


@pytest.mark.parametrize("seed", range(30))
def test_alignment_equals_a_plain_table(seed):
    rng = np.random.default_rng(seed)
    item, passage = rng.integers(0, 4, rng.integers(0, 12)), rng.integers(0, 4, rng.integers(0, 20))
    assert D.alignment_score(item, passage) == pytest.approx(plain_score(item, passage))


def words(rng: random.Random, n: int) -> list[str]:
    # Few distinct words, so that common sequences exist.
    return ["".join(rng.choices("abcdefg", k=rng.choice([1, 1, 2, 3, 4]))) for _ in range(n)]


def test_edited_copies_are_found_and_other_texts_are_not(spark):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, 40))) for i in range(30)] + [(90, None), (None, "x y z"), (91, "two words"), (92, "")]
    docs, expected = [], set()
    for i, text in items[:30]:
        for kind in range(3):
            copy = text.split()
            for k in range(3, 40, 8):  # exact copies, replaced words, and words left out or put in
                copy[k] = [copy[k], "edited", "" if k % 2 else "put in"][kind]
            docs.append((100 * i + kind, ", ".join(words(rng, 300)) + " " + " ".join(copy).upper() + ". " + " ".join(words(rng, 100)), "x"))
            expected.add((100 * i + kind, i))
    clean = [(9000 + i, " ".join(words(rng, 2000)), "x") for i in range(40)] + [(9500, None, "x"), (9501, "", "x"), (9502, "two words", "x")]
    hot = [(20_000 + i, "Intro. " + items[0][1], "y") for i in range(100)]  # one item in a third of all rows
    expected |= {(i, 0) for i, _, _ in hot}
    table = spark.createDataFrame(docs + clean + hot + [(None, items[1][1], None)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = D.contaminated_passages(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected | {(None, 1)}
    kept = D.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {i for i, _, _ in clean}
    assert D.drop_contaminated(table, benchmark.limit(0)).count() == table.count()
    assert D.contaminated_passages(table.limit(0), benchmark).count() == 0


def test_edited_copies_in_many_documents_are_found(spark):
    rng = random.Random(5)
    item = words(rng, 40)
    copy = " ".join("edited" if k % 5 == 4 else word for k, word in enumerate(item))
    docs = [(i, " ".join([*words(rng, 50), copy, *words(rng, 50)])) for i in range(50)]
    # Some sequences of the item stand in few other texts, which makes those of the copy frequent beside them.
    docs += [(100 + k, " ".join([*words(rng, 50), *item[k : k + 3], *words(rng, 50)])) for k in range(38)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = D.contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id for r in got} == set(range(50))


def test_frequent_sequences_are_no_seeds_but_copies_do_not_count(spark):
    rng = random.Random(8)
    phrase, item = "all of these", words(rng, 30)
    benchmark = [(1, " ".join([*item[:15], phrase, *item[15:]]))]
    docs = [" ".join([*(f"w{rng.random()}" for _ in range(30)), phrase, *(f"v{rng.random()}" for _ in range(30))]) for _ in range(300)]
    docs += [benchmark[0][1]] * 300
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    whole, seeds = D._all_sequences(benchmark), D._with_seeds(benchmark, table)
    assert len(whole.seeds) - len(seeds.seeds) == 1
    assert {r.doc_id for r in D.contaminated_passages(table, spark.createDataFrame(benchmark, "item_id long, text string")).collect()} == set(range(300, 600))
