"""Exact duplicates against a dictionary of texts; the codes against what they encode."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import exact_dedup as E
from starloom.llm.bit_filter import build_filter, keep_listed


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**48 - 1), min_size=1, max_size=300))
def test_codes_give_back_their_values(values):
    values = np.unique(np.array(values, np.int64))
    low, code = E.encode_gaps(values)
    assert E.decode_gaps(low, len(values), code).tolist() == values.tolist()


def test_filter_keeps_all_listed_values(spark):
    listed = spark.range(0, 3_000_000, 7919)
    kept = keep_listed(spark.range(0, 3_000_000, 13), "id", build_filter(listed, "id"))
    assert sorted(r.id for r in kept.collect()) == list(range(0, 3_000_000, 7919 * 13))


@pytest.mark.parametrize("partitions", [1, 6])
def test_groups_equal_a_dictionary_of_texts(spark, partitions):
    # Made-up texts: one group with a third of all rows, groups across and within partitions, odd rows.
    rows = [(i, f"text {i % 37}" + (" \t" if i % 2 else " "), "a") for i in range(10, 90)]
    rows += [(i, "hot\n\nline", "b") for i in range(100, 150)] + [(i, f"single {i}", None) for i in range(200, 220)]
    rows += [(300, None, "a"), (301, "", "a"), (302, " ", "a"), (303, "\n\v\f", "a"), (304, " ", "a"), (305, "long " * 30000, "a")]
    rows += [(None, "null id", "a"), (None, "null id", "a"), (None, "hot line", "a"), (306, "again", "a"), (306, "again", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(partitions)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(str, map(tuple, E.exact_duplicates(docs, owners=5).collect()))) == sorted(map(str, expected))


def test_empty_table(spark):
    assert E.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
