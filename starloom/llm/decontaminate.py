"""Benchmark passages in a training corpus.

Paraphrased or edited copies of test items share some short word sequences
with them.  The rare ones seed the search: those that few texts have by chance.
A first pass over the corpus counts where an item's sequence stands alone.  Copies
of an item bring several of its sequences at once, so a copy that many texts
have does not make its own seeds look frequent.  Where a text has several of an item's seeds in about the item's order, and enough of
its words to reach the score, the passage and the item are aligned word by
word (Smith-Waterman).  The score is the share of the item that the passage
repeats, less penalties for changes.

The test items are small beside the corpus.  They go to the texts, in blocks
of bounded size, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.shingles import NOT_ALPHANUMERIC, WordHasher, sequences, text_groups
from starloom.llm.storage import read_corpus

SEED_WORDS = 3
#: Seeds of one item that must lie near each other before its words are aligned.
SEEDS_NEEDED = 2
#: Sequences that stand alone in more than this part of all texts are frequent ...
RARE = 0.001
#: ... but this part of an item's sequences, the rarest ones, always seed the search.
RAREST_KEPT = 0.5
#: A sequence stands alone if no other one of any item begins within this many words.
ALONE_WORDS = 20
MATCH, MISMATCH, GAP = 2, -1, -1
CONTAMINATED = 0.5
#: Characters of test items that are searched at a time.
BLOCK_CHARS = 8 << 20

_FILTER_BITS = 22


class Items(NamedTuple):
    """Test items and their seeds, sorted by hash."""

    ids: list[int]
    words: np.ndarray
    borders: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray
    filter: np.ndarray


def _all_sequences(items: list[tuple[int, str]]) -> Items:
    """The items with all their word sequences as seeds."""
    words, borders = WordHasher(NOT_ALPHANUMERIC).words([text for _, text in items])
    of_item = np.repeat(np.arange(len(items)), np.diff(borders))
    runs = sequences(words, SEED_WORDS)
    inside = np.flatnonzero(of_item[: len(runs)] == of_item[len(words) - len(runs) :])
    seeds, item = runs[inside], of_item[inside]
    order = np.argsort(seeds, kind="stable")
    return Items([i for i, _ in items], words, borders, seeds[order], item[order], (inside - borders[item])[order], _bits_of(seeds))


def _bits_of(seeds: np.ndarray) -> np.ndarray:
    listed = np.zeros(1 << _FILTER_BITS, bool)
    listed[(seeds & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)] = True
    return listed


def _counts_alone(texts: DataFrame, items: Items) -> tuple[int, np.ndarray]:
    """The number of texts, and for each seed how often it stands alone in them.  Both are bounded by the size of a block of items."""
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, hasher, n = shared.value, WordHasher(NOT_ALPHANUMERIC), 0
        counts = np.zeros(len(items.seeds), np.int64)
        for batch in batches:
            listed = batch.column(0).to_pylist()
            n += len(listed)
            for start, end in text_groups(listed):
                words, borders = hasher.words(listed[start:end])
                runs = sequences(words, SEED_WORDS)
                places = _places(runs, items)
                of_text = np.searchsorted(borders, places, side="right")
                near = (np.diff(places) <= ALONE_WORDS) & (np.diff(of_text) == 0)
                alone = places[~(np.append(near, False) | np.append(False, near)[: len(places)])]
                np.add.at(counts, np.searchsorted(items.seeds, runs[alone]), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"seed": np.append(found, -1), "n": np.append(counts[found], n)})

    counts = np.zeros(len(items.seeds), np.int64)
    total = 0
    for row in texts.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).collect():
        if row.seed < 0:
            total = row.n
        else:
            counts[row.seed] = row.n
    # Equal sequences were counted at the first of them.
    return total, counts[np.searchsorted(items.seeds, items.seeds)] if len(counts) else counts


def _with_seeds(items: list[tuple[int, str]], docs: DataFrame) -> Items:
    """The items with those of their word sequences as seeds that are rare in ``docs``."""
    whole = _all_sequences(items)
    n, counts = _counts_alone(docs.select("text"), whole)
    by_rarity = np.lexsort((counts, whole.seed_item))
    sizes = np.bincount(whole.seed_item, minlength=len(items))
    rank = np.empty(len(counts), np.int64)
    rank[by_rarity] = np.arange(len(counts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = (counts <= RARE * n) | (rank < np.maximum(SEEDS_NEEDED, RAREST_KEPT * sizes[whole.seed_item]))
    return whole._replace(seeds=whole.seeds[kept], seed_item=whole.seed_item[kept], seed_place=whole.seed_place[kept], filter=_bits_of(whole.seeds[kept]))




def _places(runs: np.ndarray, items: Items) -> np.ndarray:
    """Where in a text's word sequences an item's seed begins."""
    maybe = np.flatnonzero(items.filter[(runs & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)])
    at = np.minimum(np.searchsorted(items.seeds, runs[maybe]), len(items.seeds) - 1)
    return maybe[items.seeds[at] == runs[maybe]] if len(items.seeds) else maybe[:0]


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of the best local alignment, as a share of the score of an exact copy of ``item``.

    A row of the score table is computed at once.  Gaps along the row are the
    running maximum of scores to the left, less the distance.
    """
    row, best, steps = np.zeros(len(passage) + 1), 0.0, GAP * np.arange(len(passage) + 1)
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new - steps) + steps
        best = max(best, row.max())
    return best / (MATCH * max(1, len(item)))


def find_items(hasher: WordHasher, texts: Sequence[str | None], items: Items) -> list[tuple[int, int, float, int, int]]:
    """Contaminated passages: (text, item id, score, first word, word after the last), the best one for each text and item."""
    found: dict[tuple[int, int], tuple[float, int, int]] = {}
    words, borders = hasher.words(texts)
    runs = sequences(words, SEED_WORDS)
    places = _places(runs, items)
    low, high = (np.searchsorted(items.seeds, runs[places], side) for side in ("left", "right"))
    # Each place meets every item that has its sequence.
    place = np.repeat(places, high - low)
    seed = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(place))
    item, text = items.seed_item[seed], np.searchsorted(borders, place, side="right") - 1
    begin = place - items.seed_place[seed]  # where the item would begin
    order = np.lexsort((begin, item, text))
    item, text, begin = item[order], text[order], begin[order]
    sizes = np.diff(items.borders)
    apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(begin) > np.maximum(4, sizes[item[1:]] // 2))
    groups = [0, *(np.flatnonzero(apart) + 1).tolist(), len(order)] if len(order) else []
    for start, end in zip(groups, groups[1:]):
        number, at = int(item[start]), int(text[start])
        size = int(sizes[number])
        if end - start < min(SEEDS_NEEDED, size - SEED_WORDS + 1):
            continue
        first = max(int(borders[at]), int(begin[start]) - size // 2)
        last = min(int(borders[at + 1]), int(begin[end - 1]) + size + size // 2)
        wanted, passage = items.words[items.borders[number] : items.borders[number + 1]], words[first:last]
        # The score is at most the share of the item's words that the passage has.
        if np.isin(wanted, passage).mean() < CONTAMINATED:
            continue
        score = alignment_score(wanted, passage)
        if score >= CONTAMINATED and score > found.get((at, number), (0.0,))[0]:
            found[at, number] = (score, first - int(borders[at]), last - int(borders[at]))
    return [(at, items.ids[number], *passage) for (at, number), passage in found.items()]


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of about BLOCK_CHARS characters, one after another."""
    block, held = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text)
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat items of ``benchmark`` (item_id, text), edited ones too.

    Returns one row per text and item: doc_id, item_id, score (CONTAMINATED to
    1), and first_word and end_word, the words between which the passage lies;
    words are runs of letters and digits.  Items with a null id or text, or
    with fewer than SEED_WORDS words, are never found.  Null texts have no
    passages.  Rows that repeat a doc_id are searched one by one.
    """
    spark = docs.sparkSession
    results = spark.createDataFrame([], "doc_id long, item_id long, score double, first_word int, end_word int")
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32()), ("end_word", pa.int32())])

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(NOT_ALPHANUMERIC)
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for start, end in text_groups(texts):
                    found = find_items(hasher, texts[start:end], shared.value)
                    rows = [dict(zip(schema.names, (ids[start + at], *rest))) for at, *rest in found]
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

        return run

    for block in _item_blocks(benchmark):
        items = spark.sparkContext.broadcast(_with_seeds(block, docs))
        results = results.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search(items), results.schema))
    return results


def _is_clean(items):
    """Whether a text has no passage of the broadcast ``items``."""

    @F.pandas_udf(T.BooleanType())
    def is_clean(texts: pd.Series) -> pd.Series:
        hasher, clean, listed = WordHasher(NOT_ALPHANUMERIC), np.ones(len(texts), bool), texts.tolist()
        for start, end in text_groups(listed):
            clean[[start + at for at, *_ in find_items(hasher, listed[start:end], items.value)]] = False
        return pd.Series(clean)

    return is_clean("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a passage of any test item, unchanged."""
    kept = docs
    for block in _item_blocks(benchmark):
        kept = kept.where(_is_clean(docs.sparkSession.sparkContext.broadcast(_with_seeds(block, docs))))
    return kept


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return contaminated_passages(read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "benchmark"))
