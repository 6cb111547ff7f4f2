"""Stretches of text that repeat the same words over and over.

A *run* is a stretch of words with a period: words ``period`` places apart are
the same.  It cannot be extended on either side, its period is the smallest it
has, and it holds the period four times or more.

Runs come from a text's suffixes, sorted.  Neighbours in that order share a
common prefix (LCP).  Suffixes are united into classes by falling LCP, as
Kruskal's algorithm unites the nodes of a graph, and each class keeps its
positions in order.  When two positions a distance ``d`` apart become
neighbours in a class at an LCP of ``l``, the text has period ``d`` from the
first position on, for ``l + d`` words.  Every run shows up that way at its
first word, with its smallest period.

Suffixes are sorted for many texts at a time.  The first word of a suffix
counts as different in every text, so suffixes of two texts never share a
prefix, and a very long text only ever costs its own length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.shingles import text_groups

#: A run holds its period this many times, and this many words, at least.
REPEATS = 4
RUN_WORDS = 6
WHITE_SPACE = r"[\x20\x09-\x0D]+"

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes of ``symbols`` in order, and their ranks by their first 1, 2, 4, ... symbols.

    Each step sorts only suffixes that still share their rank with others.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank, active, keys, slots = np.zeros(n, np.int64), np.arange(n), symbols[order], order
    levels: list[np.ndarray] = []
    while True:
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        rank[slots] = active[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
        levels.append(rank.astype(np.int32 if n < 1 << 31 else np.int64))
        alone = first & np.append(first[1:], True)
        active = active[~alone]
        if not len(active):
            return order, levels
        slots, step = order[active], 1 << (len(levels) - 1)
        after = slots + step
        keys = rank[slots] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(keys, kind="stable")
        keys, slots = keys[by_key], slots[by_key]
        order[active] = slots


def common_prefixes(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``left`` and ``right`` have in common at their start."""
    n, length = len(levels[0]), np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        i, j = left + length, right + length
        same = (i < n) & (j < n)
        same[same] = levels[level][i[same]] == levels[level][j[same]]
        length[same] += 1 << level
    return length


def _neighbours(links: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Unite the positions of each link (a, b, lcp), in falling order of lcp.

    Yields (position, distance, lcp) for positions that become neighbours and
    are near enough to each other to make a run.
    """
    home: dict[int, list[int]] = {}
    for a, b, lcp in links:
        large, small = home.get(a) or [a], home.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        home[large[0]] = large  # a position on its own has no class yet
        reach, before = lcp // (REPEATS - 1), -1
        for k, x in enumerate(small):
            home[x] = large
            at = bisect_left(large, x)
            if at and large[at - 1] > before and x - large[at - 1] <= reach:
                yield large[at - 1], x - large[at - 1], lcp
            if at < len(large) and large[at] - x <= reach and (k + 1 == len(small) or small[k + 1] > large[at]):
                yield x, large[at] - x, lcp
            before = x
        if small[0] > large[-1]:
            large.extend(small)
        elif len(small) < 8:
            for x in small:
                insort(large, x)
        else:
            large.extend(small)
            large.sort()


def runs_of_words(words: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The runs of many texts: rows of text, start, length and period, in that order.

    ``words`` holds a number per word, equal for equal words; text i has the words from ``borders[i]`` to ``borders[i + 1]``.
    """
    if not len(words):
        return np.zeros((0, 4), np.int64)
    texts = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    symbols = texts * (int(words.max()) + 1) + words
    order, levels = sorted_suffixes(symbols)
    shortest = RUN_WORDS - 1  # what two suffixes of a run have in common at least
    shared_level = shortest.bit_length() - 1
    if len(levels) <= shared_level:
        return np.zeros((0, 4), np.int64)
    ranks = levels[shared_level][order]
    close = np.flatnonzero(ranks[1:] == ranks[:-1])
    left, right = order[close], order[close + 1]
    lcp = common_prefixes(levels, left, right)
    falling = np.argsort(-lcp, kind="stable")
    falling = falling[lcp[falling] >= shortest]
    links = zip(left[falling].tolist(), right[falling].tolist(), lcp[falling].tolist())
    found = np.array(list(_neighbours(links)), np.int64).reshape(-1, 3)
    start, period, length = found[:, 0], found[:, 1], found[:, 1] + found[:, 2]
    # The word before must end the period.
    whole = (start == 0) | (symbols[start - 1] != symbols[start + period - 1])
    whole &= length >= np.maximum(RUN_WORDS, REPEATS * period)
    start, period, length = start[whole], period[whole], length[whole]
    runs = np.stack([texts[start], start - borders[texts[start]], length, period], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        for start, end in text_groups(texts.to_pylist()):
            split = pc.split_pattern_regex(texts.slice(start, end - start), WHITE_SPACE)
            of_text, words = pc.list_parent_indices(split), split.flatten()
            some = pc.not_equal(words, "")
            of_text, words = of_text.filter(some).to_numpy(), words.filter(some)
            coded = words.dictionary_encode()
            borders = np.searchsorted(of_text, np.arange(end - start + 1))
            runs = runs_of_words(coded.indices.to_numpy().astype(np.int64), borders)

            # What follows a run's first period is left out.
            cover = np.zeros(len(words) + 1, np.int64)
            begin = borders[runs[:, 0]] + runs[:, 1]
            np.add.at(cover, begin + runs[:, 3], 1)
            np.add.at(cover, begin + runs[:, 2], -1)
            kept = np.cumsum(cover[:-1]) == 0
            kept_borders = np.searchsorted(of_text[kept], np.arange(end - start + 1)).astype(np.int64)
            collapsed = pa.LargeListArray.from_arrays(pa.array(kept_borders), words.filter(pa.array(kept)))

            run_borders = np.searchsorted(runs[:, 0], np.arange(end - start + 1)).astype(np.int32)
            fields = [pa.array(np.ascontiguousarray(runs[:, i])) for i in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(start, end - start),
                    pa.array(np.diff(borders).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(run_borders), pa.StructArray.from_arrays(fields, fields=list(_RUN))),
                    pc.binary_join(collapsed, " ").cast(pa.string()),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text of ``docs`` (doc_id, text), and the text without their repeats.

    Returns one row per input row: doc_id, n_words, runs (start, length and
    period, all in words, by start and period; starts count from 0) and
    collapsed, the words that are left when each run keeps its first period,
    joined by single spaces.  Null texts count as empty: no words, no runs, an
    empty collapsed text.  Repeated rows and null ids are kept as they are,
    other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_find, RUNS)


def describe_runs(docs: DataFrame) -> DataFrame:
    """The number of runs of each text, its longest one and digests of all of them and of the collapsed text.

    Of equally long runs, the first counts, then the one with the smallest
    period.  Texts without runs have nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
