"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words.  Its documents are put in a random but
repeatable order by a hash, their sizes are summed along that order, and the
mix takes documents up to the budget.  A budget above the source's size
takes the whole source once or more and then a part of it.

The hash is uniform, so equal ranges of it hold equal shares of a source:
a source is cut into ranges of them without sampling, the more the larger the
corpus is.  Sums per range give each range its starting position, and a running sum inside the range does
the rest, so even one dominant source is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.storage import materialize, read_corpus

#: Log2 of the hash ranges per source, at least.
MIN_RANGES_LOG2 = 10
#: A range holds about this many documents at most, even if all are of one source.
DOCUMENTS_PER_RANGE = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
#: A source is used this many times at most.
MAX_EPOCHS = 3


def word_budgets(sizes: Sequence[int], weights: Sequence[int], max_epochs: int = MAX_EPOCHS) -> list[Fraction]:
    """Share the sum of ``sizes`` by weight; what exceeds ``max_epochs`` times a source's size goes to the others.

    >>> [float(b) for b in word_budgets([10, 100, 100], [1, 1, 1])]
    [30.0, 90.0, 90.0]
    """
    budgets: dict[int, Fraction] = {}
    while len(budgets) < len(sizes):
        open_ = [i for i in range(len(sizes)) if i not in budgets]
        share = Fraction(sum(sizes) - sum(budgets.values()), sum(weights[i] for i in open_))
        full = [i for i in open_ if share * weights[i] > max_epochs * sizes[i]]
        budgets.update({i: Fraction(max_epochs * sizes[i]) for i in full} if full else {i: share * weights[i] for i in open_})
    return [budgets[i] for i in range(len(sizes))]


def ranges_log2(documents: int) -> int:
    """Log2 of the hash ranges that each source is cut into.  Their number does not change what the mix takes."""
    return max(MIN_RANGES_LOG2, math.ceil(math.log2(max(1, documents) / DOCUMENTS_PER_RANGE)))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), seed: int = 7, whole_documents: bool = False
) -> DataFrame:
    """Decide how much of every document the mix takes.

    ``docs`` needs doc_id, text and source.  Sources in code-point order, the
    null source last, take the ``weights`` in turn.  Returns ``row`` (the
    input row, with all its columns), size (words in the text; null: 0),
    source_size and target (words of its source, and its source's budget),
    taken (words the mix takes, repeats counted) and copies (times the
    document is used, the last of them perhaps in part).

    With ``whole_documents`` no document is used in part: the one at the
    budget's border is taken if at least half of it fits.  Otherwise the mix
    takes only the words up to the border, so that a source's taken words
    equal its target, rounded.

    Rows that repeat a doc_id count as documents of their own.  Documents
    without words are taken as often as their neighbours, with 0 words.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        # The prefix keeps the null source apart from any name.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("origin"),
        order.alias("key"),
        F.shiftrightunsigned(order, 64 - ranges_log2(docs.count())).alias("range"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    ranges = materialize(rows.groupBy("origin", "range").agg(F.sum("size").alias("range_size")), "source-sizes")
    # One row per source: the sources that someone chose weights for.
    sizes = {r.origin: r.n for r in ranges.groupBy("origin").agg(F.sum("range_size").alias("n")).collect()}
    names = sorted(sizes, key=lambda name: (name == "", name))
    budgets = word_budgets([sizes[n] for n in names], [weights[i % len(weights)] for i in range(len(names))])
    plan = docs.sparkSession.createDataFrame(
        [(n, sizes[n], float(b), round(b)) for n, b in zip(names, budgets)],
        "origin string, source_size long, target double, budget long",
    )
    earlier = Window.partitionBy("origin").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).join(
        F.broadcast(plan), "origin"
    )
    in_range = Window.partitionBy("origin", "range").orderBy("key", "size")
    placed = rows.join(starts, ["origin", "range"]).withColumn(
        "before",
        F.col("range_start")
        + F.coalesce(F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    whole = F.when(F.col("source_size") > 0, F.expr("budget div greatest(source_size, 1)")).otherwise(F.lit(1))
    rest = F.col("budget") - whole * F.col("source_size")
    if whole_documents:
        more = (F.col("before") + F.col("size") / 2 <= rest) & (rest > 0)
        words = more.cast("long") * F.col("size")
    else:
        words = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
        more = words > 0
    return placed.select(
        "row", "size", "source_size", "target",
        (whole * F.col("size") + words).alias("taken"),
        (whole + more.cast("long")).alias("copies"),
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, unchanged, each as often as the mix takes the whole document."""
    mixed = mix_sources(docs, whole_documents=True).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix over the whole ``documents`` table: what it takes of every document."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text", "source")
    # Only sizes and keys are shuffled: the text is read again where it is needed.
    mixed = mix_sources(docs)
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")
