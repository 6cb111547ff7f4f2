"""Lines that spread over many sites, such as licence notices and menus.

What makes a line boilerplate is not how often it occurs but on how many
distinct sites.  Each line's sites are counted with a HyperLogLog sketch, a
small mergeable summary, so a line that a third of all documents share is
combined before the shuffle.  Sketches are estimates: lines near the
threshold are counted exactly.

Short lines are counted like all others.  As some of them recur by chance, and
on more sites the more sites there are, they need a share of all sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import materialize, read_corpus

#: A line on so many distinct sites is boilerplate.
MIN_SITES = 3
#: Lines with fewer words also recur by chance.  They are boilerplate on this share of all sites, and on SHORT_FACTOR times MIN_SITES at least.
MIN_WORDS = 5
SHORT_SHARE = 0.1
SHORT_FACTOR = 3
#: Log2 of a sketch's registers; the error of an estimate is about 7 %.
SKETCH_LOG2 = 8
#: Lines with an estimate within this factor of the sites they need, either way, are counted exactly.
NEAR = 2

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _document_lines(docs: DataFrame, site: str) -> DataFrame:
    """A narrow row for each line with text: its document, position, site and hash, and whether it is short."""
    rows = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row_hash"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    )
    line = F.trim(F.regexp_replace("line", WHITE_SPACE, " "))
    rows = rows.withColumn("line", line).where("line != ''")
    short = F.length("line") - F.length(F.replace("line", F.lit(" "))) < MIN_WORDS - 1
    return rows.select("doc_id", "row_hash", "place", "site", F.xxhash64("line").alias("line"), F.length("line").alias("size"), short.alias("short"))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines (line, size) on enough distinct sites, with the place where each stays (``first``).

    That is ``min_sites``, and more for short lines.
    """
    all_sites = lines.select("site").distinct().count()
    needed = F.when(F.col("short"), F.lit(max(SHORT_FACTOR * min_sites, math.ceil(SHORT_SHARE * all_sites)))).otherwise(F.lit(min_sites))
    first = F.min(F.struct("doc_id", "row_hash", "place")).alias("first")
    sketched = lines.groupBy("line", "size", needed.alias("needed")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2))).alias("sites"), F.count(F.lit(1)).alias("times"), first
    )
    # A line that occurs less often than the threshold can't reach it, whatever its estimate.
    sketched = materialize(sketched.where((F.col("sites") * NEAR >= F.col("needed")) & (F.col("times") >= F.col("needed"))), "line-spread")
    near = F.col("sites") <= F.col("needed") * NEAR
    exact = (
        lines.join(sketched.where(near).select("line", "size", "needed"), ["line", "size"])
        .select("line", "size", "needed", "site")
        .distinct()
        .groupBy("line", "size", "needed")
        .agg(F.count(F.lit(1)).alias("exact"))
        .where("exact >= needed")
    )
    return sketched.where(~near).select("line", "size", "first").union(
        sketched.where(near).join(exact, ["line", "size"], "left_semi").select("line", "size", "first")
    )


def _without_lines(text: str, places: str) -> Column:
    """``text`` without its lines at ``places``.

    The places that stay are found by hashing, so the work is in proportion to
    the lines.  The list of one list lets all of them refer to one split text.
    """

    def join_kept(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda place: F.get(lines, place)), "\n")

    return F.get(F.transform(F.array(F.split(text, "\n")), join_kept), F.lit(0))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Remove lines that occur on ``min_sites`` distinct sites or more; the first document that has one keeps it once.

    ``docs`` needs doc_id, text and the column ``site``.  Lines are compared
    without regard to white-space runs and white space at their ends.  Returns
    doc_id, the text without the removed lines, and removed_lines.

    A null site is a site of its own.  A null text stays null.  Rows that
    repeat both doc_id and text are cleaned alike.  Lines with fewer than
    MIN_WORDS words need more sites: SHORT_FACTOR times ``min_sites``, and
    SHORT_SHARE of all sites.  Empty lines are never removed.
    """
    lines = materialize(_document_lines(docs, site), "document-lines")
    here = F.struct("doc_id", "row_hash", "place")
    removed = (
        lines.join(spread_lines(lines, min_sites), ["line", "size"])
        .where(~here.eqNullSafe(F.col("first")))
        .groupBy("doc_id", "row_hash")
        .agg(F.collect_set("place").alias("places"))
        .select(F.col("doc_id").alias("of"), "row_hash", "places")
    )
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_hash"))
    joined = texts.join(removed, (texts.row_hash == removed.row_hash) & texts.doc_id.eqNullSafe(removed.of), "left")
    return joined.select(
        "doc_id",
        F.when(F.col("places").isNull(), F.col("text")).otherwise(_without_lines("text", "places")).alias("text"),
        F.coalesce(F.size("places"), F.lit(0)).alias("removed_lines"),
    )


def cleaned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table without lines that several sources share."""
    return remove_boilerplate(read_corpus(spark, source_dir, "documents"))
