"""Total orders, positions, pages and chunks over a distributed DataFrame.

A global row number written as ``row_number() OVER (ORDER BY k)`` runs in a
single task.  Here the rows are range-partitioned and sorted in parallel,
each partition numbers its own rows, and a per-partition row count (one row
per partition, a proven small size) supplies each partition's starting
offset.  The sorted rows are checkpointed to the shared folder first, so the
counts and the numbered rows come from the same materialised order: without
it the plan would evaluate the sort twice, and column pruning can plan the
counting branch's inputs differently, which changes the sampled range
boundaries.  The checkpoint also cuts the lineage if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starloom.session import shared_dir

_LOCAL_BITS = 33


def _orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def sorted_ranges(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The rows in order, with the number of their sorted range (``_part``) and their place in it from 0 (``_local``)."""
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*_orders(order)).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return tagged.withColumns({"_part": F.shiftright("_mid", _LOCAL_BITS), "_local": local}).drop("_mid")


def with_position(df: DataFrame, order: Sequence[Column | str], position: str = "posicao") -> DataFrame:
    """Add ``position`` = 1..n following ``order`` (ties in arbitrary but consistent order)."""
    tagged = sorted_ranges(df, order)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: ordering them in one task is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = tagged.join(F.broadcast(starts), "_part").withColumn(
        position, (F.col("_start") + F.col("_local") + 1).cast("long")
    )
    return numbered.drop("_part", "_local", "_start")


#: How far the borders of a slice are set apart from its ends, as a part of the table.
_MARGIN = 0.001


def slice_rows(df: DataFrame, order: Sequence[Column | str], offset: int, size: int, position: str = "n") -> DataFrame:
    """Rows numbered by ``order`` with ``offset < position <= offset + size``.

    Only the slice is sorted.  Its first and last key are estimated from
    quantiles of the first order column, and counting the rows below the first
    one tells at which position the rows between them start.  If the estimate
    misses an end of the slice, that side is left open.  First columns without
    quantiles, such as text, need a sort of the whole table.
    """
    number, below = f"{position}_", 0
    if isinstance(order[0], str) and isinstance(df.schema[order[0]].dataType, NumericType):
        df, below = _around(df, order[0], offset, size)
    numbered = with_position(df, order, number).withColumn(position, F.col(number) + below).drop(number)
    return numbered.where((F.col(position) > offset) & (F.col(position) <= offset + size))


def _around(df: DataFrame, key: str, offset: int, size: int) -> tuple[DataFrame, int]:
    """The rows between two keys that enclose a slice, and the number of rows before them.  Null keys come first."""
    c = F.col(key)
    rows, known = df.agg(F.count(F.lit(1)), F.count(c)).first()
    if not known:
        return df, 0
    ends = [(offset - rows + known) / known - _MARGIN, (offset + size - rows + known) / known + _MARGIN]
    quantiles = F.percentile_approx(c, [min(1.0, max(0.0, end)) for end in ends], F.lit(round(10 / _MARGIN)))
    low, high = df.agg(quantiles).first()[0]
    before, up_to = df.agg(F.count_if(c.isNull() | (c < low)), F.count_if(c.isNull() | (c <= high))).first()
    inside = F.lit(True)
    if before <= offset and ends[0] > 0:
        inside &= c >= low
    else:
        before = 0
    if up_to >= min(rows, offset + size):
        inside &= c.isNull() | (c <= high)
    return df.where(inside), before


def page_offset(df: DataFrame, order: Sequence[Column | str], offset: int, size: int, position: str = "posicao") -> DataFrame:
    """One page of an ordered table: positions ``offset+1 .. offset+size``; past the end is empty."""
    return slice_rows(df, order, offset, size, position)


def chunked(df: DataFrame, key: Sequence[Column | str], size: int, chunk: str = "chunk") -> DataFrame:
    """Assign every row to a chunk of at most ``size`` rows, chunks ordered by ``key``.

    Every key in chunk k is <= every key in chunk k+1, and the chunks
    together hold each row exactly once.
    """
    numbered = with_position(df, key, "_pos")
    return numbered.withColumn(chunk, F.call_function("div", F.col("_pos") - 1, F.lit(size)).cast("int")).drop("_pos")
