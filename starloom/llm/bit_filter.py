"""A filter of fixed size for values that a later scan should keep.

The filter is a table of 2048 bitmaps of 32,768 bits.  It takes 8 MB at any
input size, so it can always be broadcast.  It keeps every listed value, and
some others: the more values are listed, the more others it lets through.
Whatever follows must therefore be right for the extra rows too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 32_768  # fixed by Spark's bitmap functions
BITMAPS = 2_048


def bit_is_set(bitmap: Column, position: Column) -> Column:
    """Whether the bit at ``position`` (from 0, lowest bit of a byte first) is set."""
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(position, F.lit(8)))), F.lit(2)) == 1


def build_filter(values: DataFrame, value: str) -> DataFrame:
    """The filter for the non-negative integers in column ``value``."""
    bitmap, bit = _place(F.col(value))
    return values.groupBy(bitmap.alias("_bitmap")).agg(F.bitmap_construct_agg(bit).alias("_bits"))


def keep_listed(df: DataFrame, value: str, listed: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``value`` may be among those that ``listed`` was built from."""
    bitmap, bit = _place(F.col(value))
    found = df.withColumn("_bitmap", bitmap).join(F.broadcast(listed), "_bitmap")
    return found.where(bit_is_set(F.col("_bits"), bit)).drop("_bitmap", "_bits")


def _place(value: Column) -> tuple[Column, Column]:
    return F.pmod(F.floor(value / BITMAP_BITS), F.lit(BITMAPS)), F.pmod(value, F.lit(BITMAP_BITS)).cast("long")
