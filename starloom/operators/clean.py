"""Cleaning operators: renaming, null filling, white-space trimming, deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from starloom.functions.text import strip_ws


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``mapping``'s source columns under their new names, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def fill_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null text becomes '' and null numbers become 0 of the column's own type.

    Floating-point NaN counts as missing too and also becomes 0.  ``columns``
    limits the fill; by default every text and numeric column is filled.
    """
    targets = set(columns) if columns is not None else set(df.columns)
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in targets and isinstance(field.dataType, StringType):
            c = F.coalesce(c, F.lit(""))
        elif field.name in targets and isinstance(field.dataType, (FloatType, DoubleType)):
            zero = F.lit(0).cast(field.dataType)
            c = F.nanvl(F.coalesce(c, zero), zero)
        elif field.name in targets and isinstance(field.dataType, NumericType):
            zero = F.lit(0).cast(field.dataType)
            c = F.coalesce(c, zero)
        out.append(c.alias(field.name))
    return df.select(*out)


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip Unicode white space from both ends of text columns (all text columns by default)."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[(strip_ws(c) if c in targets else F.col(c)).alias(c) for c in df.columns])


def _order(columns: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in columns]


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (strings ascending, nulls first).

    ``dropDuplicates`` keeps an arbitrary row, so the tie-break is explicit.
    The rank filter is planned with a group limit that also runs before the
    shuffle, so a key with very many rows is cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_latest(df: DataFrame, keys: Sequence[str], order_desc: Sequence[Column | str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order_desc`` (nulls lowest).

    ``order_desc`` holds column names or expressions; each is ranked descending.
    """
    order = [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order_desc]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
