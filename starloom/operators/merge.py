"""Keyed merges that summing and replacing tables apply in the background.

Here they are operators a reader applies to an append-only table, so the
current view is always fully merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from starloom.operators.clean import keep_latest


def sum_by_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    measures: Sequence[str] | None = None,
    keep_zero_rows: bool = False,
) -> DataFrame:
    """Collapse rows sharing ``keys`` by summing ``measures``.

    ``measures`` defaults to every numeric column that is not a key, as a
    summing table does when it names none.  Other columns take one row's
    values (the smallest, which is exact when they agree within a key).
    A group whose summed measures are all zero is dropped unless
    ``keep_zero_rows``.  The aggregate is combined map-side before its
    shuffle, so hot keys are pre-reduced.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k for k in keys if isinstance(k, str)]
    if measures is None:
        measures = [
            f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in key_names
        ]
    others = [c for c in df.columns if c not in key_names and c not in measures]
    aggs = []
    for m in measures:
        dtype = df.schema[m].dataType
        total = F.sum(m)
        if isinstance(dtype, DecimalType):
            total = total.cast(DecimalType(min(38, dtype.precision + 10), dtype.scale))
        aggs.append(total.alias(m))
    aggs += [F.min(c).alias(c) for c in others]
    out = df.groupBy(*key_cols).agg(*aggs)
    if not keep_zero_rows and measures:
        nonzero = None
        for m in measures:
            cond = F.coalesce(F.col(m) != 0, F.lit(False))
            nonzero = cond if nonzero is None else (nonzero | cond)
        out = out.where(nonzero)
    return out


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str | Column] = (),
    sequence: Sequence[str | Column] = (),
) -> DataFrame:
    """One row per ``keys``: the greatest ``version``, ties to the greatest ``sequence``.

    ``sequence`` stands in for insertion order (an offset, a load number or,
    failing both, the remaining columns).  Nulls rank lowest.  Partitioned
    merges pass the partition column as one of ``keys``.
    """
    return keep_latest(df, keys, [*version, *sequence])
