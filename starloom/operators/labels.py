"""Making repeated labels unique with numbered suffixes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.pseudonyms import METHODS
from starloom.operators.ordering import sorted_ranges

log = logging.getLogger(__name__)


def suffix_collisions(df: DataFrame, label: str, order: str, out: str | None = None, number: str | None = None) -> DataFrame:
    """Within each equal ``label``, in ``order``, the first row keeps the label and the n-th gets ``' #n'``.

    ``number`` names a column for n itself.

    A label can be very common (a blank name, a frequent surname), so it is
    never numbered in one task.  Rows are sorted by (label, order) into ranges,
    and numbered within each range.  Only the first label of a range can go on
    from an earlier one; what it had there, one row a range at most, is added.
    """
    out = out or label
    work = sorted_ranges(df.withColumn("_lbl", F.col(label)), ["_lbl", order])
    before = Window.partitionBy("_lbl").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    held = work.groupBy("_lbl", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = held.select(F.col("_lbl").alias("_l"), F.col("_part").alias("_p"), F.sum("_n").over(before).alias("_earlier")).where("_earlier > 0")
    joined = work.join(F.broadcast(earlier), F.col("_lbl").eqNullSafe(F.col("_l")) & (F.col("_part") == F.col("_p")), "left")
    within = F.row_number().over(Window.partitionBy("_lbl", "_part").orderBy("_local"))
    joined = joined.withColumn("_number", within + F.coalesce("_earlier", F.lit(0)))
    suffixed = F.when(F.col("_number") == 1, F.col("_lbl")).otherwise(F.concat("_lbl", F.lit(" #"), F.col("_number").cast("string")))
    numbered = [F.col("_number").alias(number)] if number else []
    return joined.select(*[c for c in df.columns if c != out], suffixed.alias(out), *numbered)


def collision_count(df: DataFrame, label: str) -> DataFrame:
    """One row: ``colisoes`` = number of distinct labels held by two or more rows."""
    shared = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return shared.agg(F.count(F.lit(1)).cast("long").alias("colisoes"))


def pseudonymize_column(
    df: DataFrame,
    name: str,
    order: str,
    method: str = "vendedor",
    enabled: bool = True,
    out: str | None = None,
    number: str | None = None,
) -> DataFrame:
    """Apply one pseudonym method to ``name``, then make labels unique in ``order``.

    An unknown method logs a warning and uses ``hash``.  With ``enabled``
    false the names pass through (still made unique).  Any failure is raised:
    real names are never written in place of pseudonyms.
    """
    out = out or name
    fn = METHODS.get(method)
    if fn is None:
        log.warning("unknown pseudonym method %r; using 'hash'", method)
        fn = METHODS["hash"]
    labelled = df.withColumn(out, fn(name) if enabled else F.col(name))
    return suffix_collisions(labelled, out, order, number=number)
