"""Order totals and pro-rata allocation of an order-level amount over its lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starloom.functions.numbers import cents_to_decimal, round_ratio_half_away, scaled_integer


def with_group_total(df: DataFrame, key: str, value: str, total: str) -> DataFrame:
    """Add ``total`` = sum of non-null ``value`` over the rows sharing ``key``; null for rows with a null key.

    A window, so rows that a join has already shuffled by ``key`` are not
    shuffled or read again.  It keeps one group's rows together, which suits
    groups of bounded size such as the lines of an order.
    """
    return df.withColumn(total, F.when(F.col(key).isNotNull(), F.sum(value).over(Window.partitionBy(key))))


def _scale(df: DataFrame, column: str) -> int:
    dtype = df.schema[column].dataType
    if not isinstance(dtype, DecimalType):
        raise TypeError(f"{column} must be a decimal column, not {dtype.simpleString()}")
    return dtype.scale


def allocate_pro_rata(
    df: DataFrame,
    gross: str,
    total: str,
    amount: str,
    share_out: str,
    net_out: str,
    precision: int = 18,
) -> DataFrame:
    """Share ``amount`` over rows in proportion to ``gross`` / ``total`` and derive the net.

    share = 0 when total = 0, else gross / total * amount (exact).
    ``share_out`` = share and ``net_out`` = gross - share, each rounded half
    away from zero to cents.  The net is computed from the unrounded share,
    and rounded shares are not adjusted to add back to the amount.  Null
    inputs give null outputs, except that a zero total gives a zero share
    whatever the amount and gross.

    Results are exact.  Most rows are rounded from a double-precision
    quotient, whose error is far below the 1e-12 relative tolerance used to
    decide that a value is not near a half cent; rows near a half cent, and
    values too large for that guarantee, take the exact path: scaled
    integers and integer division (an overflow there raises under ANSI mode
    instead of losing digits).
    """
    sg = _scale(df, gross)
    if _scale(df, total) != sg:
        raise TypeError("gross and total must have the same scale")
    sa = _scale(df, amount)
    if sg < 2:
        raise ValueError("gross must have at least 2 decimal places")

    def p10(k: int) -> Column:
        return F.lit(Decimal(10) ** k).cast(f"decimal({k + 1},0)")

    def exact(formula) -> Column:
        # Bound once through a one-element array so the rarely taken exact
        # branch stays a single small call site in the generated code.
        scaled = F.struct(
            scaled_integer(gross, sg).alias("g"), scaled_integer(total, sg).alias("t"), scaled_integer(amount, sa).alias("a")
        )
        return F.element_at(F.transform(F.array(scaled), lambda v: formula(v["g"], v["t"], v["a"])), 1)

    # share * 100 = g * a * 100 / (t * 10^sa)
    share_cents = exact(lambda g, t, a: round_ratio_half_away(g * a * p10(2), t * p10(sa)))
    # net * 100 = (g * t * 10^sa - g * a * 10^sg) / (t * 10^(sg+sa-2))
    net_cents = exact(lambda g, t, a: round_ratio_half_away(g * t * p10(sa) - g * a * p10(sg), t * p10(sg + sa - 2)))
    # with a zero total the share is zero and the net is the gross
    gross_cents = exact(lambda g, t, a: round_ratio_half_away(g, p10(sg - 2)))
    zero_total = F.col(total) == 0

    gd, td, ad = (F.col(c).cast("double") for c in (gross, total, amount))
    share_q = F.try_divide(gd * ad * F.lit(100.0), td)
    share_fast, share_safe = _round_half_away_fast(share_q, F.abs(share_q))
    net_q = gd * F.lit(100.0) - share_q
    net_fast, net_safe = _round_half_away_fast(net_q, F.abs(gd * F.lit(100.0)) + F.abs(share_q))
    gross_fast, gross_safe = _round_half_away_fast(gd * F.lit(100.0), F.abs(gd * F.lit(100.0)))

    share = F.when(zero_total, F.lit(0).cast("long")).when(share_safe, share_fast).otherwise(share_cents)
    net = (
        F.when(zero_total & gross_safe, gross_fast)
        .when(zero_total, gross_cents)
        .when(net_safe, net_fast)
        .otherwise(net_cents)
    )
    return df.withColumn(share_out, cents_to_decimal(share, precision)).withColumn(
        net_out, cents_to_decimal(net, precision)
    )


def _round_half_away_fast(q: Column, magnitude: Column) -> tuple[Column, Column]:
    """(q rounded half away from zero as a long, whether that rounding is certain).

    Certain means the fractional part is further than a 1e-12 relative
    margin from one half, which bounds the double's own error many times
    over; everything else (near ties, nulls, huge values) is not certain.
    """
    aq = F.abs(q)
    frac = aq - F.floor(aq)
    tolerance = F.greatest(magnitude, F.lit(1.0)) * F.lit(1e-12)
    certain = F.coalesce((F.abs(frac - F.lit(0.5)) > tolerance) & (magnitude < F.lit(1e12)), F.lit(False))
    rounded = F.floor(aq + F.lit(0.5)).cast("long")
    return F.when(q < 0, -rounded).otherwise(rounded), certain
