"""Numeric expressions: lenient decimal parsing, checked narrowing, exact rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import as_column

# A plain decimal number: optional sign, one digit or more, optional '.' and
# fraction, surrounded by optional blanks.  Comma decimals, thousands separators,
# words and empty text do not match.
PLAIN_DECIMAL = r"^\s*[+-]?\d+(\.\d*)?\s*$"

UNSIGNED_MAX = {8: 255, 16: 65535, 32: 4294967295, 64: None}


def parse_plain_decimal(c: Column | str, precision: int = 10, scale: int = 4) -> Column:
    """Read text as ``decimal(precision, scale)``; anything else gives null.

    Only plain numbers are accepted, and a number that does not fit the type
    gives null rather than an error.
    """
    text = F.regexp_replace(as_column(c), r"^\s+|\s+$", "")
    wide = F.when(as_column(c).rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,8)"))
    return _fit_decimal(wide, precision, scale)


def _fit_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round to ``scale`` places and return null where it does not fit."""
    bound = Decimal(10) ** (precision - scale)
    rounded = F.round(c, scale)
    return F.when(F.abs(rounded) < F.lit(bound), rounded.cast(f"decimal({precision},{scale})"))


def checked_unsigned(c: Column | str, bits: int, name: str) -> Column:
    """Return the value unchanged when it is a non-null unsigned ``bits``-bit integer.

    Anything else raises, failing the job: keys are never wrapped or zeroed.
    """
    col = as_column(c)
    upper = UNSIGNED_MAX[bits]
    ok = col.isNotNull() & (col >= 0)
    if upper is not None:
        ok = ok & (col <= upper)
    return F.when(ok, col).otherwise(
        F.raise_error(
            F.concat(F.lit(f"{name} is null or outside unsigned {bits}-bit range: "), F.coalesce(col.cast("string"), F.lit("null")))
        )
    )


def checked_decimal(c: Column | str, precision: int, scale: int, name: str) -> Column:
    """Cast to ``decimal(precision, scale)``, raising when a value does not fit."""
    col = as_column(c)
    bound = Decimal(10) ** (precision - scale)
    rounded = F.round(col, scale)
    return F.when(col.isNull(), F.lit(None).cast(f"decimal({precision},{scale})")).when(
        F.abs(rounded) < F.lit(bound), rounded.cast(f"decimal({precision},{scale})")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{name} outside decimal({precision},{scale}): "), col.cast("string"))))


def scaled_integer(c: Column | str, scale: int) -> Column:
    """``c * 10**scale`` as an exact ``decimal(38,0)``; ``c`` must have at most ``scale`` places."""
    return (as_column(c) * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")


def round_ratio_half_away(numerator: Column, denominator: Column) -> Column:
    """``round(numerator / denominator)`` to an integer, halves away from zero.

    Both inputs are exact integers (``decimal(38,0)``); the division is an
    integer division, so no intermediate rounding happens.  Null when the
    denominator is zero or either input is null.
    """
    n, d = numerator, denominator
    two = F.lit(Decimal(2)).cast("decimal(1,0)")
    magnitude = _int_div(two * F.abs(n) + F.abs(d), two * F.abs(d))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative & (n != 0), -magnitude).otherwise(magnitude))


def _int_div(a: Column, b: Column) -> Column:
    """Integral division ``a div b`` of two exact decimals, as a long."""
    return F.call_function("div", a, b)


def cents_to_decimal(cents: Column, precision: int = 18) -> Column:
    """A whole number of cents as ``decimal(precision, 2)``."""
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")
