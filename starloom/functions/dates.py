"""Calendar expressions, independent of locale and session time zone.

Sale times are wall-clock ``timestamp_ntz`` values, so a day key never
moves with the session time zone.  Names come from fixed lists rather than
``date_format``, whose month and weekday names follow the JVM locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import as_column

# Portuguese month names, January to December.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Portuguese weekday names, Sunday to Saturday.
WEEKDAY_NAMES = [
    "Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira", "Sábado",
]


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ'{year:04d}-01-01 00:00:00'")


def in_year(ts: Column | str, year: int) -> Column:
    """``ts`` lies in ``[year-01-01, (year+1)-01-01)``; null never matches.

    Written as a range on the column itself so it reaches the Parquet scan
    as a pushed filter (``year(ts) = y`` would not).
    """
    c = as_column(ts)
    return (c >= year_start(year)) & (c < year_start(year + 1))


def truncate_seconds(ts: Column | str) -> Column:
    """Drop the sub-second part (never rounding up), keeping the wall-clock type."""
    return F.date_trunc("second", as_column(ts)).cast("timestamp_ntz")


def day_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a date or wall-clock timestamp, as a long."""
    c = as_column(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")


def month_key(d: Column | str) -> Column:
    """Integer ``yyyyMM`` of a date or timestamp."""
    c = as_column(d)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def semester(d: Column | str) -> Column:
    """1 for January-June, 2 for July-December."""
    return F.when(F.month(as_column(d)) <= 6, 1).otherwise(2).cast("short")


def quarter(d: Column | str) -> Column:
    """Quarter 1-4."""
    return F.quarter(as_column(d)).cast("short")


def month_name(d: Column | str) -> Column:
    """Portuguese month name."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(as_column(d)))


def month_abbrev(d: Column | str) -> Column:
    """First three letters of the Portuguese month name."""
    return F.substring(month_name(d), 1, 3)


def weekday_number(d: Column | str, legacy_weekday: bool = False) -> Column:
    """1 = Sunday .. 7 = Saturday; with ``legacy_weekday``, 1 = Monday .. 7 = Sunday."""
    c = as_column(d)
    n = F.weekday(c) + 1 if legacy_weekday else F.dayofweek(c)
    return n.cast("short")


def weekday_name(d: Column | str, legacy_weekday: bool = False) -> Column:
    """Name of the weekday number, read against the Sunday-first list.

    With ``legacy_weekday`` the Monday-first number is looked up in the
    Sunday-first list, so every name is one day early.
    """
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday_number(d, legacy_weekday).cast("int"))


def weekend_flag(d: Column | str, legacy_weekday: bool = False) -> Column:
    """1 when the weekday number is 1 or 7, else 0."""
    return F.when(weekday_number(d, legacy_weekday).isin(1, 7), 1).otherwise(0).cast("short")


def week_of_year(d: Column | str) -> Column:
    """Sunday-first week number 0..53; days before the first Sunday are week 0 (not ISO)."""
    c = as_column(d)
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("short")
