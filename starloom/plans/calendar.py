"""The calendar dimension: one row per day with thirteen attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import (
    day_key,
    month_abbrev,
    month_name,
    quarter,
    semester,
    week_of_year,
    weekday_name,
    weekday_number,
    weekend_flag,
)

CALENDAR_COLUMNS = [
    "tempo_id",
    "data",
    "ano",
    "semestre",
    "trimestre",
    "mes",
    "mes_nome",
    "mes_abrev",
    "dia",
    "dia_semana",
    "dia_semana_nome",
    "semana_ano",
    "eh_final_semana",
]


def calendar_attributes(days: DataFrame, date_col: str = "data", legacy_weekday: bool = False) -> DataFrame:
    """Add the calendar attributes to a DataFrame of dates."""
    d = F.col(date_col)
    return days.select(
        day_key(d).alias("tempo_id"),
        d.alias("data"),
        F.year(d).cast("int").alias("ano"),
        semester(d).alias("semestre"),
        quarter(d).alias("trimestre"),
        F.month(d).cast("short").alias("mes"),
        month_name(d).alias("mes_nome"),
        month_abbrev(d).alias("mes_abrev"),
        F.dayofmonth(d).cast("short").alias("dia"),
        weekday_number(d, legacy_weekday).alias("dia_semana"),
        weekday_name(d, legacy_weekday).alias("dia_semana_nome"),
        week_of_year(d).alias("semana_ano"),
        weekend_flag(d, legacy_weekday).alias("eh_final_semana"),
    )


def dim_calendar(
    spark: SparkSession,
    start: date = date(2020, 1, 1),
    days: int = 3650,
    horizon_months: int = 24,
    as_of: date | None = None,
    legacy_weekday: bool = False,
) -> DataFrame:
    """``days`` consecutive days from ``start``, cut off after ``as_of`` plus ``horizon_months``.

    ``as_of`` defaults to the current date.  Days are generated with
    ``range``, so the series is split over tasks like any other scan.
    """
    cutoff = F.add_months(F.lit(as_of) if as_of else F.current_date(), horizon_months)
    series = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("data"))
    return calendar_attributes(series.where(F.col("data") <= cutoff), "data", legacy_weekday)


def calendar_for_dates(dates: DataFrame, date_col: str, legacy_weekday: bool = False) -> DataFrame:
    """A calendar covering whole years from the first to the last date in ``dates``.

    The year span is found with one aggregate over the dates; the days are
    then generated from that single bounds row (a calendar spans at most a
    few tens of thousands of days, whatever the size of ``dates``).
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    first = F.make_date(F.year("lo"), F.lit(1), F.lit(1))
    last = F.make_date(F.year("hi"), F.lit(12), F.lit(31))
    spans = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("data")
    )
    return calendar_attributes(spans, "data", legacy_weekday)
