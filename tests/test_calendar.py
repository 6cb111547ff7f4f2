"""Calendar attributes, both weekday numberings, and the generated series."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.plans.calendar import calendar_attributes, dim_calendar

CASES = [
    (date(2020, 1, 1), 20200101, 0, (4, "Quarta-feira", 0), (3, "Terça-feira", 0)),
    (date(2020, 1, 4), 20200104, 0, (7, "Sábado", 1), (6, "Sexta-feira", 0)),
    (date(2020, 1, 5), 20200105, 1, (1, "Domingo", 1), (7, "Sábado", 1)),
    (date(2020, 1, 6), 20200106, 1, (2, "Segunda-feira", 0), (1, "Domingo", 1)),
    (date(2020, 2, 29), 20200229, 8, (7, "Sábado", 1), (6, "Sexta-feira", 0)),
    (date(2023, 12, 31), 20231231, 53, (1, "Domingo", 1), (7, "Sábado", 1)),
]


@pytest.mark.parametrize("legacy", [False, True])
def test_calendar_cases(spark, legacy):
    days = spark.createDataFrame([(c[0],) for c in CASES], "data date")
    out = {r["data"]: r for r in calendar_attributes(days, "data", legacy).collect()}
    for d, key, week, normal, shifted in CASES:
        r = out[d]
        assert (r["tempo_id"], r["semana_ano"]) == (key, week)
        assert (r["dia_semana"], r["dia_semana_nome"], r["eh_final_semana"]) == (shifted if legacy else normal)


def test_month_names_and_parts(spark):
    days = spark.createDataFrame([(date(2025, 3, 15),), (date(2025, 7, 1),)], "data date")
    rows = calendar_attributes(days).orderBy("data").collect()
    assert [(r["mes_nome"], r["mes_abrev"], r["semestre"], r["trimestre"]) for r in rows] == [
        ("Março", "Mar", 1, 1),
        ("Julho", "Jul", 2, 3),
    ]


def test_series_cut_off(spark):
    cal = dim_calendar(spark, as_of=date(2026, 1, 10))
    agg = cal.agg(F.min("data"), F.max("data"), F.count("*")).first()
    assert agg[0] == date(2020, 1, 1) and agg[1] == date(2028, 1, 10)
    full = dim_calendar(spark, as_of=date(2030, 1, 1)).agg(F.max("data"), F.count("*")).first()
    assert full[0] == date(2029, 12, 28) and full[1] == 3650
