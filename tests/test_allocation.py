"""Discount sharing edge cases, with a brute-force exact check."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.allocate import allocate_pro_rata, with_group_total

SCHEMA = "pedido long, qtd decimal(10,4), preco decimal(10,4), desconto decimal(10,2)"


def _allocate(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("_i", F.monotonically_increasing_id())
    df = with_group_total(df.withColumn("gross", F.col("qtd") * F.col("preco")), "pedido", "gross", "total")
    out = allocate_pro_rata(df, "gross", "total", "desconto", "d", "n").orderBy("_i")
    return [(r["d"], r["n"]) for r in out.collect()]


def D(x):
    return None if x is None else Decimal(str(x))


def test_plain_split(spark):
    rows = [(1, D(2), D(10), D(5)), (1, D(1), D(30), D(5))]
    assert _allocate(spark, rows) == [(D("2.00"), D("18.00")), (D("3.00"), D("27.00"))]


def test_a_cent_is_lost(spark):
    rows = [(1, D(1), D(10), D(10))] * 3
    assert _allocate(spark, rows) == [(D("3.33"), D("6.67"))] * 3


def test_both_round_up(spark):
    rows = [(1, D(1), D(10), D("0.25"))] * 2
    assert _allocate(spark, rows) == [(D("0.13"), D("9.88"))] * 2


def test_zero_total(spark):
    assert _allocate(spark, [(1, D(1), D(0), D(5))]) == [(D("0.00"), D("0.00"))]


def test_return_cancels_sale(spark):
    rows = [(1, D(1), D(10), D(3)), (1, D(-1), D(10), D(3))]
    assert _allocate(spark, rows) == [(D("0.00"), D("10.00")), (D("0.00"), D("-10.00"))]


def test_null_discount_stays_null(spark):
    assert _allocate(spark, [(1, D(1), D(10), None)]) == [(None, None)]


def test_null_quantity(spark):
    rows = [(1, None, D(10), D(2)), (1, D(1), D(10), D(2))]
    assert _allocate(spark, rows) == [(None, None), (D("2.00"), D("8.00"))]


def _round2(q: Fraction) -> Decimal:
    sign = -1 if q < 0 else 1
    return sign * (Decimal(abs(q.numerator)) / Decimal(q.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP) if q else Decimal("0.00")


def _exact(rows):
    out = []
    total = sum(Fraction(r[1]) * Fraction(r[2]) for r in rows)
    for _, q, p, c in rows:
        g = Fraction(q) * Fraction(p)
        share = Fraction(0) if total == 0 else g / total * Fraction(c)
        out.append((_round2(share), _round2(g - share)))
    return out


money = st.decimals(min_value=-500, max_value=500, places=4, allow_nan=False, allow_infinity=False)
price = st.decimals(min_value=0, max_value=999, places=4, allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(money, price), min_size=1, max_size=6), st.decimals(min_value=0, max_value=9999, places=2))
def test_matches_exact_rational_arithmetic(spark, lines, discount):
    rows = [(1, q, p, discount) for q, p in lines]
    got = _allocate(spark, rows)
    assert got == _exact(rows)
    for (d, _), (_, q, p, c) in zip(got, rows):
        total = sum(Fraction(r[1]) * Fraction(r[2]) for r in rows)
        if total:
            share = Fraction(q) * Fraction(p) / total * Fraction(c)
            assert abs(Fraction(d) - share) <= Fraction(1, 200)


def test_group_totals(spark):
    # One order far larger than the others, made up for the test.
    rows = [(1, D(1), D(i % 7 + 1), D(3)) for i in range(60)] + [(k, D(2), D(k), D(1)) for k in range(2, 12)] + [(None, D(1), D(1), D(0))]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("gross", F.col("qtd") * F.col("preco"))
    totals = {r.pedido: r.t for r in with_group_total(df, "pedido", "gross", "t").collect()}
    assert totals == {1: sum(Decimal(i % 7 + 1) for i in range(60)), None: None} | {k: Decimal(2 * k) for k in range(2, 12)}
