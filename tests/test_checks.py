"""Range checks fail the job instead of wrapping, zeroing or truncating values."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from starloom.functions.numbers import checked_decimal, checked_unsigned
from starloom.plans.sales import allocated_lines, fact_rows, order_lines_joined


def test_unsigned_keys(spark):
    ok = spark.createDataFrame([(0,), (65535,)], "k long")
    assert [r[0] for r in ok.select(checked_unsigned("k", 16, "k")).collect()] == [0, 65535]
    for bad in (-1, 65536, None):
        df = spark.createDataFrame([(bad,)], "k long")
        with pytest.raises(Exception, match="outside unsigned 16-bit"):
            df.select(checked_unsigned("k", 16, "k")).collect()


def test_decimal_overflow_raises(spark):
    df = spark.createDataFrame([(Decimal("1000000.00"),)], "v decimal(18,2)")
    with pytest.raises(Exception, match="outside decimal"):
        df.select(checked_decimal("v", 10, 4, "v")).collect()
    fine = spark.createDataFrame([(Decimal("999999.99"),), (None,)], "v decimal(18,2)")
    assert [r[0] for r in fine.select(checked_decimal("v", 10, 4, "v")).collect()] == [Decimal("999999.9900"), None]


def _fact(spark, lines, orders, skus):
    lines = spark.createDataFrame(lines, "pedido long, item int, sku long, qtd decimal(10,4), preco decimal(10,4)")
    orders = spark.createDataFrame(orders, "pedido long, cliente long, vendedor long, data_venda timestamp_ntz, desconto decimal(10,2)")
    skus = spark.createDataFrame(skus, "sku long, grupo long")
    return fact_rows(allocated_lines(order_lines_joined(lines, orders, skus)))


def test_net_that_overflows_the_fact_fails(spark):
    when = datetime(2025, 3, 1, 10, 0, 0)
    with pytest.raises(Exception, match="outside decimal"):
        _fact(spark, [(1, 1, 7, Decimal(1000), Decimal(1000))], [(1, 5, 2, when, Decimal(0))], [(7, 3)]).collect()


def test_unknown_sku_line_drops_and_others_absorb_the_discount(spark):
    when = datetime(2025, 3, 1, 10, 0, 0, 500000)
    rows = _fact(
        spark,
        [(1, 1, 7, Decimal(1), Decimal(10)), (1, 2, 99, Decimal(1), Decimal(30))],
        [(1, 5, 2, when, Decimal(4))],
        [(7, 3)],
    ).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["valor_desconto"], r["valor_liquido"], r["fk_tempo_id"]) == (Decimal("4.0000"), Decimal("6.0000"), 20250301)
    assert r["data_venda"] == datetime(2025, 3, 1, 10, 0, 0)


def test_negative_customer_key_fails(spark):
    when = datetime(2025, 3, 1)
    with pytest.raises(Exception, match="fk_id_cliente"):
        _fact(spark, [(1, 1, 7, Decimal(1), Decimal(1))], [(1, -5, 2, when, Decimal(0))], [(7, 3)]).collect()


def test_large_keys_stay_as_they_are(spark):
    when, big = datetime(2025, 3, 1), 2**40
    lines = [(big, 70_000, big + 1, Decimal(1), Decimal(1))]
    r = _fact(spark, lines, [(big, big + 2, big + 3, when, Decimal(0))], [(big + 1, big + 4)]).first()
    assert tuple(r)[:6] == (big, 70_000, big + 2, big + 3, big + 1, big + 4)


def test_a_bad_key_fails_callers_that_do_not_select_it(spark):
    when = datetime(2025, 3, 1)
    fact = _fact(spark, [(1, 1, 7, Decimal(1), Decimal(1))], [(1, -5, 2, when, Decimal(0))], [(7, 3)])
    with pytest.raises(Exception, match="fk_id_cliente"):
        fact.select("valor_liquido").collect()
