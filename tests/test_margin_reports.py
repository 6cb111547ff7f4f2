"""Reports on margins, restated sales and calendar months, against sums over the fact in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from starloom.plans import reports
from starloom.plans.dimensions import dim_product
from starloom.plans.sales import fact_sales
from starloom.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source_dir(request):
    return os.path.join(data_root(), request.param)


def _net_by_month(rows) -> dict:
    sums = defaultdict(Decimal)
    for row in rows:
        sums[row.data_venda.year, row.data_venda.month] += row.valor_liquido
    return dict(sums)


def test_restated_sales_equal_a_fact_with_the_option(spark, source_dir):
    got = reports.net_sales_restated(spark, source_dir).collect()
    plain = _net_by_month(fact_sales(spark, source_dir, None).collect())
    restated = _net_by_month(fact_sales(spark, source_dir, None, null_discount_as_zero=True).collect())
    assert {(r.ano, r.mes): r.valor_liquido for r in got} == plain
    assert {(r.ano, r.mes): r.valor_liquido_corrigido for r in got} == restated
    assert all(r.pedidos_sem_desconto or r.valor_liquido == r.valor_liquido_corrigido for r in got)


def test_margin_is_net_less_cost(spark, source_dir):
    tables = [read_table(spark, source_dir, name) for name in ("skus", "produtos", "cores", "unidades")]
    costs = {r.id: r.custo for r in dim_product(*tables, reports._EPOCH).orderBy("descricao", "unidade", "custo").collect()}
    expected = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for row in fact_sales(spark, source_dir, None).collect():
        sums = expected[row.data_venda.year, row.fk_id_produto]
        sums[0] += row.quantidade_vendida
        sums[1] += row.valor_liquido
    got = {(r.ano, r.fk_id_produto): r for r in reports.product_margin(spark, source_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (quantity, net) in expected.items():
        cost = costs.get(key[1])
        assert (got[key].quantidade, got[key].valor_liquido) == (quantity, net)
        assert got[key].margem == (None if cost is None else net - quantity * cost)


def test_calendar_months_agree_with_the_star_summary(spark, source_dir):
    got = reports.sales_by_group_month_calendar(spark, source_dir)
    summary = reports.star_summary(spark, source_dir)
    assert sorted(map(str, got.select(summary.columns).collect())) == sorted(map(str, summary.collect()))
    names = {(r.mes, r.semestre, r.trimestre, r.mes_nome) for r in got.collect()}
    assert names <= {
        (1, 1, 1, "Janeiro"), (2, 1, 1, "Fevereiro"), (3, 1, 1, "Março"), (4, 1, 2, "Abril"), (5, 1, 2, "Maio"),
        (6, 1, 2, "Junho"), (7, 2, 3, "Julho"), (8, 2, 3, "Agosto"), (9, 2, 3, "Setembro"), (10, 2, 4, "Outubro"),
        (11, 2, 4, "Novembro"), (12, 2, 4, "Dezembro"),
    }
