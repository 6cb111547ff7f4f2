"""JSON encoding and publishing against a plain-Python reading of the same tables."""

from __future__ import annotations

import json
import os
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from starloom import jobs


def _loads(text):
    return json.loads(text, parse_float=Decimal, parse_int=int)


def test_orders_encode_every_field_with_nulls(spark, sf01):
    got = {r["pedido"]: (_loads(r["key"]), _loads(r["value"])) for r in jobs.json_encode(spark, sf01).collect()}
    rows = pq.read_table(os.path.join(sf01, "pedidos.parquet")).to_pylist()
    assert len(got) == len(rows)
    for row in rows:
        key, value = got[row["pedido"]]
        assert key == {"pedido": row["pedido"]}
        assert set(value) == {"pedido", "cliente", "vendedor", "data_venda", "desconto"}
        assert (value["pedido"], value["cliente"], value["vendedor"]) == (row["pedido"], row["cliente"], row["vendedor"])
        assert value["desconto"] == row["desconto"]
        if row["data_venda"] is None:
            assert value["data_venda"] is None
        else:
            text = value["data_venda"]
            assert datetime.fromisoformat(text) == row["data_venda"]
            assert ("." in text) == (row["data_venda"].microsecond != 0)


def test_published_products_match_the_product_query(spark, sf01):
    published = {r["codigo"]: r for r in jobs.topic_publish(spark, sf01).collect()}
    query = {r["sku"]: r for r in jobs.scan_query(spark, sf01).collect()}
    costs = {r["sku"]: r["custo"] for r in jobs.coerce_numeric(spark, sf01).collect()}
    assert set(published) == set(query)
    for sku, row in query.items():
        value = _loads(published[sku]["value"])
        assert value == {"codigo": sku, "descricao": row["descricao"], "unidade": row["unidade"], "custo": costs[sku]}
        assert published[sku]["topic"] == "dim_produto_topic"
