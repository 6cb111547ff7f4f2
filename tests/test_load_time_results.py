"""Stream and dimension results against SQL, leaving out the load-time columns."""

from __future__ import annotations

import os

import pytest

from starloom import jobs
from tests.compare import assert_same_bag
from tests.conftest import data_root

CASES = {
    "dim_customer_rows": (jobs.dim_customer, ["id_cliente", "cpf_cnpj", "nome_fantasia", "razao_social"]),
    "dim_supplier_rows": (jobs.dim_supplier, ["id_fornecedor", "cpf_cnpj", "razao_social", "nome_fantasia", "fone1"]),
    "dim_product_rows": (jobs.dim_product, ["id", "descricao", "unidade", "custo"]),
    "dim_product_group_rows": (jobs.dim_product_group, ["id", "descricao"]),
    "dim_salesperson_rows": (jobs.dim_salesperson, ["id_vendedor", "nome"]),
    "product_feed_rows": (jobs.product_feed, ["codigo", "descricao", "unidade", "custo"]),
    "stream_upsert_rows": (jobs.stream_upsert, ["id", "descricao", "unidade", "custo"]),
    "stream_bad_records_rows": (jobs.stream_bad_records, ["partition", "offset", "raw"]),
}


def test_column_defaults_stamp_the_given_load_time(spark):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    source_dir = os.path.join(data_root(), "sf0.01")
    load_time = datetime(2026, 1, 10, 12, 0, 0, tzinfo=timezone.utc)
    out = jobs.column_defaults(spark, source_dir, load_time)
    assert_same_bag(out.select("partition", "offset", "codigo"), source_dir, jobs.reference_sql("column_defaults_rows"))
    stamps = out.select(F.unix_micros("data_carga").alias("t"), "_version").distinct().collect()
    assert [(r["t"], r["_version"]) for r in stamps] == [(int(load_time.timestamp()) * 1_000_000, int(load_time.timestamp()))]
