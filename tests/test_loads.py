"""Warehouse loads: the guarded fact year load, appends, month partitions and audits."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import loads, sales
from starloom.plans.reports import all_years_fact

T1 = datetime(2026, 1, 10, 12, 0, tzinfo=timezone.utc)
T2 = datetime(2026, 2, 10, 12, 0, tzinfo=timezone.utc)


def _audit(df):
    r = df.first()
    return (r["source_rows"], r["written_rows"], r["target_rows"], r["status"])


def test_year_load_guards_and_modes(spark, sf001, scratch):
    path = os.path.join(scratch, "fato")
    expected = jobs.fact_sales(spark, sf001, 2024).count()
    assert _audit(jobs.fact_year_load(spark, sf001, 2024, table_path=path, load_time=T1)) == (expected, expected, expected, "loaded")
    with pytest.raises(Exception, match="already holds"):
        jobs.fact_year_load(spark, sf001, 2024, table_path=path, load_time=T2)
    assert _audit(jobs.fact_year_load(spark, sf001, 2024, "skip", table_path=path, load_time=T2))[1:] == (0, expected, "skipped")
    assert _audit(jobs.fact_year_load(spark, sf001, 2024, "append", table_path=path, load_time=T2))[2] == 2 * expected
    jobs.fact_year_load(spark, sf001, 2023, table_path=path, load_time=T1)
    other = loads.fact_table(path).read(spark).where(F.col("ano") == 2023).count()
    assert _audit(jobs.fact_year_load(spark, sf001, 2024, "replace", table_path=path, load_time=T2))[2] == expected
    table = loads.fact_table(path).read(spark)
    assert table.where(F.col("ano") == 2023).count() == other
    assert table.where(F.col("ano") == 2024).select("data_carga").distinct().count() == 1
    months = {r["mes"] for r in table.where(F.col("ano") == 2024).select("mes").distinct().collect()}
    assert all(m // 100 == 2024 for m in months)
    assert _audit(jobs.fact_year_load(spark, sf001, 1990, table_path=path, load_time=T1)) == (0, 0, 0, "empty")
    jobs.fact_year_load(spark, sf001, 2025, "error", recreate=True, table_path=path, load_time=T1)
    assert {r["ano"] for r in loads.fact_table(path).read(spark).select("ano").distinct().collect()} == {2025}


def test_replace_clears_months_the_new_extract_lacks(spark, sf001, scratch):
    path = os.path.join(scratch, "fato")
    table = loads.fact_table(path)
    # A made-up stray row dated in a month of 2024, written as an earlier load would have.
    stray = jobs.fact_sales(spark, sf001, 2024).limit(1).withColumn("data_carga", F.lit(T1).cast("timestamp"))
    table.append(stray.withColumns({"ano": F.lit(2024), "mes": F.lit(202499)}))
    assert table.read(spark).where(F.col("mes") == 202499).count() == 1
    jobs.fact_year_load(spark, sf001, 2024, "replace", table_path=path, load_time=T2)
    assert table.read(spark).where(F.col("mes") == 202499).count() == 0


def test_dimension_loads_append_and_audit(spark, sf001):
    out = jobs.sink_append(spark, sf001, T1, T2)
    per_load = out.groupBy("data_carga").count().collect()
    assert len(per_load) == 2 and per_load[0]["count"] == per_load[1]["count"]
    audit = jobs.load_audit(spark, sf001, T1).first()
    assert audit["counts_agree"] and audit["source_rows"] >= audit["processed_rows"] == audit["target_rows"]


def test_month_partitioned_sink_round_trip(spark, sf001):
    back = jobs.sink_month_partitioned(spark, sf001)
    written = back.drop("mes")
    source = all_years_fact(spark, sf001)
    assert written.exceptAll(source).count() == 0 and source.exceptAll(written).count() == 0
    assert back.where(F.col("mes") != F.year("data_venda") * 100 + F.month("data_venda")).count() == 0


def test_replacing_table_keeps_last_load_and_compacts(spark, sf001, scratch):
    table = loads.product_table(os.path.join(scratch, "dim_produto"))
    first = loads.load_products(spark, sf001, table, T1)
    second = loads.load_products(spark, sf001, table, T2)
    assert second.target_rows == first.target_rows == first.processed_rows
    current = table.read(spark)
    assert current.select("data_carga").distinct().count() == 1
    assert table.stored(spark).count() == 2 * current.count()
    table.compact(spark)
    assert table.stored(spark).count() == current.count()
    assert table.read(spark).exceptAll(current).count() == 0


def test_a_reload_with_the_same_load_time_wins(spark, scratch):
    table = loads.product_group_table(os.path.join(scratch, "grupos"))
    for name in ("ZEBRA", "ABACATE", "MANGA"):
        groups = spark.createDataFrame([(1, name), (2, "IGUAL")], "grupo long, nome string")
        loads.load_product_groups(spark, {"grupos": groups}, table, T1)
        assert {r.id: r.descricao for r in table.read(spark).collect()} == {1: name, 2: "IGUAL"}
        table.compact(spark)


def test_a_failed_replace_leaves_the_old_year(spark, sf001, scratch):
    path = os.path.join(scratch, "fato")
    jobs.fact_year_load(spark, sf001, 2024, table_path=path, load_time=T1)
    table = loads.fact_table(path)
    before = table.read(spark).collect()
    source = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("pedidos", "pedido_itens", "skus")}
    # A made-up negative customer id, which the load refuses while it writes.
    bad = source | {"pedidos": source["pedidos"].withColumn("cliente", F.when(F.col("pedido") % 50 == 0, -1).otherwise(F.col("cliente")))}
    with pytest.raises(Exception, match="fk_id_cliente"):
        loads.fact_year_load(spark, bad, table, 2024, "replace", load_time=T2)
    assert sorted(table.read(spark).collect()) == sorted(before)


def test_null_report_counts_each_row_once(spark, sf01, scratch, caplog):
    from pyspark.sql import Observation

    joined = sales.join_inner(spark, sf01, 2025)
    known = {"pedido": "pedido", "qtd": "qtd", "preco": "preco"}
    expected = joined.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in known]).first().asDict()
    assert expected["qtd"] > 0
    nulls = Observation()
    jobs.fact_sales(spark, sf01, 2025, nulls).write.format("noop").mode("overwrite").save()
    assert {c: nulls.get[c] for c in known} == expected
    with caplog.at_level("WARNING"):
        jobs.fact_year_load(spark, sf01, 2025, table_path=os.path.join(scratch, "fato"), load_time=T1)
    assert f"'qtd': {expected['qtd']}" in caplog.text


def test_sums_do_not_depend_on_loads_or_compaction(spark, sf001, scratch):
    fact = all_years_fact(spark, sf001).withColumn("mes", F.year("data_venda") * 100 + F.month("data_venda"))
    expected = sorted(jobs.sum_by_key_job(spark, sf001).collect())
    for compact in (False, True):
        table = loads.summing_fact_table(os.path.join(scratch, f"fato-{compact}"))
        for part in range(3):
            table.append(fact.where(F.pmod(F.xxhash64("id_venda", "numero_item", "valor_liquido"), F.lit(3)) == part))
            if compact:
                table.compact(spark, parts=[202501, 202502] if part == 1 else [])
        assert sorted(table.read(spark).select(*sales.FACT_COLUMNS).collect()) == expected
    table.compact(spark)
    assert table.stored(spark).count() == len(expected)


def test_fact_does_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.fact_sales(spark, sf001, 2024).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = jobs.fact_sales(spark, sf001, 2024).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_reports_over_the_loaded_fact_table(spark, sf001, scratch):
    from starloom.plans import reports

    path = os.path.join(scratch, "fato")
    for year in (2023, 2024):
        jobs.fact_year_load(spark, sf001, year, table_path=path, load_time=T1)
    table = loads.fact_table(path).read(spark).where(F.col("ano").isin(2023, 2024))
    from_table = reports.star_summary(spark, sf001, fact=table.drop("data_carga", "ano", "mes"))
    from_source = reports.star_summary(spark, sf001).where(F.col("ano").isin(2023, 2024))
    assert from_table.exceptAll(from_source).count() == 0 and from_source.exceptAll(from_table).count() == 0
