"""Plan shape: pushed filters, pruned columns, no Python evaluation, early group limits."""

from __future__ import annotations

import contextlib
import io

from starloom import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_year_filter_reaches_the_scan(spark, sf01):
    text = plan_text(jobs.fact_sales(spark, sf01, 2025))
    assert "GreaterThanOrEqual(data_venda,2025-01-01T00:00)" in text
    assert "LessThan(data_venda,2026-01-01T00:00)" in text
    assert "ReadSchema: struct<pedido:bigint,item:int,sku:bigint,qtd:decimal(10,4),preco:decimal(10,4)>" in text


def test_no_python_evaluation_in_jobs(spark, sf01):
    for job in (jobs.fact_sales, jobs.name_mask, jobs.name_role_alias, jobs.json_decode, jobs.parse_datetime_lenient,
                jobs.coerce_numeric, jobs.star_summary, jobs.pseudonymize_column):
        text = plan_text(job(spark, sf01))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_dedupe_and_latest_limit_groups_before_the_shuffle(spark, sf01):
    for job in (jobs.dedupe_keep_first_job, jobs.latest_by_key, jobs.dim_user, jobs.stream_upsert):
        assert "WindowGroupLimit" in plan_text(job(spark, sf01))


def test_lookups_are_broadcast(spark, sf01):
    text = plan_text(jobs.join_left_lookup(spark, sf01))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_fact_reads_each_table_once(spark, sf01):
    assert plan_text(jobs.fact_sales(spark, sf01, 2025)).count("Location: InMemoryFileIndex") == 3


def test_a_page_sorts_only_its_own_rows(spark, sf01, monkeypatch):
    from starloom.operators import ordering

    sorted_rows = []
    sort = ordering.sorted_ranges
    monkeypatch.setattr(ordering, "sorted_ranges", lambda df, order: sorted_rows.append(df.count()) or sort(df, order))
    total = jobs.scan_table(spark, sf01).count()
    assert jobs.page_offset(spark, sf01, total // 2, 20).count() == 20
    assert sorted_rows[0] < total / 20
