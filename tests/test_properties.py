"""Properties of jobs whose exact output is open: sorted positions, chunks, published offsets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starloom import jobs
from starloom.sources.topics import Topic, publish, read_topic


def test_sort_rows_positions(spark, sf01):
    rows = jobs.sort_rows(spark, sf01, 2025).orderBy("posicao").collect()
    assert [r["posicao"] for r in rows] == list(range(1, len(rows) + 1))
    sellers = [r["fk_id_vendedor"] for r in rows]
    assert all(a >= b for a, b in zip(sellers, sellers[1:]))
    fact = jobs.fact_sales(spark, sf01, 2025).select("id_venda", "numero_item", "fk_id_vendedor", "fk_id_produto", "valor_liquido")
    again = jobs.sort_rows(spark, sf01, 2025).drop("posicao")
    assert fact.exceptAll(again).count() == 0 and again.exceptAll(fact).count() == 0


def test_chunks_cover_the_table_in_key_order(spark, sf01):
    size = 97
    chunks = jobs.scan_chunked(spark, sf01, size)
    stats = chunks.groupBy("chunk").agg(F.count("*").alias("n"), F.min("id_cliente").alias("lo"), F.max("id_cliente").alias("hi"))
    ordered = stats.orderBy("chunk").collect()
    assert [r["chunk"] for r in ordered] == list(range(len(ordered)))
    assert max(r["n"] for r in ordered) <= size
    assert all(a["hi"] <= b["lo"] for a, b in zip(ordered, ordered[1:]))
    table = jobs.scan_table(spark, sf01)
    assert chunks.drop("chunk").exceptAll(table).count() == 0 and table.exceptAll(chunks.drop("chunk")).count() == 0


def test_pages_tile_the_table(spark, sf01):
    total = jobs.scan_table(spark, sf01).count()
    pages = [jobs.page_offset(spark, sf01, offset, 700) for offset in range(0, total, 700)]
    union = pages[0]
    for p in pages[1:]:
        union = union.unionByName(p)
    assert sorted(r["posicao"] for r in union.select("posicao").collect()) == list(range(1, total + 1))
    assert jobs.page_offset(spark, sf01, total, 700).count() == 0


def test_published_messages_can_be_read_back(spark, sf01, scratch):
    rows = jobs.topic_publish(spark, sf01).collect()
    assert len({r["codigo"] for r in rows}) == len(rows) == jobs.scan_query(spark, sf01).count()
    assert all(r["key"] == '{"codigo":%d}' % r["codigo"] for r in rows)
    topic = Topic("t", os.path.join(scratch, "topic"), partitions=3)
    msgs = spark.createDataFrame([(f'{{"k":{i % 7}}}', f"v{i}") for i in range(50)], "key string, value string")
    publish(msgs, topic)
    publish(msgs, topic)
    log = read_topic(spark, topic)
    assert log.count() == 100 and log.select("value").distinct().count() == 50
    keys_per_partition = log.groupBy("key").agg(F.countDistinct("partition").alias("p")).collect()
    assert all(r["p"] == 1 for r in keys_per_partition)


def test_slices_with_null_and_frequent_keys(spark):
    from starloom.operators.ordering import slice_rows

    keys = [None] * 30 + [5] * 400 + list(range(100, 700))
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int")
    for offset, size in ((0, 10), (20, 30), (29, 1), (30, 1), (200, 100), (425, 10), (1000, 100), (2000, 5), (0, 5000)):
        got = sorted((r.n, r.i) for r in slice_rows(df, ["k", "i"], offset, size).collect())
        assert got == [(i + 1, i) for i in range(len(keys))][offset : offset + size], (offset, size)
