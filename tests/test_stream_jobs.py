"""Jobs over the message logs against plain loops over the same tables."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from starloom import jobs, stream_jobs
from starloom.plans import reports
from starloom.sources.topics import Topic, read_topic


def messages(spark, source: str, topic: str, files: str = "mensagens.parquet"):
    """All messages as (partition, offset, timestamp, key text, value text), in log order."""
    rows = read_topic(spark, Topic(topic, source, files)).withColumn("t", F.unix_micros("timestamp")).drop("timestamp").collect()
    def text(data):
        return None if data is None else bytes(data).decode("utf-8", "replace")

    return sorted((r.partition, r.offset, r.t, text(r.key), text(r.value)) for r in rows)


def parsed(value: str | None):
    """(whether the text is JSON, its value)"""
    try:
        return True, json.loads(value)
    except (TypeError, ValueError):
        return False, None


def customer_events(spark, source: str) -> dict[int, dict[int, dict]]:
    """Per customer and position: what counts, and when the position was first seen."""
    found: dict[int, dict[int, dict]] = defaultdict(dict)
    for partition, offset, t, key, value in messages(spark, source, "cdc.dbo.cliente"):
        ok, v = parsed(value)
        if not ok or not isinstance(v, dict) or v.get("op") not in ("c", "r", "u", "d") or not isinstance(v.get("position"), int):
            continue
        if v["op"] != "d" and not isinstance(v.get("after"), dict):
            continue
        cid = next(x["id_cliente"] for x in (v.get("after"), v.get("before"), parsed(key)[1]) if x and x.get("id_cliente") is not None)
        image = None if v["op"] == "d" else tuple(v["after"].get(c) for c in ("cpf_cnpj", "nome_fantasia", "razao_social"))
        event = found[cid].setdefault(v["position"], {"at": (-1, -1), "seen": t})
        event["seen"] = min(event["seen"], t)
        if (offset, partition) > event["at"]:
            event |= {"at": (offset, partition), "image": image}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_history(spark, sf01, scale):
    source = os.path.join(os.path.dirname(sf01), scale)
    expected = []
    for cid, events in customer_events(spark, source).items():
        now, started = None, None
        for position in sorted(events):
            image = events[position]["image"]
            if image != now:
                if now is not None:
                    expected.append((cid, started, position, *now, events[started]["seen"]))
                now, started = image, position
        if now is not None:
            expected.append((cid, started, None, *now, events[started]["seen"]))
    got = stream_jobs.customer_history(spark, source).withColumn("visto_em", F.unix_micros("visto_em")).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_sales_by_customer_version(spark, sf01):
    events, zone = customer_events(spark, sf01), ZoneInfo("America/Sao_Paulo")
    known = {}
    for cid, of_customer in events.items():
        known[cid] = [(datetime.fromtimestamp(e["seen"] / 1e6, timezone.utc).astimezone(zone).replace(tzinfo=None), p, e["image"]) for p, e in of_customer.items()]
    sums = defaultdict(lambda: [set(), 0, 0])
    for r in reports.all_years_fact(spark, sf01).select("id_venda", "fk_id_cliente", "data_venda", "valor_liquido").collect():
        at_the_time = [(p, image) for seen, p, image in known.get(r.fk_id_cliente, []) if seen <= r.data_venda]
        position, image = max(at_the_time, key=lambda x: x[0], default=(None, None))
        total = sums[(r.fk_id_cliente, position if image else None, *(image or (None,) * 3))]
        total[0].add(r.id_venda)
        total[1] += 1
        total[2] += r.valor_liquido
    got = stream_jobs.sales_by_customer_version(spark, sf01).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == {k: (len(o), n, v) for k, (o, n, v) in sums.items()} and len(got) == len(sums)
    assert any(r.posicao is not None for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_keeps_the_greatest_version(spark, sf01, scale):
    source = os.path.join(os.path.dirname(sf01), scale)
    best = {}
    for partition, offset, _, key, value in messages(spark, source, "dim_produto_versoes", "mensagens_migradas.parquet"):
        ok, v = parsed(value)
        if not ok or not isinstance(v, dict):
            continue
        codigo = v.get("codigo") if v.get("codigo") is not None else (parsed(key)[1] or {}).get("codigo")
        cost, texts = v.get("custo"), (v.get("descricao"), v.get("unidade"))
        if type(codigo) is not int or not all(t is None or isinstance(t, str) for t in texts) or isinstance(cost, str) or (cost or 0) >= 1e6:
            continue
        version = v["_version"] if v.get("_version") is not None else 1775012400
        rank = (version, offset, partition)
        if codigo not in best or rank > best[codigo][0]:
            best[codigo] = rank, (texts[0] or "", texts[1] or "", round(float(cost or 0), 4), version)
    got = stream_jobs.product_backfill(spark, source).collect()
    assert {r.codigo: (r.descricao, r.unidade, float(r.custo), r._version) for r in got} == {k: v for k, (_, v) in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_are_stored_or_listed_as_skipped(spark, sf01, scale):
    source = os.path.join(os.path.dirname(sf01), scale)
    log = messages(spark, source, "produto-mongodb-topic", "mensagens_migradas.parquet")
    expected = Counter((p, o, value) for p, o, _, _, value in log if not isinstance(parsed(value)[1], dict))
    assert Counter(map(tuple, stream_jobs.stream_document_sink_skips(spark, source).collect())) == expected and expected


def test_document_fields(spark, sf01):
    kinds = {dict: "objeto", list: "lista", str: "texto", bool: "booleano", type(None): "nulo", int: "numero", float: "numero"}

    def fields(value, path=""):
        inner = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else []
        inner += [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
        for name, v in inner:
            yield name, kinds[type(v)]
            yield from fields(v, name)

    expected = Counter()
    for files in ("mensagens.parquet", "mensagens_migradas.parquet"):
        for *_, value in messages(spark, sf01, "produto-mongodb-topic", files):
            document = parsed(value)[1]
            if isinstance(document, dict):
                expected.update(set(fields(document)))
    got = stream_jobs.document_fields(spark, sf01).collect()
    assert {(r.caminho, r.tipo): r.documentos for r in got} == expected and len(got) == len(expected)


def test_products_bought_together(spark, sf001):
    orders = defaultdict(set)
    for r in reports.all_years_fact(spark, sf001).where("quantidade_vendida > 0").collect():
        orders[r.id_venda].add(r.fk_id_produto)
    alone = Counter(p for products in orders.values() for p in products)
    both = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    got = {(r.produto_a, r.produto_b): tuple(r)[2:] for r in reports.products_bought_together(spark, sf001).collect()}
    assert got.keys() == both.keys()
    for (a, b), n in both.items():
        assert got[a, b] == pytest.approx((n, alone[a], alone[b], n * len(orders) / (alone[a] * alone[b])))


def test_product_feed_check(spark, sf01):
    columns = ("descricao", "unidade", "custo")
    source = {r.id: [r[c] for c in columns] for r in jobs.dim_product(spark, sf01).collect()}
    feed = {r.codigo: [r.descricao.strip(), r.unidade.strip(), r.custo] for r in jobs.product_feed(spark, sf01).collect()}
    expected = {i: ("falta", None, None, None) for i in source.keys() - feed} | {i: ("sobra", None, None, None) for i in feed.keys() - source}
    expected |= {i: ("difere", *(a != b for a, b in zip(source[i], feed[i]))) for i in source.keys() & feed if source[i] != feed[i]}
    assert {r.id: tuple(r)[1:] for r in stream_jobs.product_feed_check(spark, sf01).collect()} == expected


def test_traffic_counts_every_message(spark, sf01):
    log = spark.read.parquet(f"{sf01}/mensagens.parquet").groupBy("topic").agg(F.count("*").alias("n"), F.count_if(F.col("value").isNull()).alias("nulls"))
    traffic = jobs.streaming_analytics(spark, sf01).groupBy("topic").agg(F.sum("mensagens"), F.sum("valores_nulos"))
    assert sorted(map(tuple, traffic.collect())) == sorted(map(tuple, log.collect()))
