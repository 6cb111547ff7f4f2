"""Cleaning, product description, keyed merges, ordering and chunking on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from starloom.functions.numbers import parse_plain_decimal
from starloom.functions.text import WHITESPACE, concat_description, strip_ws
from starloom.operators.clean import dedupe_keep_first, fill_nulls
from starloom.operators.merge import latest_by_key, sum_by_key
from starloom.operators.ordering import chunked, page_offset, with_position
from starloom.plans.dimensions import dim_product


def test_strip_all_29_white_space_characters(spark):
    assert len(WHITESPACE) == 29
    df = spark.createDataFrame([(WHITESPACE + "a b" + WHITESPACE,), (WHITESPACE,), (None,)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["a b", "", None]


def test_description_keeps_gaps(spark):
    rows = [("Camisa", "Azul", "M"), ("Camisa", None, "M"), ("Camisa", None, None), (None, "Azul", "M")]
    df = spark.createDataFrame(rows, "p string, c string, t string")
    got = [r[0] for r in df.select(concat_description("p", "c", "t")).collect()]
    assert got == ["Camisa Azul M", "Camisa  M", "Camisa  ", None]


def test_product_dimension_cleaning(spark):
    # Made-up SKUs, products and cost texts for the test.
    skus = spark.createDataFrame(
        [(1, 10, None, 1, "M", "12,34"), (2, 10, 5, 9, None, " 12.3400 "), (3, 11, None, None, None, "abc"), (4, 99, None, 1, None, "1")],
        "sku long, produto long, cor long, unidade long, tamanho string, custo string",
    )
    produtos = spark.createDataFrame([(10, "Camisa"), (11, None)], "produto long, descricao_fiscal string")
    cores = spark.createDataFrame([(5, "Azul")], "cor long, descricao_fiscal string")
    unidades = spark.createDataFrame([(1, " un ")], "unidade long, sigla string")
    out = {r["id"]: r for r in dim_product(skus, produtos, cores, unidades, datetime(2026, 1, 1, tzinfo=timezone.utc)).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1]["descricao"], out[1]["unidade"], out[1]["custo"]) == ("Camisa  M", "un", Decimal("0"))
    assert (out[2]["descricao"], out[2]["unidade"], out[2]["custo"]) == ("Camisa Azul", "", Decimal("12.34"))
    assert (out[3]["descricao"], out[3]["custo"]) == ("", Decimal("0"))


def test_plain_decimal_parsing(spark):
    texts = ["12.3400", "12.34", "12,34", "1.234,56", " 12.3400 ", "0", "", "abc", "N/D", "-", "?", None, "-3.5", "123456789"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_plain_decimal("t")).collect()]
    want = [Decimal("12.34"), Decimal("12.34"), None, None, Decimal("12.34"), Decimal(0), None, None, None, None, None, None, Decimal("-3.5"), None]
    assert got == want


def test_dedupe_keeps_smallest_with_nulls_first(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (2, "x"), (2, "x")], "id long, nome string")
    assert sorted(tuple(r) for r in dedupe_keep_first(df, ["id"], ["nome"]).collect()) == [(1, None), (2, "x")]


def test_sum_by_key_measures_and_zero_groups(spark):
    rows = [(1, 7, Decimal(2), Decimal(10)), (1, 7, Decimal(2), Decimal(10)), (2, 3, Decimal(1), Decimal(5)), (2, 3, Decimal(-1), Decimal(-5))]
    df = spark.createDataFrame(rows, "k long, vendedor long, qtd decimal(10,4), preco decimal(10,4)")
    listed = sum_by_key(df, ["k"], ["qtd"]).collect()
    assert [(r["k"], r["vendedor"], r["qtd"], r["preco"]) for r in listed] == [(1, 7, Decimal(4), Decimal(10))]
    every = {r["k"]: r for r in sum_by_key(df, ["k"]).collect()}
    assert (every[1]["vendedor"], every[1]["qtd"], every[1]["preco"]) == (14, Decimal(4), Decimal(20))
    assert 2 in every  # the seller key 6 keeps the group alive when every numeric column is a measure


def test_latest_by_key_versions_and_partitions(spark):
    df = spark.createDataFrame([(1, 5, 0, "a"), (1, 9, 1, "b"), (1, 9, 2, "c"), (1, 7, 3, "d")], "k long, v long, seq long, x string")
    assert latest_by_key(df, ["k"], ["v"], ["seq"]).first()["x"] == "c"
    again = latest_by_key(latest_by_key(df, ["k"], ["v"], ["seq"]), ["k"], ["v"], ["seq"])
    assert [r["x"] for r in again.collect()] == ["c"]
    months = spark.createDataFrame([(1, 202501, 1), (1, 202502, 2)], "k long, mes int, v long")
    assert latest_by_key(months, ["k"], ["v"]).count() == 1
    assert latest_by_key(months, ["k", "mes"], ["v"]).count() == 2


def test_positions_pages_and_chunks(spark):
    # Keys repeat and arrive unsorted over several partitions.
    rows = [(k % 37, f"r{k}") for k in range(1000)]
    df = spark.createDataFrame(rows, "id long, s string").repartition(7)
    pos = with_position(df, ["id", "s"], "p").collect()
    assert sorted(r["p"] for r in pos) == list(range(1, 1001))
    ordered = sorted(pos, key=lambda r: r["p"])
    assert [(r["id"], r["s"]) for r in ordered] == sorted(rows)
    page = page_offset(df, ["id", "s"], 990, 50, "p").collect()
    assert sorted(r["p"] for r in page) == list(range(991, 1001))
    assert page_offset(df, ["id", "s"], 5000, 50, "p").count() == 0
    chunks = chunked(df, ["id"], 64).collect()
    sizes = {}
    for r in chunks:
        sizes.setdefault(r["chunk"], []).append(r["id"])
    assert sum(len(v) for v in sizes.values()) == 1000 and max(len(v) for v in sizes.values()) <= 64
    ks = sorted(sizes)
    assert all(max(sizes[a]) <= min(sizes[b]) for a, b in zip(ks, ks[1:]))


def test_results_do_not_depend_on_partition_count(spark):
    df = spark.createDataFrame([(i % 5, f"n{i % 3}") for i in range(200)], "id long, nome string")
    a = sorted(tuple(r) for r in dedupe_keep_first(df.repartition(1), ["id"], ["nome"]).collect())
    b = sorted(tuple(r) for r in dedupe_keep_first(df.repartition(13), ["id"], ["nome"]).collect())
    assert a == b


def test_fill_nulls_by_type(spark):
    df = spark.createDataFrame([(None, None, float("nan"), None)], "s string, d decimal(10,2), x double, k long")
    row = fill_nulls(df, ["s", "d", "x"]).first()
    assert (row["s"], row["d"], row["x"], row["k"]) == ("", Decimal("0.00"), 0.0, None)
