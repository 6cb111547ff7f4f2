"""Pseudonym methods and label suffixing on small hand-written names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.functions import pseudonyms as N
from starloom.operators.labels import collision_count, pseudonymize_column

# Made-up names for the test.
CASES = [
    ("X", "4b68ab3847feda7d", "X*", "X.", "Vendedor_6899", "VENDEDOR_6899"),
    ("Jo", "78ae3ce3f04fbd00", "J*", "J.", "Vendedor_3319", "VENDEDOR_3319"),
    ("João", "9c48393460d7a004", "J**o", "J.", "Vendedor_6708", "VENDEDOR_6708"),
    ("Ana Souza", "434ae6a3314b80af", "A*** S***", "A. S.", "Vendedor_9133", "VENDEDOR Souza"),
    ("Maria Sá", "5ee5e86bd421aa7e", "M*** S***", "M. S.", "Vendedor_8691", "VENDEDOR_8691"),
    ("José da Luz", "2aebc178c4668e16", "J*** d*** L***", "J. d. L.", "Vendedor_3399", "VENDEDOR_3399"),
    ("Rui Luz Melo", "3cbbe643b18ecaac", "R*** L*** M***", "R. L. M.", "Vendedor_7563", "VENDEDOR Luz"),
    ("Carlos Eduardo da Silva", "413496859212af18", "C*** Eduardo d*** S***", "C. E. d. S.", "Vendedor_6809", "VENDEDOR Eduardo"),
]
METHODS = [N.name_hash, N.name_mask, N.name_initials, N.name_generic, N.name_role_alias]


@pytest.fixture(scope="module")
def labelled(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "nome string")
    cols = [m("nome").alias(m.__name__) for m in METHODS]
    return {r["nome"]: tuple(r[m.__name__] for m in METHODS) for r in df.select("nome", *cols).collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_methods(labelled, case):
    assert labelled[case[0]] == case[1:]


def test_white_space_and_nulls(spark):
    # Padded with NBSP, U+2003 and U+001C; inner white space is a run of tab and U+3000.
    rows = [("  Ana\t　Souza \x1c",), ("  ",), ("",), (None,)]
    df = spark.createDataFrame(rows, "nome string")
    out = df.select(N.name_role_alias("nome").alias("a"), N.name_initials("nome").alias("i")).collect()
    assert [tuple(r) for r in out] == [("VENDEDOR Souza", "A. S."), ("  ", "  "), ("", ""), (None, None)]


def test_generic_bucket_covers_the_full_digest(spark):
    import hashlib

    names = ["Zélu Ritá da Mobe", "LOJA VIRTUAL", "a" * 500, "名前"]  # made up for the test
    df = spark.createDataFrame([(n,) for n in names], "nome string")
    got = [r[0] for r in df.select(N.name_generic("nome")).collect()]
    want = [f"Vendedor_{int(hashlib.md5(n.encode()).hexdigest(), 16) % 10000:04d}" for n in names]
    assert got == want


def test_suffixes_and_collisions(spark):
    people = spark.createDataFrame([(1, "Ana Souza"), (2, "Bia Souza"), (3, ""), (4, "")], "id long, nome string")
    out = pseudonymize_column(people, "nome", "id", "vendedor", out="rotulo")
    assert {r["id"]: r["rotulo"] for r in out.collect()} == {1: "VENDEDOR Souza", 2: "VENDEDOR Souza #2", 3: "", 4: " #2"}
    labels = people.withColumn("rotulo", N.name_role_alias("nome"))
    assert collision_count(labels, "rotulo").first()["colisoes"] == 2


def test_unknown_method_falls_back_to_hash(spark):
    people = spark.createDataFrame([(1, "X")], "id long, nome string")
    out = pseudonymize_column(people, "nome", "id", "nope", out="rotulo").first()["rotulo"]
    assert out == "4b68ab3847feda7d"


def test_disabled_passes_names_through(spark):
    people = spark.createDataFrame([(1, "Ana"), (2, "Ana")], "id long, nome string")
    out = pseudonymize_column(people, "nome", "id", enabled=False, out="rotulo").orderBy("id")
    assert [r["rotulo"] for r in out.collect()] == ["Ana", "Ana #2"]
    assert [c for c in out.columns] == ["id", "nome", "rotulo"]
    assert out.where(F.col("rotulo").isNull()).count() == 0
