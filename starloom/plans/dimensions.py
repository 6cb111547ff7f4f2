"""Dimension transforms: customer, supplier, product, product group, salesperson, user.

Each transform is a pure ``DataFrame -> DataFrame`` plan over source rows;
loading into tables and auditing counts live in ``starloom.plans.loads``.
Deduplication is global with an explicit tie-break (source order is not
meaningful in a distributed read), and text is cleaned after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import parse_plain_decimal
from starloom.functions.pseudonyms import METHODS
from starloom.functions.text import clean_text, concat_description
from starloom.operators.clean import dedupe_keep_first, fill_nulls, keep_latest, project_rename, trim_strings
from starloom.operators.labels import collision_count, pseudonymize_column

SUPPLIER_RENAMES = {
    "fornecedor": "id_fornecedor",
    "cpfcnpj": "cpf_cnpj",
    "razaosocial": "razao_social",
    "nomefantasia": "nome_fantasia",
    "fone1": "fone1",
}


def load_time_literal(load_time: datetime) -> Column:
    """A load time as a ``timestamp`` literal (an instant)."""
    return F.lit(load_time).cast("timestamp")


def _clean(df: DataFrame) -> DataFrame:
    return trim_strings(fill_nulls(df))


def dim_customer(cliente: DataFrame, load_time: datetime) -> DataFrame:
    """One cleaned row per ``id_cliente``, first by (cpf_cnpj, nome_fantasia, razao_social)."""
    rows = cliente.select("id_cliente", "cpf_cnpj", "nome_fantasia", "razao_social")
    first = dedupe_keep_first(rows, ["id_cliente"], ["cpf_cnpj", "nome_fantasia", "razao_social"])
    return _clean(first).withColumn("data_carga", load_time_literal(load_time))


def dim_supplier(fornecedores: DataFrame, load_time: datetime) -> DataFrame:
    """One cleaned, renamed row per supplier, first by (cpf_cnpj, razao_social, nome_fantasia, fone1)."""
    rows = project_rename(fornecedores, SUPPLIER_RENAMES)
    first = dedupe_keep_first(rows, ["id_fornecedor"], ["cpf_cnpj", "razao_social", "nome_fantasia", "fone1"])
    return _clean(first).withColumn("data_carga", load_time_literal(load_time))


def dim_product(skus: DataFrame, produtos: DataFrame, cores: DataFrame, unidades: DataFrame, load_time: datetime) -> DataFrame:
    """One row per SKU that has a product: description, unit abbreviation and numeric cost.

    The description is built before cleaning, so a missing colour leaves an
    inner double space; an unparseable or missing cost becomes 0.
    The colour and unit lookups have a fixed size and are broadcast.
    """
    cor = cores.select("cor", F.col("descricao_fiscal").alias("cor_descricao"))
    joined = (
        skus.select("sku", "produto", "cor", "unidade", "tamanho", "custo")
        .join(produtos.select("produto", "descricao_fiscal"), "produto", "inner")
        .join(F.broadcast(cor), "cor", "left")
        .join(F.broadcast(unidades.select("unidade", "sigla")), "unidade", "left")
    )
    return joined.select(
        F.col("sku").alias("id"),
        clean_text(concat_description("descricao_fiscal", "cor_descricao", "tamanho")).alias("descricao"),
        clean_text("sigla").alias("unidade"),
        F.coalesce(parse_plain_decimal("custo"), F.lit(0).cast("decimal(10,4)")).alias("custo"),
        load_time_literal(load_time).alias("data_carga"),
    )


def dim_product_group(grupos: DataFrame, load_time: datetime) -> DataFrame:
    """Id and cleaned name per group (a null name becomes '')."""
    return grupos.select(
        F.col("grupo").alias("id"),
        clean_text("nome").alias("descricao"),
        load_time_literal(load_time).alias("data_carga"),
    )


def cleaned_employees(funcionarios: DataFrame) -> DataFrame:
    """One row per employee id, smallest raw name first (nulls first), then null as '' and stripped."""
    first = dedupe_keep_first(funcionarios.select("id_funcionario", "nome"), ["id_funcionario"], ["nome"])
    return first.select("id_funcionario", clean_text("nome").alias("nome"))


def dim_salesperson(
    funcionarios: DataFrame, load_time: datetime, method: str = "vendedor", enabled: bool = True, number: str | None = None
) -> DataFrame:
    """Every employee with a pseudonym made unique by ``' #n'`` suffixes in id order; ``number`` names a column for n."""
    people = cleaned_employees(funcionarios)
    labelled = pseudonymize_column(people, "nome", "id_funcionario", method, enabled, out="rotulo", number=number)
    return labelled.select(
        F.col("id_funcionario").alias("id_vendedor"),
        F.col("rotulo").alias("nome"),
        load_time_literal(load_time).alias("data_carga"),
        *([number] if number else []),
    )


def label_collisions(funcionarios: DataFrame, method: str = "vendedor", enabled: bool = True) -> DataFrame:
    """One row: how many distinct labels the cleaned employees share before suffixing."""
    people = cleaned_employees(funcionarios)
    fn = METHODS.get(method, METHODS["hash"])
    labels = people.withColumn("rotulo", fn("nome") if enabled else F.col("nome"))
    return collision_count(labels, "rotulo")


def dim_user(usuarios: DataFrame) -> DataFrame:
    """Latest row per username: greatest load time, ties to the greatest (password, email)."""
    rows = usuarios.select("username", "password", "email", "data_carga")
    return keep_latest(rows, ["username"], ["data_carga", "password", "email"])
