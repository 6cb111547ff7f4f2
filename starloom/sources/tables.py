"""Reading the operational source tables.

Sources are either Parquet files (one ``<name>.parquet`` per table in a
folder) or a relational database reached over JDBC.  Everything returned is
a lazy DataFrame: column selection and filters written downstream reach the
Parquet scan (``ReadSchema`` / ``PushedFilters``) or the JDBC query.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import concat_description

SOURCE_TABLES = (
    "pedidos",
    "pedido_itens",
    "skus",
    "produtos",
    "cores",
    "unidades",
    "grupos",
    "cliente",
    "fornecedores",
    "funcionarios",
    "usuarios",
    "mensagens",
)


def table_path(source_dir: str, name: str) -> str:
    """The Parquet file of a source table."""
    return os.path.join(source_dir, f"{name}.parquet")


#: Where source tables come from: a folder with ``<name>.parquet`` tables, or the tables by name, such as JDBC reads.
Source = str | Mapping[str, DataFrame]


def read_table(spark: SparkSession, source: Source, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one source table; ``columns`` narrows the scan to those columns."""
    df = spark.read.parquet(table_path(source, name)) if isinstance(source, str) else source[name]
    return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, source_dir: str, name: str, columns: Sequence[str]) -> DataFrame:
    """Chosen columns of a table, every row unchanged (nulls, padding and repeats kept)."""
    return read_table(spark, source_dir, name, columns)


def product_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The multi-table product query as the source returns it, before cleaning.

    SKUs inner-join their product; colour and unit are optional lookups.
    Columns: sku, descricao (product, colour and size joined by spaces),
    unidade (unit abbreviation or null) and custo (cost text as stored).
    The colour and unit tables are fixed-size lookups, so they are broadcast.
    """
    skus = read_table(spark, source_dir, "skus", ["sku", "produto", "cor", "unidade", "tamanho", "custo"])
    produtos = read_table(spark, source_dir, "produtos", ["produto", "descricao_fiscal"])
    cores = read_table(spark, source_dir, "cores", ["cor", "descricao_fiscal"]).withColumnRenamed(
        "descricao_fiscal", "cor_descricao"
    )
    unidades = read_table(spark, source_dir, "unidades", ["unidade", "sigla"])
    joined = (
        skus.join(produtos, "produto", "inner")
        .join(F.broadcast(cores), "cor", "left")
        .join(F.broadcast(unidades), "unidade", "left")
    )
    return joined.select(
        "sku",
        concat_description("descricao_fiscal", "cor_descricao", "tamanho").alias("descricao"),
        F.col("sigla").alias("unidade"),
        "custo",
    )


# --- relational databases over JDBC -------------------------------------------------


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A database table as a DataFrame; selected columns are pushed into the query."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(*columns) if columns else df


def read_jdbc_query(
    spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None, prepare: str | None = None
) -> DataFrame:
    """The result of a query run at the source (joins and windows included).

    ``prepare`` carries a leading part the source needs before the query,
    such as a ``WITH`` clause on databases that cannot nest one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    if prepare:
        reader = reader.option("prepareQuery", prepare)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_jdbc_chunked(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    num_partitions: int,
    fetch_size: int = 50_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in parallel, disjoint key ranges, one per task.

    Spark issues one query per range of ``key``; the first and last ranges are
    open-ended, so rows outside ``[lower, upper]`` are still read exactly once.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for k, value in (properties or {}).items():
        reader = reader.option(k, value)
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str] | None = None):
    """Smallest and largest key of a database table, computed at the source.

    ``key`` is written into the source query as given, quoted if the
    database needs it.
    """
    row = read_jdbc_query(spark, url, f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", properties).first()
    values = {name.lower(): value for name, value in row.asDict().items()}
    return values["lo"], values["hi"]


def register_federated_view(
    spark: SparkSession, view: str, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Make a database table queryable by name next to warehouse tables, without copying it."""
    return register_source_view(spark, view, "jdbc", {"url": url, "dbtable": table, **(properties or {})})


def register_source_view(spark: SparkSession, view: str, source_format: str, options: dict[str, str]) -> DataFrame:
    """Make a table of any source that Spark can read queryable by name, where it is.

    Queries against the view read the source at execution time, in parallel
    where the source allows it; filters and column lists are pushed to it.
    """
    rendered = ", ".join(f"`{k}` '{v}'" for k, v in options.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} USING {source_format} OPTIONS ({rendered})")
    return spark.table(view)
