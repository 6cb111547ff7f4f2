"""Star-schema reports: fact rows resolved against dimensions and totalled.

Every report aggregates the fact first (partial aggregation before the
shuffle, so hot customers or salespeople are pre-reduced) and joins the
dimension to the aggregated rows, which are far fewer than fact rows.
Fixed-size dimensions (groups, calendar days) are broadcast.

Each report takes an optional ``fact`` DataFrame, such as the loaded fact
table read with a filter on its ``ano``/``mes`` partitions; without it the
fact of every year is built from the source tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.clean import keep_latest
from starloom.operators.merge import sum_by_key
from starloom.plans.dimensions import dim_customer, dim_product, dim_product_group, dim_salesperson
from starloom.plans.sales import FACT_COLUMNS, FACT_MEASURES, FACT_SORT_KEY, fact_lines, fact_rows, fact_sales
from starloom.functions.dates import month_key, month_name, quarter, semester, weekday_name, weekday_number
from starloom.session import shared_dir
from starloom.sources.tables import read_table

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _sum20(c: str):
    return F.sum(c).cast("decimal(20,4)")


def all_years_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of every year that has sales (lines of undated orders drop)."""
    return fact_sales(spark, source_dir, year=None)


def star_summary(spark: SparkSession, source_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Totals by sale year, month and product group, with the group's cleaned name."""
    fact = all_years_fact(spark, source_dir) if fact is None else fact
    totals = fact.groupBy(
        F.year("data_venda").cast("int").alias("ano"),
        F.month("data_venda").cast("int").alias("mes"),
        "fk_id_produto_grupo",
    ).agg(
        F.count(F.lit(1)).alias("linhas"),
        _sum20("quantidade_vendida").alias("quantidade"),
        _sum20("valor_desconto").alias("valor_desconto"),
        _sum20("valor_liquido").alias("valor_liquido"),
    )
    groups = dim_product_group(read_table(spark, source_dir, "grupos"), _EPOCH).select(
        F.col("id").alias("fk_id_produto_grupo"), F.col("descricao").alias("grupo")
    )
    return totals.join(F.broadcast(groups), "fk_id_produto_grupo", "left").select(
        "ano", "mes", "fk_id_produto_grupo", "grupo", "linhas", "quantidade", "valor_desconto", "valor_liquido"
    )


def sales_by_salesperson(spark: SparkSession, source_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Yearly orders, lines and net per salesperson, labelled with the salesperson's pseudonym."""
    fact = all_years_fact(spark, source_dir) if fact is None else fact
    totals = fact.groupBy(F.year("data_venda").cast("int").alias("ano"), "fk_id_vendedor").agg(
        F.count_distinct("id_venda").alias("pedidos"),
        F.count(F.lit(1)).alias("linhas"),
        _sum20("valor_liquido").alias("valor_liquido"),
    )
    people = dim_salesperson(read_table(spark, source_dir, "funcionarios"), _EPOCH).select(
        F.col("id_vendedor").alias("fk_id_vendedor"), F.col("nome").alias("vendedor")
    )
    return totals.join(people, "fk_id_vendedor", "left").select(
        "ano", "fk_id_vendedor", "vendedor", "pedidos", "linhas", "valor_liquido"
    )


def customer_sales_year(spark: SparkSession, source_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Yearly orders, discount and net per customer, with the cleaned legal name."""
    fact = all_years_fact(spark, source_dir) if fact is None else fact
    totals = fact.groupBy(F.year("data_venda").cast("int").alias("ano"), "fk_id_cliente").agg(
        F.count_distinct("id_venda").alias("pedidos"),
        _sum20("valor_desconto").alias("valor_desconto"),
        _sum20("valor_liquido").alias("valor_liquido"),
    )
    customers = dim_customer(read_table(spark, source_dir, "cliente"), _EPOCH).select(
        F.col("id_cliente").alias("fk_id_cliente"), "razao_social"
    )
    return totals.join(customers, "fk_id_cliente", "left").select(
        "ano", "fk_id_cliente", "razao_social", "pedidos", "valor_desconto", "valor_liquido"
    )


def sales_by_weekday(spark: SparkSession, source_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Yearly lines and net by weekday (Sunday = 1) of each sale's calendar day, whatever years there are."""
    fact = all_years_fact(spark, source_dir) if fact is None else fact
    by_day = fact.groupBy("fk_tempo_id").agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("valor_liquido").alias("valor_liquido")
    )
    day = F.to_date(F.col("fk_tempo_id").cast("string"), "yyyyMMdd")
    days = by_day.withColumns(
        {"ano": F.year(day).cast("int"), "dia_semana": weekday_number(day, False), "dia_semana_nome": weekday_name(day, False)}
    )
    return days.groupBy("ano", "dia_semana", "dia_semana_nome").agg(
        F.sum("linhas").cast("long").alias("linhas"), _sum20("valor_liquido").alias("valor_liquido")
    )


def sales_by_group_month_calendar(spark: SparkSession, source_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Totals by calendar month and product group, with semester, quarter, month name and group name.

    Months come from the fact's day key, whatever years there are.
    """
    totals = star_summary(spark, source_dir, _dated_by_key(all_years_fact(spark, source_dir) if fact is None else fact))
    first = F.make_date("ano", "mes", F.lit(1))
    return totals.select(
        "ano",
        "mes",
        "fk_id_produto_grupo",
        semester(first).cast("int").alias("semestre"),
        quarter(first).cast("int").alias("trimestre"),
        month_name(first).alias("mes_nome"),
        "grupo",
        "linhas",
        "quantidade",
        "valor_desconto",
        "valor_liquido",
    )


def _dated_by_key(fact: DataFrame) -> DataFrame:
    """Fact rows whose sale date is the day that ``fk_tempo_id`` names."""
    return fact.withColumn("data_venda", F.to_date(F.col("fk_tempo_id").cast("string"), "yyyyMMdd"))


def product_margin(spark: SparkSession, source_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Yearly gross margin per product: net sales less the product dimension's unit cost for the quantity sold.

    Cost and margin are exact, and null for products that the dimension lacks.
    """
    fact = all_years_fact(spark, source_dir) if fact is None else fact
    totals = fact.groupBy(F.year("data_venda").cast("int").alias("ano"), "fk_id_produto").agg(
        _sum20("quantidade_vendida").alias("quantidade"), _sum20("valor_liquido").alias("valor_liquido")
    )
    sources = (read_table(spark, source_dir, name) for name in ("skus", "produtos", "cores", "unidades"))
    products = keep_latest(dim_product(*sources, _EPOCH), ["id"], ["descricao", "unidade", "custo"])
    costs = products.select(F.col("id").alias("fk_id_produto"), "descricao", "custo")
    cost = (F.col("quantidade") * F.col("custo")).cast("decimal(30,8)")
    return totals.join(costs, "fk_id_produto", "left").select(
        "ano",
        "fk_id_produto",
        "descricao",
        "quantidade",
        "valor_liquido",
        cost.alias("custo_total"),
        (F.col("valor_liquido") - cost).cast("decimal(30,8)").alias("margem"),
    )


def net_sales_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net sales as the fact has them, and as they are when a missing order discount counts as 0.

    One pass: only lines of orders without a discount differ, and their
    restated net value is their gross.
    """
    fact = fact_rows(fact_lines(spark, source_dir, year=None), keep=["desconto", "gross"])
    missing = F.col("desconto").isNull()
    restated = F.when(missing, F.coalesce(F.round("gross", 2), F.lit(0))).otherwise(F.col("valor_liquido"))
    return fact.groupBy(F.year("data_venda").cast("int").alias("ano"), F.month("data_venda").cast("int").alias("mes")).agg(
        F.count_distinct(F.when(missing, F.col("id_venda"))).alias("pedidos_sem_desconto"),
        _sum20("valor_liquido").alias("valor_liquido"),
        F.sum(restated).cast("decimal(20,4)").alias("valor_liquido_corrigido"),
    )


def products_bought_together(spark: SparkSession, source_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (``lift``).

    Orders hold a product once, whatever its number of lines.  Returns do not count.
    """
    fact = all_years_fact(spark, source_dir) if fact is None else fact
    held = fact.where(F.col("quantidade_vendida") > 0).select("id_venda", F.col("fk_id_produto").alias("produto")).distinct()
    # Written once: pairs, orders per product and the number of orders all start from it.
    shared_dir(spark)
    held = held.checkpoint(eager=True)
    other = held.select("id_venda", F.col("produto").alias("produto_b"))
    together = held.withColumnRenamed("produto", "produto_a").join(other, "id_venda").where("produto_a < produto_b")
    pairs = together.groupBy("produto_a", "produto_b").agg(F.count(F.lit(1)).alias("pedidos_juntos"))
    orders = held.groupBy("produto").agg(F.count(F.lit(1)).alias("pedidos"))
    n = held.agg(F.count_distinct("id_venda")).first()[0]
    for side in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("produto").alias(f"produto_{side}"), F.col("pedidos").alias(f"pedidos_{side}")), f"produto_{side}")
    by_chance = F.col("pedidos_a").cast("double") * F.col("pedidos_b")
    return pairs.select("produto_a", "produto_b", "pedidos_juntos", "pedidos_a", "pedidos_b", (F.col("pedidos_juntos") * float(n) / by_chance).alias("lift"))


def period_count(spark: SparkSession, source_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows per sale year present."""
    fact = all_years_fact(spark, source_dir) if fact is None else fact
    return fact.groupBy(F.year("data_venda").cast("int").alias("ano")).agg(F.count(F.lit(1)).alias("linhas"))


def fact_sum_by_key(
    spark: SparkSession, source_dir: str, measures: list[str] | None = None, fact: DataFrame | None = None
) -> DataFrame:
    """Fact rows collapsed per sale month and fact sort key, summing the measures."""
    measures = list(measures or FACT_MEASURES)
    fact = all_years_fact(spark, source_dir) if fact is None else fact
    fact = fact.withColumn("_mes", month_key("data_venda"))
    merged = sum_by_key(fact, ["_mes", *FACT_SORT_KEY], measures)
    return merged.select(*FACT_COLUMNS)


def orders_by_year(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders per sale year with their line counts (undated orders under a null year).

    Lines are counted per order first (combined map-side), so the join
    carries one row per order rather than every line.
    """
    per_order = lines.groupBy("pedido").agg(F.count(F.lit(1)).alias("linhas"))
    joined = orders.select("pedido", "data_venda").join(per_order, "pedido", "left")
    return joined.groupBy(F.year("data_venda").cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("pedidos"), F.coalesce(F.sum("linhas"), F.lit(0)).cast("long").alias("linhas")
    )
