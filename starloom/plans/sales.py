"""The sales fact: order lines with their keys, shared discount and net value.

Plan shape (one lazy plan, nothing collected):

* orders are filtered to the year on the scan (pushed range filter);
* lines join the orders that are left on ``pedido``, and only then SKUs on
  ``sku`` (broadcast when small, else sort-merge with skew splitting of hot
  SKUs), so lines of other years are never shuffled by SKU;
* the order total is a window over ``pedido``, which reuses the first join's
  shuffle if SKUs are broadcast: an order has few lines;
* the discount is shared exactly: a double-precision rounding where it is
  provably right, exact scaled integers near half cents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom.functions.dates import day_key, in_year, truncate_seconds
from starloom.functions.numbers import checked_decimal, checked_unsigned
from starloom.operators.allocate import allocate_pro_rata, with_group_total
from starloom.sources.tables import Source, read_table

LINE_COLUMNS = ["pedido", "item", "sku", "qtd", "preco"]
ORDER_COLUMNS = ["pedido", "cliente", "vendedor", "data_venda", "desconto"]
SKU_COLUMNS = ["sku", "grupo"]

FACT_COLUMNS = [
    "id_venda",
    "numero_item",
    "fk_id_cliente",
    "fk_id_vendedor",
    "fk_id_produto",
    "fk_id_produto_grupo",
    "fk_tempo_id",
    "quantidade_vendida",
    "valor_unitario",
    "valor_desconto",
    "valor_liquido",
    "data_venda",
]
FACT_MEASURES = ["quantidade_vendida", "valor_desconto", "valor_liquido"]
# Allocated-line columns that become fact columns, in fact order.
FACT_SOURCE_COLUMNS = [
    "pedido", "item", "cliente", "vendedor", "sku", "grupo", "data_venda", "qtd", "preco", "valor_desconto", "valor_liquido",
]
NULL_FLAGS = "_nulls"
FACT_SORT_KEY = ["fk_tempo_id", "fk_id_cliente", "fk_id_produto", "id_venda", "numero_item"]


def order_lines_joined(lines: DataFrame, orders: DataFrame, skus: DataFrame) -> DataFrame:
    """Lines that match an order on ``pedido`` and an SKU on ``sku`` (null keys never match).

    Repeated line rows stay repeated.  Columns: pedido, item, sku, qtd, preco,
    cliente, vendedor, data_venda, desconto, grupo.
    """
    joined = lines.join(orders, "pedido", "inner").join(skus, "sku", "inner")
    return joined.select(
        "pedido", "item", "sku", "qtd", "preco", "cliente", "vendedor", "data_venda", "desconto", "grupo"
    )


def join_inner(spark: SparkSession, source_dir: Source, year: int | None = None, which: Column | None = None) -> DataFrame:
    """Order lines joined to orders and SKUs, optionally for one sale year or for the orders that meet ``which``."""
    orders = read_table(spark, source_dir, "pedidos", ORDER_COLUMNS)
    if year is not None:
        orders = orders.where(in_year("data_venda", year))
    if which is not None:
        orders = orders.where(which)
    return order_lines_joined(
        read_table(spark, source_dir, "pedido_itens", LINE_COLUMNS),
        orders,
        read_table(spark, source_dir, "skus", SKU_COLUMNS),
    )


def unmatched_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the inner joins drop, with the reason: 'pedido' (no such order) else 'sku'.

    One pass over the lines: order numbers and SKU ids are unique in their
    tables, so left joins to their key columns flag each line without
    duplicating it, and only unmatched lines are kept.
    """
    lines = read_table(spark, source_dir, "pedido_itens", ["pedido", "item", "sku"])
    orders = read_table(spark, source_dir, "pedidos", ["pedido"]).withColumn("_order", F.lit(True))
    skus = read_table(spark, source_dir, "skus", ["sku"]).withColumn("_sku", F.lit(True))
    flagged = lines.join(orders, "pedido", "left").join(skus, "sku", "left")
    missing = flagged.where(F.col("_order").isNull() | F.col("_sku").isNull())
    return missing.select(
        "pedido", "item", "sku", F.when(F.col("_order").isNull(), "pedido").otherwise("sku").alias("motivo")
    )


def with_gross_and_total(joined: DataFrame) -> DataFrame:
    """Add ``gross`` = qtd * preco (exact) and ``order_total`` = sum of the order's non-null gross."""
    return with_group_total(joined.withColumn("gross", F.col("qtd") * F.col("preco")), "pedido", "gross", "order_total")


def allocated_lines(joined: DataFrame) -> DataFrame:
    """Joined lines with gross, order total and the discount shared to cents."""
    return allocate_pro_rata(
        with_gross_and_total(joined),
        gross="gross",
        total="order_total",
        amount="desconto",
        share_out="valor_desconto",
        net_out="valor_liquido",
    )


def _fill_zero(c: str, dtype: str | DataType) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(dtype))


def fact_rows(allocated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Shape allocated lines into fact rows, with range checks that fail the job.

    Keys must be neither null nor negative, and amounts must fit
    ``decimal(10,4)``; null measures become 0.  Keys are checked in a
    filter, so that the check holds for callers that select other columns too.
    ``keep`` names columns of ``allocated`` to carry along.
    """
    fact = allocated.select(
        checked_unsigned("pedido", 64, "id_venda").alias("id_venda"),
        checked_unsigned("item", 64, "numero_item").alias("numero_item"),
        checked_unsigned("cliente", 64, "fk_id_cliente").alias("fk_id_cliente"),
        checked_unsigned("vendedor", 64, "fk_id_vendedor").alias("fk_id_vendedor"),
        checked_unsigned("sku", 64, "fk_id_produto").alias("fk_id_produto"),
        checked_unsigned("grupo", 64, "fk_id_produto_grupo").alias("fk_id_produto_grupo"),
        checked_unsigned(day_key("data_venda"), 64, "fk_tempo_id").alias("fk_tempo_id"),
        checked_decimal(_fill_zero("qtd", "decimal(10,4)"), 10, 4, "quantidade_vendida").alias("quantidade_vendida"),
        checked_decimal(_fill_zero("preco", "decimal(10,4)"), 10, 4, "valor_unitario").alias("valor_unitario"),
        checked_decimal(_fill_zero("valor_desconto", "decimal(18,2)"), 10, 4, "valor_desconto").alias("valor_desconto"),
        checked_decimal(_fill_zero("valor_liquido", "decimal(18,2)"), 10, 4, "valor_liquido").alias("valor_liquido"),
        truncate_seconds("data_venda").alias("data_venda"),
        *keep,
    )
    keys = FACT_COLUMNS[: FACT_COLUMNS.index("quantidade_vendida")]
    return fact.where(reduce(and_, (F.col(key).isNotNull() for key in keys)))


def null_flags(columns: Sequence[str] = FACT_SOURCE_COLUMNS) -> Column:
    """One bit per column, set where it is null; what is left of a row's nulls once they are filled."""
    return reduce(Column.bitwiseOR, (F.shiftleft(F.col(c).isNull().cast("int"), i) for i, c in enumerate(columns))).alias(NULL_FLAGS)


def null_counts(flags: Column | None = None, columns: Sequence[str] = FACT_SOURCE_COLUMNS) -> dict[str, Column]:
    """Null counts per column as aggregates over ``null_flags``."""
    flags = F.col(NULL_FLAGS) if flags is None else flags
    return {c: F.count_if(F.getbit(flags, F.lit(i)) == 1) for i, c in enumerate(columns)}


def fact_lines(
    spark: SparkSession,
    source_dir: Source,
    year: int | None = 2025,
    null_discount_as_zero: bool = False,
    which: Column | None = None,
) -> DataFrame:
    """Lines that enter the fact, with their shared discount and net; see ``fact_sales``."""
    joined = join_inner(spark, source_dir, year, which)
    if year is None:
        joined = joined.where(F.col("data_venda").isNotNull())
    if null_discount_as_zero:
        joined = joined.withColumn("desconto", _fill_zero("desconto", joined.schema["desconto"].dataType))
    return allocated_lines(joined)


def fact_sales(
    spark: SparkSession,
    source_dir: Source,
    year: int | None = 2025,
    null_discount_as_zero: bool = False,
    nulls: Observation | None = None,
) -> DataFrame:
    """Fact rows for one sale year (``year=None``: every year with a sale date).

    Lines whose order has a null sale date never enter the fact.  A missing
    order discount leaves the net value of its lines 0, unless
    ``null_discount_as_zero``: then the net value is the gross.

    ``nulls`` receives the null report: how many nulls each source column held
    before they were filled, once the rows have been produced.  It takes no
    pass of its own.
    """
    lines = fact_lines(spark, source_dir, year, null_discount_as_zero)
    if nulls is not None:
        lines = lines.observe(nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_SOURCE_COLUMNS])
    return fact_rows(lines)


def window_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each joined line's exact gross and its order's gross total (all years)."""
    rows = with_gross_and_total(join_inner(spark, source_dir))
    return rows.select("pedido", "item", "sku", "gross", "order_total")


def allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each joined line's shared discount and net to cents (all years), nulls kept."""
    rows = allocated_lines(join_inner(spark, source_dir))
    return rows.select("pedido", "item", "sku", "valor_desconto", "valor_liquido")


def discount_reconciliation(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Orders of a year whose rounded line discounts do not add back to the order discount.

    Orders whose lines received no share (zero gross total) are listed too
    when their discount is not zero.
    """
    fact = fact_sales(spark, source_dir, year)
    sums = fact.groupBy(F.col("id_venda")).agg(F.sum("valor_desconto").cast("decimal(20,4)").alias("soma"))
    orders = read_table(spark, source_dir, "pedidos", ["pedido", "desconto", "data_venda"]).where(
        in_year("data_venda", year)
    )
    out = sums.join(orders.withColumnRenamed("pedido", "id_venda"), "id_venda", "inner").select(
        "id_venda",
        F.coalesce("desconto", F.lit(0).cast("decimal(10,2)")).alias("desconto"),
        "soma",
    )
    out = out.withColumn("diferenca", (F.col("desconto") - F.col("soma")).cast("decimal(21,4)"))
    return out.where(F.col("diferenca") != 0)
