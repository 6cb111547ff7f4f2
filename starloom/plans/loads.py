"""Loading the warehouse: the fact year load and audited dimension loads.

Counts for the audit come from metrics gathered while the load writes, so
auditing adds no extra pass over the source.  Sources are a folder of tables or
DataFrames by table name, so that loads can read a database over JDBC.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starloom.functions.dates import month_key
from starloom.plans import dimensions
from starloom.plans.calendar import calendar_for_dates
from starloom.plans.sales import (
    FACT_COLUMNS,
    FACT_MEASURES,
    FACT_SORT_KEY,
    FACT_SOURCE_COLUMNS,
    NULL_FLAGS,
    fact_lines,
    fact_rows,
    null_counts,
    null_flags,
)
from starloom.sources.tables import Source, read_table
from starloom.sources.warehouse import GroupTable, ReplacingTable, SummingTable, WarehouseTable

log = logging.getLogger(__name__)

LOAD_ZONE = "America/Sao_Paulo"

FACT_SCHEMA = StructType(
    [
        StructField("id_venda", LongType()),
        StructField("numero_item", IntegerType()),
        StructField("fk_id_cliente", LongType()),
        StructField("fk_id_vendedor", LongType()),
        StructField("fk_id_produto", LongType()),
        StructField("fk_id_produto_grupo", LongType()),
        StructField("fk_tempo_id", LongType()),
        StructField("quantidade_vendida", DecimalType(10, 4)),
        StructField("valor_unitario", DecimalType(10, 4)),
        StructField("valor_desconto", DecimalType(10, 4)),
        StructField("valor_liquido", DecimalType(10, 4)),
        StructField("data_venda", TimestampNTZType()),
        StructField("data_carga", TimestampType()),
        StructField("ano", IntegerType()),
        StructField("mes", IntegerType()),
    ]
)

CUSTOMER_SCHEMA = StructType(
    [
        StructField("id_cliente", LongType()),
        StructField("cpf_cnpj", StringType()),
        StructField("nome_fantasia", StringType()),
        StructField("razao_social", StringType()),
        StructField("data_carga", TimestampType()),
        StructField("mes", IntegerType()),
    ]
)

SUPPLIER_SCHEMA = StructType(
    [
        StructField("id_fornecedor", LongType()),
        StructField("cpf_cnpj", StringType()),
        StructField("razao_social", StringType()),
        StructField("nome_fantasia", StringType()),
        StructField("fone1", StringType()),
        StructField("data_carga", TimestampType()),
        StructField("mes", IntegerType()),
    ]
)

SALESPERSON_SCHEMA = StructType(
    [
        StructField("id_vendedor", LongType()),
        StructField("nome", StringType()),
        StructField("data_carga", TimestampType()),
        StructField("mes", IntegerType()),
    ]
)

PRODUCT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("descricao", StringType()),
        StructField("unidade", StringType()),
        StructField("custo", DecimalType(10, 4)),
        StructField("data_carga", TimestampType()),
    ]
)

PRODUCT_GROUP_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("descricao", StringType()),
        StructField("data_carga", TimestampType()),
    ]
)

USER_SCHEMA = StructType(
    [
        StructField("username", StringType()),
        StructField("password", StringType()),
        StructField("email", StringType()),
        StructField("data_carga", TimestampType()),
    ]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("tabela", StringType()),
        StructField("source_rows", LongType()),
        StructField("processed_rows", LongType()),
        StructField("target_rows", LongType()),
        StructField("counts_agree", BooleanType()),
    ]
)

YEAR_AUDIT_SCHEMA = StructType(
    [
        StructField("ano", IntegerType()),
        StructField("source_rows", LongType()),
        StructField("written_rows", LongType()),
        StructField("target_rows", LongType()),
        StructField("status", StringType()),
    ]
)


def load_month(ts_col: str = "data_carga", zone: str = LOAD_ZONE):
    """``yyyyMM`` of an instant as seen on the wall clock of ``zone``."""
    wall = F.convert_timezone(F.current_timezone(), F.lit(zone), F.col(ts_col).cast("timestamp_ntz"))
    return month_key(wall)


# --- tables ---------------------------------------------------------------------------


def fact_table(path: str) -> WarehouseTable:
    """The sales fact: ``ano=YYYY/mes=YYYYMM`` folders, rows sorted by the fact key."""
    return WarehouseTable(path, FACT_SCHEMA, partition_by=("ano", "mes"), sort_by=tuple(FACT_SORT_KEY))


def customer_table(path: str) -> WarehouseTable:
    """Customer dimension: append table in load-month folders, sorted by id."""
    return WarehouseTable(path, CUSTOMER_SCHEMA, partition_by=("mes",), sort_by=("id_cliente",), key=("id_cliente",))


def supplier_table(path: str) -> WarehouseTable:
    """Supplier dimension: append table in load-month folders, sorted by id."""
    return WarehouseTable(path, SUPPLIER_SCHEMA, partition_by=("mes",), sort_by=("id_fornecedor",), key=("id_fornecedor",))


def salesperson_table(path: str) -> WarehouseTable:
    """Salesperson dimension: append table in load-month folders, sorted by id."""
    return WarehouseTable(path, SALESPERSON_SCHEMA, partition_by=("mes",), sort_by=("id_vendedor",), key=("id_vendedor",))


def summing_fact_table(path: str) -> SummingTable:
    """The sales fact as a summing table in sale-month folders, without load times."""
    sums = {name: DecimalType(20, 4) for name in FACT_MEASURES}
    fields = [StructField(f.name, sums.get(f.name, f.dataType)) for f in FACT_SCHEMA.fields if f.name in FACT_COLUMNS or f.name == "mes"]
    key = tuple(FACT_SORT_KEY)
    return SummingTable(path, StructType(fields), partition_by=("mes",), sort_by=key, key=key, measures=tuple(FACT_MEASURES))


def order_fact_table(path: str) -> GroupTable:
    """The sales fact in sale-month folders, where a load replaces the orders that it holds."""
    fields = [f for f in FACT_SCHEMA.fields if f.name in FACT_COLUMNS or f.name == "mes"]
    return GroupTable(path, StructType(fields), partition_by=("mes",), sort_by=tuple(FACT_SORT_KEY), key=("id_venda",), filled="numero_item")


def product_table(path: str) -> ReplacingTable:
    """Product dimension: replacing table, the latest load per id wins."""
    return ReplacingTable(
        path, PRODUCT_SCHEMA, sort_by=("id",), key=("id",), version=("data_carga",),
        sequence=("descricao", "unidade", "custo"),
    )


def product_group_table(path: str) -> ReplacingTable:
    """Product-group dimension: replacing table, the latest load per id wins."""
    return ReplacingTable(
        path, PRODUCT_GROUP_SCHEMA, sort_by=("id",), key=("id",), version=("data_carga",), sequence=("descricao",)
    )


def user_table(path: str) -> ReplacingTable:
    """User dimension: replacing table, the latest change per username wins."""
    return ReplacingTable(
        path, USER_SCHEMA, sort_by=("username",), key=("username",), version=("data_carga",),
        sequence=("password", "email"),
    )


# --- audited dimension loads -----------------------------------------------------------


@dataclass
class LoadResult:
    """Row counts of one dimension load."""
    table: str
    source_rows: int
    processed_rows: int
    target_rows: int
    metrics: dict[str, int] = field(default_factory=dict)

    @property
    def counts_agree(self) -> bool:
        """Whether the table holds exactly the processed rows."""
        return self.target_rows == self.processed_rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The counts as a one-row audit DataFrame."""
        row = (self.table, self.source_rows, self.processed_rows, self.target_rows, self.counts_agree)
        return spark.createDataFrame([row], AUDIT_SCHEMA)


def audited_load(
    spark: SparkSession,
    name: str,
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: WarehouseTable,
    metrics: Mapping[str, Column] | None = None,
) -> LoadResult:
    """Append ``transform(source)`` to ``table`` and report counts.

    The source count is a column-free scan; the processed count and
    ``metrics`` are taken while the rows are written.  The target count is
    what the table shows afterwards; for a replacing table, its current rows.
    Any error, including one reading the source, fails the load and leaves the
    table as it was.
    """
    source_rows = source.count()
    found = table.append(transform(source), metrics=metrics)
    result = LoadResult(name, source_rows, found.pop("rows"), table.read(spark).count(), found)
    log.info("load of %s: source=%d processed=%d target=%d", name, result.source_rows, result.processed_rows, result.target_rows)
    return result


def _with_load_month(df: DataFrame) -> DataFrame:
    return df.withColumn("mes", load_month("data_carga"))


def load_customers(spark: SparkSession, source_dir: Source, table: WarehouseTable, load_time: datetime) -> LoadResult:
    """Audited load of the customer dimension."""
    cliente = read_table(spark, source_dir, "cliente")
    return audited_load(
        spark, "dim_cliente", cliente, lambda df: _with_load_month(dimensions.dim_customer(df, load_time)), table
    )


def load_suppliers(spark: SparkSession, source_dir: Source, table: WarehouseTable, load_time: datetime) -> LoadResult:
    """Audited load of the supplier dimension."""
    src = read_table(spark, source_dir, "fornecedores")
    return audited_load(
        spark, "dim_fornecedor", src, lambda df: _with_load_month(dimensions.dim_supplier(df, load_time)), table
    )


def load_salespeople(
    spark: SparkSession,
    source_dir: Source,
    table: WarehouseTable,
    load_time: datetime,
    method: str = "vendedor",
    enabled: bool = True,
) -> LoadResult:
    """Load pseudonymised salespeople and log how many labels collided before suffixing.

    Any failure while pseudonymising fails the load, so real names are
    never written in place of labels.
    """
    src = read_table(spark, source_dir, "funcionarios")
    result = audited_load(
        spark,
        "dim_vendedor",
        src,
        lambda df: _with_load_month(dimensions.dim_salesperson(df, load_time, method, enabled, number="_n")),
        table,
        # Every shared label has one second row.
        {"colisoes": F.count_if(F.col("_n") == 2)},
    )
    log.info("dim_vendedor: %d labels shared by more than one employee before suffixing", result.metrics["colisoes"])
    return result


def load_products(spark: SparkSession, source_dir: Source, table: ReplacingTable, load_time: datetime) -> LoadResult:
    """Audited load of the product dimension."""
    skus = read_table(spark, source_dir, "skus")
    produtos = read_table(spark, source_dir, "produtos")
    cores = read_table(spark, source_dir, "cores")
    unidades = read_table(spark, source_dir, "unidades")
    return audited_load(
        spark,
        "dim_produto",
        skus,
        lambda df: dimensions.dim_product(df, produtos, cores, unidades, load_time),
        table,
    )


def load_product_groups(spark: SparkSession, source_dir: Source, table: ReplacingTable, load_time: datetime) -> LoadResult:
    """Audited load of the product-group dimension."""
    grupos = read_table(spark, source_dir, "grupos")
    return audited_load(
        spark, "dim_produto_grupo", grupos, lambda df: dimensions.dim_product_group(df, load_time), table
    )


def load_users(spark: SparkSession, source_dir: Source, table: ReplacingTable) -> LoadResult:
    """Audited load of the user change history."""
    usuarios = read_table(spark, source_dir, "usuarios")
    return audited_load(
        spark, "dim_usuario", usuarios, lambda df: df.select("username", "password", "email", "data_carga"), table
    )


# --- fact loads ------------------------------------------------------------------------


def _fact_extract(
    spark: SparkSession, source_dir: Source, year: int | None, load_time: datetime, null_discount_as_zero: bool = False, which: Column | None = None
) -> DataFrame:
    """Rows for the fact table, with a flag for each null found before filling."""
    lines = fact_lines(spark, source_dir, year, null_discount_as_zero, which).withColumn(NULL_FLAGS, null_flags())
    rows = fact_rows(lines, keep=[NULL_FLAGS]).withColumn("data_carga", F.lit(load_time).cast("timestamp"))
    return rows.withColumns({"ano": F.year("data_venda").cast("int"), "mes": month_key("data_venda")})


def _report_nulls(name: str, found: Mapping[str, int]) -> None:
    report = {c: found[c] for c in FACT_SOURCE_COLUMNS if found.get(c)}
    if report:
        log.warning("nulls in the extract of %s before filling: %s", name, report)


def rows_in_year(spark: SparkSession, table: WarehouseTable, year: int) -> int:
    """Fact rows already loaded for a year (reads only that year's partition folders)."""
    return table.read(spark).where(F.col("ano") == year).count()


def fact_year_load(
    spark: SparkSession,
    source_dir: Source,
    table: WarehouseTable,
    year: int,
    if_exists: str = "error",
    recreate: bool = False,
    load_time: datetime | None = None,
    null_discount_as_zero: bool = False,
    which: Column | None = None,
) -> DataFrame:
    """Load one sale year into the fact table and return a one-row audit.

    ``if_exists`` decides what happens when the table already holds rows of
    the year: ``error`` raises and writes nothing, ``skip`` writes nothing,
    ``append`` adds the year again and ``replace`` puts the new rows in place
    of the whole year (every month, including months the new extract lacks).
    The old rows stay readable until the new ones are complete.
    ``recreate`` empties the table of every year first.  An empty extract
    writes and replaces nothing.  Other years are never touched.
    ``null_discount_as_zero`` keeps the gross of lines whose order has no
    discount, see ``fact_sales``.  ``which`` limits the load to some orders.
    """
    if if_exists not in ("error", "skip", "append", "replace"):
        raise ValueError(f"unknown if_exists {if_exists!r}")
    load_time = load_time or datetime.now().replace(microsecond=0)
    table.create(spark)
    if recreate:
        table.clear(spark)
    existing = rows_in_year(spark, table, year)
    if existing and if_exists == "error":
        raise RuntimeError(f"the fact table already holds {existing} rows of {year}")

    rows = _fact_extract(spark, source_dir, year, load_time, null_discount_as_zero, which)
    if existing and if_exists == "skip":
        source_rows, written, status = rows.count(), 0, "skipped"
    else:
        found = table.append(rows, replace=[year] if if_exists == "replace" else [], metrics=null_counts())
        _report_nulls(str(year), found)
        source_rows = written = found["rows"]
        status = "loaded" if written else "empty"
    target = rows_in_year(spark, table, year)
    return spark.createDataFrame([(year, source_rows, written, target, status)], YEAR_AUDIT_SCHEMA)


def load_all_years(spark: SparkSession, source_dir: Source, table: WarehouseTable, load_time: datetime) -> int:
    """Load the fact of every year with sales and return the number of rows."""
    found = table.append(_fact_extract(spark, source_dir, None, load_time), metrics=null_counts())
    _report_nulls("all years", found)
    return found["rows"]


def load_new_orders(
    spark: SparkSession, source_dir: Source, table: WarehouseTable, load_time: datetime, before: int | None = None
) -> int:
    """Add the fact rows of orders entered since the last such load, whatever their sale date, and return their number.

    Order numbers rise with entry, so the table only notes the greatest one
    it has read: a repeated load adds nothing.  Rows go to folders of their own,
    so months without new orders are not touched.  ``before`` leaves out orders
    from that number on, for a later load.
    """
    table.create(spark)
    read_to = max((load.ate for load in table.loads(spark) if load.ate is not None), default=None)
    orders = read_table(spark, source_dir, "pedidos", ["pedido"])
    which = F.lit(True)
    if read_to is not None:
        which &= F.col("pedido") > read_to
    if before is not None:
        which &= F.col("pedido") < before
    newest = orders.where(which).agg(F.max("pedido")).first()[0]
    if newest is None:
        return 0
    rows = _fact_extract(spark, source_dir, None, load_time, which=which & (F.col("pedido") <= newest))
    found = table.append(rows, read_to=newest, metrics=null_counts())
    _report_nulls(f"orders up to {newest}", found)
    return found["rows"]


def load_sums(spark: SparkSession, source_dir: Source, table: SummingTable) -> int:
    """Add every year's fact rows to a summing fact table."""
    return table.append(_with_sale_month(fact_rows(fact_lines(spark, source_dir, None))))["rows"]


def correct_missing_discounts(spark: SparkSession, source_dir: Source, table: SummingTable) -> int:
    """Add what the net value lacks because an order's missing discount made it 0, as rows that change nothing else."""
    rows = fact_rows(fact_lines(spark, source_dir, None, which=F.col("desconto").isNull()), keep=["gross"])
    restated = F.coalesce(F.round("gross", 2), F.lit(0)) - F.col("valor_liquido")
    nothing = F.lit(0).cast("decimal(10,4)")
    rows = rows.withColumns({"valor_liquido": restated, "quantidade_vendida": nothing, "valor_desconto": nothing})
    return table.append(_with_sale_month(rows))["rows"]


def _with_sale_month(df: DataFrame) -> DataFrame:
    return df.withColumn("mes", month_key("data_venda"))


# --- the whole warehouse ---------------------------------------------------------------

#: The fact's keys, and the table and column that each one refers to.
FACT_KEYS = {
    "fk_id_cliente": ("dim_cliente", "id_cliente"),
    "fk_id_vendedor": ("dim_vendedor", "id_vendedor"),
    "fk_id_produto": ("dim_produto", "id"),
    "fk_id_produto_grupo": ("dim_produto_grupo", "id"),
    "fk_tempo_id": ("dim_calendario", "tempo_id"),
}


def load_warehouse(spark: SparkSession, source_dir: Source, path: str, load_time: datetime) -> dict[str, DataFrame]:
    """Load every dimension, the calendar and the fact of all years below the new folder ``path``.

    Returns the tables by name.  They are handed over only once all of them
    are loaded and their counts agree; any failure fails the whole load.
    """
    tables = {
        "dim_cliente": (customer_table, load_customers),
        "dim_fornecedor": (supplier_table, load_suppliers),
        "dim_vendedor": (salesperson_table, load_salespeople),
        "dim_produto": (product_table, load_products),
        "dim_produto_grupo": (product_group_table, load_product_groups),
    }
    loaded = {}
    for name, (table_at, load) in tables.items():
        table = table_at(os.path.join(path, name))
        result = load(spark, source_dir, table, load_time)
        if not result.counts_agree:
            raise RuntimeError(f"{name} holds {result.target_rows} rows instead of {result.processed_rows}")
        loaded[name] = table.read(spark)
    days = calendar_for_dates(read_table(spark, source_dir, "pedidos", ["data_venda"]), "data_venda")
    days.write.parquet(os.path.join(path, "dim_calendario"))
    loaded["dim_calendario"] = spark.read.schema(days.schema).parquet(os.path.join(path, "dim_calendario"))
    fact = fact_table(os.path.join(path, "fato_vendas"))
    log.info("load of fato_vendas: %d rows", load_all_years(spark, source_dir, fact, load_time))
    return loaded | {"fato_vendas": fact.read(spark)}


def unresolved_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each key of the fact: its rows, and the rows and distinct values that its dimension lacks.

    One pass over the fact counts the rows per key value, before anything is
    shuffled; only these counts are joined with the dimensions' ids.
    """
    fact = tables["fato_vendas"]
    pairs = F.array(*[F.struct(F.lit(key).alias("chave"), F.col(key).cast("long").alias("valor")) for key in FACT_KEYS])
    held = fact.select(F.inline(pairs)).groupBy("chave", "valor").agg(F.count(F.lit(1)).alias("n"))
    known = [
        tables[name].select(F.lit(key).alias("chave"), F.col(column).cast("long").alias("valor"), F.lit(True).alias("achado")).distinct()
        for key, (name, column) in FACT_KEYS.items()
    ]
    missing = F.col("achado").isNull()
    counts = held.join(reduce(DataFrame.unionByName, known), ["chave", "valor"], "left").groupBy("chave").agg(
        F.sum("n").alias("linhas_fato"), F.sum(F.when(missing, F.col("n"))).alias("linhas_sem_par"), F.count_if(missing).alias("chaves_sem_par")
    )
    every = spark.createDataFrame([(key,) for key in FACT_KEYS], "chave string")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("linhas_fato", "linhas_sem_par", "chaves_sem_par")]
    return every.join(counts, "chave", "left").select("chave", *numbers)


def write_month_partitioned(df: DataFrame, path: str) -> WarehouseTable:
    """Write fact rows as ``mes=yyyyMM`` folders, each sorted by the fact key."""
    schema = StructType([f for f in FACT_SCHEMA.fields if f.name in FACT_COLUMNS] + [StructField("mes", IntegerType())])
    table = WarehouseTable(path, schema, partition_by=("mes",), sort_by=tuple(FACT_SORT_KEY))
    table.append(_with_sale_month(df))
    return table
