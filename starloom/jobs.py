"""Ready-to-run jobs over a folder of source tables.

Every job takes a session and the folder holding the source tables
(``<name>.parquet`` each), plus its own parameters, and returns a lazy
DataFrame.  Jobs that load tables or run streams write below a fresh
folder inside the session's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates as D
from starloom.functions import messages as M
from starloom.functions import pseudonyms as N
from starloom.functions.numbers import checked_unsigned, parse_plain_decimal
from starloom.functions.text import concat_description, strip_ws
from starloom.operators.clean import dedupe_keep_first, fill_nulls, keep_latest, project_rename
from starloom.operators.labels import pseudonymize_column as pseudonymize
from starloom.operators.labels import suffix_collisions as add_suffixes
from starloom.operators.ordering import chunked, page_offset as ordered_page, slice_rows, with_position
from starloom.plans import calendar, dimensions, loads, reports, sales
from starloom.session import new_work_dir
from starloom.sources import tables
from starloom.sources.topics import Topic, publish, read_topic
from starloom.streaming import analytics, landing
from starloom.streaming.upserts import CDC_APPLY, CONSOLE_UPSERT, PRODUCT_FEED, STREAM_UPSERT, UpsertStream

TOPIC_FILES = "mensagens.parquet"
SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """SQL that states the result of job ``name`` over the source tables, from ``sql/<name>.sql``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def _t(spark: SparkSession, source_dir: str, name: str, columns=None) -> DataFrame:
    return tables.read_table(spark, source_dir, name, columns)


def source_topic(source_dir: str, name: str) -> Topic:
    """A topic of the message log kept with the source tables."""
    return Topic(name=name, location=source_dir, files=TOPIC_FILES)


def _dated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir, "pedidos", ["pedido", "data_venda"]).where(F.col("data_venda").isNotNull())


# --- projections, filters and cleaning --------------------------------------------------


def project_rename_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier rows under the warehouse column names, values unchanged."""
    return project_rename(_t(spark, source_dir, "fornecedores"), dimensions.SUPPLIER_RENAMES)


def filter_year(spark: SparkSession, source_dir: str, ano: int = 2025) -> DataFrame:
    """Orders dated in one calendar year (a range filter that reaches the Parquet scan)."""
    return _t(spark, source_dir, "pedidos").where(D.in_year("data_venda", ano))


def dedupe_keep_first_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One employee row per id: the smallest raw name, nulls first."""
    return dedupe_keep_first(_t(spark, source_dir, "funcionarios", ["id_funcionario", "nome"]), ["id_funcionario"], ["nome"])


def fill_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with null quantity, price and freight set to zero of their own type."""
    lines = _t(spark, source_dir, "pedido_itens", ["pedido", "item", "sku", "qtd", "preco", "frete"])
    return fill_nulls(lines, ["qtd", "preco", "frete"])


def trim_strings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product descriptions stripped of Unicode white space at both ends."""
    rows = _t(spark, source_dir, "produtos", ["produto", "descricao_fiscal"])
    return rows.select("produto", strip_ws("descricao_fiscal").alias("descricao_fiscal"))


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKU cost text next to its plain-decimal reading (null when it is not a plain number)."""
    rows = _t(spark, source_dir, "skus", ["sku", "custo"])
    return rows.select("sku", F.col("custo").alias("texto"), parse_plain_decimal("custo").alias("custo"))


def cast_unsigned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line keys checked to be unsigned (64-bit order, 16-bit line); any other value fails the job."""
    rows = _t(spark, source_dir, "pedido_itens", ["pedido", "item"])
    return rows.select(
        checked_unsigned("pedido", 64, "pedido").alias("pedido"),
        checked_unsigned("item", 16, "item").cast("int").alias("item"),
    )


def coerce_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale times truncated to whole seconds, kept as wall-clock time."""
    rows = _t(spark, source_dir, "pedidos", ["pedido", "data_venda"])
    return rows.select("pedido", D.truncate_seconds("data_venda").alias("data_venda"))


# --- calendar expressions over sale dates ----------------------------------------------


def date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day key yyyyMMdd and month key yyyyMM of each dated order."""
    return _dated_orders(spark, source_dir).select(
        "pedido", D.day_key("data_venda").alias("tempo_id"), D.month_key("data_venda").alias("ano_mes")
    )


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, semester, quarter, month and day of each dated order."""
    d = F.col("data_venda")
    return _dated_orders(spark, source_dir).select(
        "pedido",
        F.year(d).cast("int").alias("ano"),
        D.semester(d).alias("semestre"),
        D.quarter(d).alias("trimestre"),
        F.month(d).cast("short").alias("mes"),
        F.dayofmonth(d).cast("short").alias("dia"),
    )


def date_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portuguese month name, abbreviation and weekday name of each dated order."""
    return _dated_orders(spark, source_dir).select(
        "pedido",
        D.month_name("data_venda").alias("mes_nome"),
        D.month_abbrev("data_venda").alias("mes_abrev"),
        D.weekday_name("data_venda").alias("dia_semana_nome"),
    )


def weekday_weekend(spark: SparkSession, source_dir: str, legacy_weekday: bool = False) -> DataFrame:
    """Weekday number (Sunday = 1, or Monday = 1 with legacy_weekday) and weekend flag of each dated order."""
    return _dated_orders(spark, source_dir).select(
        "pedido",
        D.weekday_number("data_venda", legacy_weekday).alias("dia_semana"),
        D.weekend_flag("data_venda", legacy_weekday).alias("eh_final_semana"),
    )


def week_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sunday-first week of the year (0 to 53) of each dated order."""
    return _dated_orders(spark, source_dir).select("pedido", D.week_of_year("data_venda").alias("semana_ano"))


def dim_calendar(spark: SparkSession, source_dir: str, legacy_weekday: bool = False) -> DataFrame:
    """The calendar dimension over the whole years that hold sales."""
    return calendar.calendar_for_dates(_dated_orders(spark, source_dir), "data_venda", legacy_weekday)


# --- sales ------------------------------------------------------------------------------


def fact_sales(spark: SparkSession, source_dir: str, ano: int = 2025, nulls: Observation | None = None) -> DataFrame:
    """The sales fact of one year: keys, date key, shared discount and net per order line.

    ``nulls`` receives the nulls found per source column, see ``sales.fact_sales``.
    """
    return sales.fact_sales(spark, source_dir, ano, nulls=nulls or Observation(f"fact_nulls_{ano}"))


def join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines joined to their orders and SKUs, all years; unmatched lines drop."""
    return sales.join_inner(spark, source_dir)


def window_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each joined line's exact gross and its order's gross total."""
    return sales.window_total(spark, source_dir)


def allocate_pro_rata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each joined line's share of its order discount and its net, to cents, nulls kept."""
    return sales.allocation(spark, source_dir)


def unmatched_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines the sales fact loses to its joins, with the reason."""
    return sales.unmatched_lines(spark, source_dir)


def discount_reconciliation(spark: SparkSession, source_dir: str, ano: int = 2025) -> DataFrame:
    """Orders of a year whose rounded line discounts do not add back to the order discount."""
    return sales.discount_reconciliation(spark, source_dir, ano)


def sort_rows(spark: SparkSession, source_dir: str, ano: int = 2025) -> DataFrame:
    """One year's fact rows in descending salesperson order, with their position."""
    fact = sales.fact_sales(spark, source_dir, ano).select(
        "id_venda", "numero_item", "fk_id_vendedor", "fk_id_produto", "valor_liquido"
    )
    ordered = with_position(fact, [F.col("fk_id_vendedor").desc(), "id_venda", "numero_item", "fk_id_produto"], "posicao")
    return ordered.select("posicao", "id_venda", "numero_item", "fk_id_vendedor", "fk_id_produto", "valor_liquido")


def sum_by_key_job(spark: SparkSession, source_dir: str, measures: list[str] | None = None) -> DataFrame:
    """Fact rows collapsed per sale month and fact key, measures summed, as a summing table merges."""
    return reports.fact_sum_by_key(spark, source_dir, measures)


def period_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per sale year, the guard checked before loading a year."""
    return reports.period_count(spark, source_dir)


def star_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by year, month and product group, with the group's cleaned name."""
    return reports.star_summary(spark, source_dir)


def sales_by_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly orders, lines and net per salesperson, labelled with the salesperson's pseudonym."""
    return reports.sales_by_salesperson(spark, source_dir)


def customer_sales_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly orders, discount and net per customer, with the cleaned legal name."""
    return reports.customer_sales_year(spark, source_dir)


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly lines and net by weekday of the calendar day of each sale."""
    return reports.sales_by_weekday(spark, source_dir)


# --- lookups, scans, pages --------------------------------------------------------------


def join_left_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each SKU with its optional colour description and unit abbreviation, raw."""
    skus = _t(spark, source_dir, "skus", ["sku", "cor", "unidade"])
    cores = _t(spark, source_dir, "cores", ["cor", "descricao_fiscal"]).withColumnRenamed("descricao_fiscal", "cor_descricao")
    unidades = _t(spark, source_dir, "unidades", ["unidade", "sigla"])
    joined = skus.join(F.broadcast(cores), "cor", "left").join(F.broadcast(unidades), "unidade", "left")
    return joined.select("sku", "cor_descricao", "sigla")


def concat_description_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKU descriptions built from product, colour and size, gaps kept."""
    skus = _t(spark, source_dir, "skus", ["sku", "produto", "cor", "tamanho"])
    produtos = _t(spark, source_dir, "produtos", ["produto", "descricao_fiscal"])
    cores = _t(spark, source_dir, "cores", ["cor", "descricao_fiscal"]).withColumnRenamed("descricao_fiscal", "cor_descricao")
    joined = skus.join(produtos, "produto", "inner").join(F.broadcast(cores), "cor", "left")
    return joined.select("sku", concat_description("descricao_fiscal", "cor_descricao", "tamanho").alias("descricao"))


def federated_orders_by_year(
    spark: SparkSession, source_dir: str, url: str, table: str = "PEDIDOS", properties: dict[str, str] | None = None
) -> DataFrame:
    """Orders per year read through a view of a source database, with line counts from Parquet.

    The database table is read at execution time, not copied first; its
    columns are matched by name, case-insensitively.
    """
    view = tables.register_federated_view(spark, f"pedidos_fonte_{uuid.uuid4().hex[:8]}", url, table, properties)
    return reports.orders_by_year(view.select("pedido", "data_venda"), _t(spark, source_dir, "pedido_itens", ["pedido"]))


def scan_federated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per year, with the orders read where the source keeps them, through a view, next to the order lines."""
    options = {"path": tables.table_path(source_dir, "pedidos")}
    view = tables.register_source_view(spark, f"pedidos_fonte_{uuid.uuid4().hex[:8]}", "parquet", options)
    return reports.orders_by_year(view.select("pedido", "data_venda"), _t(spark, source_dir, "pedido_itens", ["pedido"]))


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer columns of every source row, unchanged."""
    return tables.scan_table(spark, source_dir, "cliente", ["id_cliente", "cpf_cnpj", "nome_fantasia", "razao_social"])


def scan_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The multi-table product query as the source returns it, before cleaning."""
    return tables.product_query(spark, source_dir)


CUSTOMER_ORDER = ["id_cliente", "cpf_cnpj", "nome_fantasia", "razao_social"]


def scan_chunked(spark: SparkSession, source_dir: str, size: int = 50_000) -> DataFrame:
    """The customer table split into key-ordered chunks of at most ``size`` rows, for parallel extraction."""
    rows = scan_table(spark, source_dir)
    return chunked(rows, CUSTOMER_ORDER, size).select("chunk", *CUSTOMER_ORDER)


def page_offset(spark: SparkSession, source_dir: str, offset: int = 0, size: int = 50_000) -> DataFrame:
    """One page of the customer table in key order, with positions."""
    rows = scan_table(spark, source_dir)
    return ordered_page(rows, CUSTOMER_ORDER, offset, size, "posicao").select("posicao", *CUSTOMER_ORDER)


def row_number_slice(spark: SparkSession, source_dir: str, offset: int = 0, size: int = 50_000) -> DataFrame:
    """A numbered slice of the product groups in key order."""
    rows = _t(spark, source_dir, "grupos", ["grupo", "nome"])
    return slice_rows(rows, ["grupo"], offset, size, "n").select("n", "grupo", "nome")


# --- audits -----------------------------------------------------------------------------


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source table, as one job of independent counts."""
    counts = [
        _t(spark, source_dir, name).agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas")
        for name in tables.SOURCE_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count per column of the order lines, only columns that have nulls (one scan)."""
    lines = _t(spark, source_dir, "pedido_itens")
    counts = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in lines.columns])
    long = counts.unpivot([], lines.columns, "coluna", "nulos")
    return long.where(F.col("nulos") > 0).select("coluna", F.col("nulos").cast("long"))


def collision_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many salesperson labels are shared by more than one employee before suffixing."""
    return dimensions.label_collisions(_t(spark, source_dir, "funcionarios"), "vendedor")


def _load_time(load_time: datetime | None) -> datetime:
    return load_time or _now()


def load_audit(spark: SparkSession, source_dir: str, load_time: datetime | None = None) -> DataFrame:
    """Loads customers into an empty table and reports source, processed and target counts."""
    table = loads.customer_table(os.path.join(new_work_dir(spark, "load_audit"), "dim_cliente"))
    result = loads.load_customers(spark, source_dir, table, _load_time(load_time))
    return result.to_frame(spark)


# --- dimension loads --------------------------------------------------------------------


def dim_customer(spark: SparkSession, source_dir: str, load_time: datetime | None = None) -> DataFrame:
    """Loads the customer dimension (partitioned by load month) and returns the table."""
    table = loads.customer_table(os.path.join(new_work_dir(spark, "dim_customer"), "dim_cliente"))
    loads.load_customers(spark, source_dir, table, _load_time(load_time))
    return table.read(spark).drop("mes")


def dim_supplier(spark: SparkSession, source_dir: str, load_time: datetime | None = None) -> DataFrame:
    """Loads the supplier dimension (partitioned by load month) and returns the table."""
    table = loads.supplier_table(os.path.join(new_work_dir(spark, "dim_supplier"), "dim_fornecedor"))
    loads.load_suppliers(spark, source_dir, table, _load_time(load_time))
    return table.read(spark).drop("mes")


def dim_product(spark: SparkSession, source_dir: str, load_time: datetime | None = None) -> DataFrame:
    """Loads the product dimension as a replacing table and returns its current rows."""
    table = loads.product_table(os.path.join(new_work_dir(spark, "dim_product"), "dim_produto"))
    loads.load_products(spark, source_dir, table, _load_time(load_time))
    return table.read(spark)


def dim_product_group(spark: SparkSession, source_dir: str, load_time: datetime | None = None) -> DataFrame:
    """Loads the product-group dimension as a replacing table and returns its current rows."""
    table = loads.product_group_table(os.path.join(new_work_dir(spark, "dim_product_group"), "dim_produto_grupo"))
    loads.load_product_groups(spark, source_dir, table, _load_time(load_time))
    return table.read(spark)


def dim_salesperson(
    spark: SparkSession, source_dir: str, load_time: datetime | None = None, method: str = "vendedor"
) -> DataFrame:
    """Loads the pseudonymised salesperson dimension and returns the table."""
    table = loads.salesperson_table(os.path.join(new_work_dir(spark, "dim_salesperson"), "dim_vendedor"))
    loads.load_salespeople(spark, source_dir, table, _load_time(load_time), method)
    return table.read(spark).drop("mes")


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the user change history into a replacing table and returns the latest row per username."""
    table = loads.user_table(os.path.join(new_work_dir(spark, "dim_user"), "dim_usuario"))
    loads.load_users(spark, source_dir, table)
    return table.read(spark)


def latest_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest user row per (username, load month in America/Sao_Paulo)."""
    rows = _t(spark, source_dir, "usuarios", ["username", "password", "email", "data_carga"]).withColumn(
        "mes", loads.load_month("data_carga")
    )
    latest = keep_latest(rows, ["username", "mes"], ["data_carga", "password", "email"])
    return latest.select("username", "mes", "password", "email", "data_carga")


def fact_year_load(
    spark: SparkSession,
    source_dir: str,
    ano: int = 2025,
    if_exists: str = "error",
    recreate: bool = False,
    load_time: datetime | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Loads one sale year into the month-partitioned fact table and returns the audit row."""
    path = table_path or os.path.join(new_work_dir(spark, "fact_year_load"), "fato_vendas")
    return loads.fact_year_load(
        spark, source_dir, loads.fact_table(path), ano, if_exists, recreate, _load_time(load_time)
    )


def sink_append(
    spark: SparkSession,
    source_dir: str,
    t1: datetime = datetime(2026, 1, 10, 12, 0, 0, tzinfo=timezone.utc),
    t2: datetime = datetime(2026, 1, 11, 12, 0, 0, tzinfo=timezone.utc),
) -> DataFrame:
    """Appends the customer dimension twice (two load times) to one table and reads it back."""
    table = loads.customer_table(os.path.join(new_work_dir(spark, "sink_append"), "dim_cliente"))
    loads.load_customers(spark, source_dir, table, t1)
    loads.load_customers(spark, source_dir, table, t2)
    return table.read(spark).drop("mes")


def sink_month_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every year's fact rows as sale-month folders sorted by the fact key and reads them back."""
    path = os.path.join(new_work_dir(spark, "sink_month_partitioned"), "fato_vendas")
    table = loads.write_month_partitioned(reports.all_years_fact(spark, source_dir), path)
    return table.read(spark).select("mes", *sales.FACT_COLUMNS)


# --- names ------------------------------------------------------------------------------


def _names(spark: SparkSession, source_dir: str, method) -> DataFrame:
    rows = _t(spark, source_dir, "funcionarios", ["id_funcionario", "nome"])
    return rows.select("id_funcionario", "nome", method("nome").alias("pseudonimo"))


def name_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee name with its SHA-256 pseudonym."""
    return _names(spark, source_dir, N.name_hash)


def name_mask(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee name with its masked pseudonym."""
    return _names(spark, source_dir, N.name_mask)


def name_initials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee name with its initials."""
    return _names(spark, source_dir, N.name_initials)


def name_generic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee name with its generic 'Vendedor_' bucket label."""
    return _names(spark, source_dir, N.name_generic)


def name_role_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee name with its 'VENDEDOR' role label."""
    return _names(spark, source_dir, N.name_role_alias)


def pseudonymize_column(
    spark: SparkSession, source_dir: str, method: str = "vendedor", enabled: bool = True
) -> DataFrame:
    """Cleaned employees with pseudonyms of the chosen method, made unique by numbered suffixes."""
    people = dimensions.cleaned_employees(_t(spark, source_dir, "funcionarios"))
    return pseudonymize(people, "nome", "id_funcionario", method, enabled, out="pseudonimo").select(
        "id_funcionario", "pseudonimo"
    )


def suffix_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned employee names made unique by numbered suffixes in id order."""
    people = dimensions.cleaned_employees(_t(spark, source_dir, "funcionarios"))
    return add_suffixes(people, "nome", "id_funcionario", out="rotulo").select("id_funcionario", "rotulo")


# --- messages ---------------------------------------------------------------------------


def json_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order as a JSON key object and a JSON value object with nulls written."""
    orders = _t(spark, source_dir, "pedidos")
    return orders.select(
        "pedido",
        M.to_json_object({"pedido": F.col("pedido")}).alias("key"),
        M.to_json_object(
            {
                "pedido": F.col("pedido"),
                "cliente": F.col("cliente"),
                "vendedor": F.col("vendedor"),
                "data_venda": M.wall_clock_text("data_venda"),
                "desconto": F.col("desconto"),
            }
        ).alias("value"),
    )


def json_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed product messages decoded into typed columns, values that do not fit flagged."""
    from starloom.streaming.upserts import decode_json_products

    return decode_json_products(read_topic(spark, source_topic(source_dir, "dim_produto_topic")))


def split_keyed_lines(spark: SparkSession, source_dir: str, keyed: bool = True, separator: str = ":") -> DataFrame:
    """Console lines split into key and value at the first separator."""
    msgs = read_topic(spark, source_topic(source_dir, "console_input"))
    key, value = M.split_keyed_line(M.utf8("value"), separator, keyed)
    return msgs.select("partition", "offset", key.alias("key"), value.alias("value"))


def parse_datetime_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load times of connector-form product messages parsed from several layouts."""
    msgs = read_topic(spark, source_topic(source_dir, "dim_produto"))
    v = M.parse_json(M.utf8("value"))
    stamp = M.field(v, "data_carga")
    raw = M.text_field(v, "data_carga")
    rows = msgs.select(
        "partition",
        "offset",
        raw.alias("raw"),
        M.parse_datetime_lenient(raw, M.json_kind(stamp)).alias("data_carga"),
        (M.is_object(v) & stamp.isNotNull()).alias("_has_stamp"),
    )
    return rows.where("_has_stamp").select("partition", "offset", "raw", "data_carga")


def column_defaults(spark: SparkSession, source_dir: str, load_time: datetime | None = None) -> DataFrame:
    """Feed product messages stamped with a load time and epoch-second version when they carry none."""
    load = F.lit(_load_time(load_time)).cast("timestamp")
    msgs = read_topic(spark, source_topic(source_dir, "dim_produto_topic"))
    v = M.parse_json(M.utf8("value"))
    codigo, ok = M.integer_field(v, "codigo")
    given_time = M.parse_datetime_lenient(M.text_field(v, "data_carga"), M.json_kind(M.field(v, "data_carga")))
    given_version, _ = M.integer_field(v, "_version")
    rows = msgs.select(
        "partition",
        "offset",
        codigo.alias("codigo"),
        F.coalesce(given_time, load).alias("data_carga"),
        F.coalesce(given_version, F.unix_timestamp(load)).alias("_version"),
        (M.is_object(v) & ok).alias("_ok"),
    )
    return rows.where(F.col("_ok") & F.col("codigo").isNotNull()).drop("_ok")


def topic_publish(spark: SparkSession, source_dir: str, topic: str = "dim_produto_topic") -> DataFrame:
    """Publish the product query as keyed JSON messages and return what the topic holds."""
    query = tables.product_query(spark, source_dir)
    messages = query.select(
        F.col("sku").alias("codigo"),
        M.to_json_object({"codigo": F.col("sku")}).alias("key"),
        M.to_json_object(
            {
                "codigo": F.col("sku"),
                "descricao": F.col("descricao"),
                "unidade": F.col("unidade"),
                "custo": parse_plain_decimal("custo"),
            }
        ).alias("value"),
    )
    target = Topic(name=topic, location=os.path.join(new_work_dir(spark, "topic_publish"), "topic"))
    publish(messages, target)
    published = read_topic(spark, target)
    value = M.utf8("value")
    return published.select(
        F.variant_get(M.parse_json(value), "$.codigo", "bigint").alias("codigo"),
        M.utf8("key").alias("key"),
        value.alias("value"),
        "topic",
    )


def _upsert(spark: SparkSession, source_dir: str, stream: UpsertStream, topic: str, work: str) -> tuple[str, str]:
    table, rejects, checkpoint = (os.path.join(work, p) for p in ("table", "rejects", "checkpoint"))
    stream.run(spark, source_topic(source_dir, topic), table, rejects, checkpoint)
    return table, rejects


def product_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the keyed product feed into the versioned product dimension and returns its current rows."""
    table, _ = _upsert(spark, source_dir, PRODUCT_FEED, "dim_produto_topic", new_work_dir(spark, "product_feed"))
    return PRODUCT_FEED.current(spark, table)


def stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams connector-form product messages into the product dimension and returns its current rows."""
    table, _ = _upsert(spark, source_dir, STREAM_UPSERT, "dim_produto", new_work_dir(spark, "stream_upsert"))
    return STREAM_UPSERT.current(spark, table)


def stream_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams connector-form product messages and returns the quarantined ones with a reason."""
    _, rejects = _upsert(spark, source_dir, STREAM_UPSERT, "dim_produto", new_work_dir(spark, "stream_bad_records"))
    return UpsertStream.rejects(spark, rejects).select("partition", "offset", "raw", "reason")


def console_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams console product lines into the product dimension and returns its current rows."""
    table, _ = _upsert(spark, source_dir, CONSOLE_UPSERT, "console_input", new_work_dir(spark, "console_upsert"))
    return CONSOLE_UPSERT.current(spark, table)


def cdc_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams captured customer changes into the current customer table and returns it."""
    table, _ = _upsert(spark, source_dir, CDC_APPLY, "cdc.dbo.cliente", new_work_dir(spark, "cdc_apply"))
    return CDC_APPLY.current(spark, table)


def stream_document_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the document topic into an insert-only document store and returns the documents."""
    work = new_work_dir(spark, "stream_document_sink")
    store = os.path.join(work, "documents")
    landing.document_sink(
        spark,
        source_topic(source_dir, "produto-mongodb-topic"),
        store,
        os.path.join(work, "skipped"),
        os.path.join(work, "checkpoint"),
    )
    return landing.read_documents(spark, store)


def stream_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the test topic's keyed text messages into a plain append table and returns it."""
    work = new_work_dir(spark, "stream_append")
    table = os.path.join(work, "kafka_test_table")
    landing.append_stream(spark, source_topic(source_dir, "kafka_test"), table, os.path.join(work, "checkpoint"))
    return spark.read.parquet(table)


def topic_read(spark: SparkSession, source_dir: str, topic: str = "dim_produto_topic") -> DataFrame:
    """Replays one topic from its earliest offset into a table of decoded messages and returns it."""
    work = new_work_dir(spark, "topic_read")
    table = os.path.join(work, "replay")
    landing.replay_stream(spark, source_topic(source_dir, topic), table, os.path.join(work, "checkpoint"))
    return spark.read.schema(landing.REPLAY_SCHEMA).parquet(table)


def streaming_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams every topic into hourly traffic figures and returns them, open hours included."""
    work = new_work_dir(spark, "streaming_analytics")
    table = os.path.join(work, "topic_traffic")
    analytics.topic_traffic_stream(spark, source_dir, TOPIC_FILES, table, os.path.join(work, "checkpoint"))
    return analytics.read_traffic(spark, table)
