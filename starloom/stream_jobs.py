"""Jobs over the message logs: stopped and compacted streams, versions of rows, skipped and schemaless documents.

Like ``starloom.jobs``, each takes a session and the folder of source tables,
writes below a new folder in the session's shared folder and returns a DataFrame.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.messages import is_object, json_kind, parse_json, utf8
from starloom.functions.text import strip_ws
from starloom.jobs import TOPIC_FILES, dim_product, product_feed, source_topic
from starloom.plans.reports import all_years_fact
from starloom.session import new_work_dir
from starloom.sources.topics import Topic, read_topic
from starloom.streaming import landing
from starloom.streaming.upserts import CDC_APPLY, PRODUCT_BACKFILL, PRODUCT_FEED, customer_versions

MIGRATED_FILES = "mensagens_migradas.parquet"
DOCUMENT_TOPIC = "produto-mongodb-topic"


def upsert_compaction(spark: SparkSession, source_dir: str, topic: str = "dim_produto_topic") -> DataFrame:
    """Stream half of the product feed, compact the stored log, stream the rest, and return the product table.

    The messages arrive in two steps, up to the middle offset of each partition
    and after it, in a log of their own.
    """
    work = new_work_dir(spark, "upsert_compaction")
    arrived, log, compacted, rejects, checkpoint = (os.path.join(work, p) for p in ("topic", "log", "compacted", "rejects", "checkpoint"))
    messages = read_topic(spark, Topic(topic, source_dir, MIGRATED_FILES))
    middle = messages.groupBy("partition").agg(((F.min("offset") + F.max("offset")) / 2).alias("middle"))
    halves = messages.join(F.broadcast(middle), "partition")
    for half, log_path in ((F.col("offset") <= F.col("middle"), log), (F.col("offset") > F.col("middle"), compacted)):
        halves.where(half).drop("middle").write.mode("append").parquet(arrived)
        PRODUCT_FEED.run(spark, Topic(topic, arrived), log_path, rejects, checkpoint)
        if log_path == log:
            PRODUCT_FEED.compact(spark, log, compacted)
    return PRODUCT_FEED.current(spark, compacted).select("codigo", "descricao", "unidade", "custo")


def product_backfill(
    spark: SparkSession, source_dir: str, load_time: datetime = datetime(2026, 4, 1, 3, tzinfo=timezone.utc)
) -> DataFrame:
    """Stream product messages with their own load times and versions; the greatest version per product stays."""
    table, rejects, checkpoint = (os.path.join(new_work_dir(spark, "product_backfill"), p) for p in ("log", "rejects", "checkpoint"))
    PRODUCT_BACKFILL.run(spark, Topic("dim_produto_versoes", source_dir, MIGRATED_FILES), table, rejects, checkpoint, clock=lambda: load_time)
    return PRODUCT_BACKFILL.current(spark, table)


def _customer_log(spark: SparkSession, source_dir: str, purpose: str) -> DataFrame:
    work = new_work_dir(spark, purpose)
    table, rejects, checkpoint = (os.path.join(work, p) for p in ("log", "rejects", "checkpoint"))
    CDC_APPLY.run(spark, source_topic(source_dir, "cdc.dbo.cliente"), table, rejects, checkpoint)
    return CDC_APPLY.log(spark, table)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream captured customer changes and return every version of each customer's row."""
    return customer_versions(_customer_log(spark, source_dir, "customer_history"))


def sales_by_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per customer and the version of its data that was known when each sale was made.

    At any time, the known change with the greatest position counts.  So each
    customer's changes are taken in the order in which they became known, and
    those that came after a later one never count.  Sales are summed per order
    before they meet the few changes of their customer.
    """
    image = F.struct("cpf_cnpj", "nome_fantasia", "razao_social")
    changes = _customer_log(spark, source_dir, "sales_by_customer_version").groupBy("id_cliente", "position").agg(
        F.max(F.struct("_offset", "_partition", "op", image.alias("image"))).alias("last"), F.min("_timestamp").alias("known")
    )
    as_known = Window.partitionBy("id_cliente").orderBy("known", F.desc("position"))
    latest = F.max("position").over(as_known.rowsBetween(Window.unboundedPreceding, -1))
    changes = changes.withColumn("latest", latest).where(F.col("latest").isNull() | (F.col("position") > F.col("latest")))
    changes = changes.withColumn("until", F.lead("known").over(Window.partitionBy("id_cliente").orderBy("known")))
    wall = [F.convert_timezone(F.current_timezone(), F.lit("America/Sao_Paulo"), F.col(c).cast("timestamp_ntz")).alias(c) for c in ("known", "until")]
    kept = F.col("last.op") != "d"
    changes = changes.select("id_cliente", F.when(kept, F.col("position")).alias("posicao"), F.when(kept, F.col("last.image")).alias("image"), *wall)

    orders = all_years_fact(spark, source_dir).groupBy("id_venda", "fk_id_cliente", "data_venda").agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("valor_liquido").alias("valor_liquido")
    )
    at_the_time = (
        (F.col("fk_id_cliente") == F.col("id_cliente"))
        & (F.col("data_venda") >= F.col("known"))
        & (F.col("until").isNull() | (F.col("data_venda") < F.col("until")))
    )
    totals = orders.join(changes, at_the_time, "left").groupBy("fk_id_cliente", "posicao", "image").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("linhas").alias("linhas"), F.sum("valor_liquido").cast("decimal(20,4)").alias("valor_liquido")
    )
    return totals.select("fk_id_cliente", "posicao", "image.*", "pedidos", "linhas", "valor_liquido")


def product_feed_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on which the dimension loaded from the source and the one kept by the feed disagree."""
    columns = ("descricao", "unidade", "custo")
    source = dim_product(spark, source_dir).select("id", F.struct(*columns).alias("fonte"))
    feed = product_feed(spark, source_dir)
    cleaned = F.struct(strip_ws("descricao").alias("descricao"), strip_ws("unidade").alias("unidade"), "custo")
    both = source.join(feed.select(F.col("codigo").alias("id"), cleaned.alias("feed")), "id", "full")
    state = F.when(F.col("feed").isNull(), "falta").when(F.col("fonte").isNull(), "sobra").otherwise("difere")
    differs = [F.when(state == "difere", F.col(f"fonte.{c}") != F.col(f"feed.{c}")).alias(f"{c}_difere") for c in columns]
    return both.where(~F.col("fonte").eqNullSafe(F.col("feed"))).select("id", state.alias("situacao"), *differs)


def stream_document_sink_skips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the document topic into the document store and return the messages it had to skip."""
    work = new_work_dir(spark, "stream_document_sink_skips")
    store, skipped, checkpoint = (os.path.join(work, p) for p in ("documents", "skipped", "checkpoint"))
    landing.document_sink(spark, Topic(DOCUMENT_TOPIC, source_dir, MIGRATED_FILES), store, skipped, checkpoint)
    return landing.read_skipped(spark, skipped)


JSON_TYPES = {"OBJECT": "objeto", "ARRAY": "lista", "STRING": "texto", "BOOLEAN": "booleano", "VOID": "nulo"}


def document_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fields and value types of all documents, with the number of documents that have them.

    Documents are taken apart one level at a time, for as long as any value
    still holds others.  Each level keeps one row per document, path and type.
    """
    logs = [read_topic(spark, Topic(DOCUMENT_TOPIC, source_dir, files)) for files in (TOPIC_FILES, MIGRATED_FILES)]
    values = logs[0].withColumn("log", F.lit(0)).union(logs[1].withColumn("log", F.lit(1)))
    values = values.select(F.struct("log", "partition", "offset").alias("documento"), F.lit(None).cast("string").alias("caminho"), parse_json(utf8("value")).alias("v"))
    values, levels, work = values.where(is_object(F.col("v"))), [], new_work_dir(spark, "document_fields")
    kind = F.coalesce(F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])[json_kind(F.col("v"))], F.lit("numero"))
    while True:
        inner = spark.tvf.variant_explode(F.col("v").outer()).select("key", F.col("value").alias("inner"))
        named = F.when(F.col("key").isNull(), F.concat(F.coalesce("caminho", F.lit("")), F.lit("[]"))).otherwise(F.concat_ws(".", "caminho", "key"))
        level = values.lateralJoin(inner).select("documento", named.alias("caminho"), F.col("inner").alias("v")).withColumn("tipo", kind)
        path = os.path.join(work, f"level-{len(levels)}")
        level.write.parquet(path)
        level = spark.read.schema(level.schema).parquet(path)
        if level.isEmpty():
            break
        levels.append(level.select("documento", "caminho", "tipo").distinct())
        values = level.where(F.col("tipo").isin("objeto", "lista")).select("documento", "caminho", "v")
    if not levels:
        return spark.createDataFrame([], "caminho string, tipo string, documentos long")
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    return found.distinct().groupBy("caminho", "tipo").agg(F.count(F.lit(1)).alias("documentos"))
