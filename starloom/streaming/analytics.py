"""Continuous analytics over topic traffic before it reaches the warehouse.

Hourly, per topic: message count, bytes, distinct keys (approximate), values
that are not JSON objects, and null values.  Every micro-batch stores partial
results per hour and topic: sums, and a sketch of the keys.  Readers merge them,
so open hours show what has arrived so far, and a message counts for its hour
however late it comes.  A stream with a limit on lateness writes each hour once
instead, when it can no longer change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.messages import is_object, parse_json, utf8
from starloom.session import accept_repeated_fields
from starloom.sources.topics import TOPIC_SCHEMA, log_path
from starloom.streaming.landing import file_sink
from starloom.streaming.runner import run_stream, write_batch

SUMS = ("mensagens", "bytes", "nao_objeto", "valores_nulos")
PARTIAL_SCHEMA = "inicio timestamp, topic string, chaves binary, mensagens long, bytes long, nao_objeto long, valores_nulos long, batch_id long"


def partial_traffic(messages: DataFrame, hour: Column | None = None) -> DataFrame:
    """Sums and a sketch of the keys per hour and topic; the hour is ``inicio`` unless another column is given."""
    hour = F.date_trunc("hour", "timestamp").alias("inicio") if hour is None else hour
    raw = utf8("value")
    size = F.coalesce(F.octet_length("value"), F.lit(0)) + F.coalesce(F.octet_length("key"), F.lit(0))
    return messages.groupBy(hour, "topic").agg(
        F.hll_sketch_agg("key").alias("chaves"),
        F.count(F.lit(1)).alias("mensagens"),
        F.sum(size).cast("long").alias("bytes"),
        F.count_if(raw.isNotNull() & ~is_object(parse_json(raw))).alias("nao_objeto"),
        F.count_if(F.col("value").isNull()).alias("valores_nulos"),
    )


def traffic_by_hour(messages: DataFrame) -> DataFrame:
    """Traffic per hour and topic of a table of messages."""
    return _figures(partial_traffic(messages))


def merged_traffic(partials: DataFrame) -> DataFrame:
    """Traffic per hour and topic from any number of partial results."""
    return _figures(partials.groupBy("inicio", "topic").agg(F.hll_union_agg("chaves").alias("chaves"), *[F.sum(c).alias(c) for c in SUMS]))


def _figures(sums: DataFrame) -> DataFrame:
    return sums.select(
        "inicio",
        (F.col("inicio") + F.expr("INTERVAL 1 HOUR")).alias("fim"),
        "topic",
        "mensagens",
        "bytes",
        F.hll_sketch_estimate("chaves").alias("chaves_aprox"),
        "nao_objeto",
        "valores_nulos",
    )


def topic_traffic_stream(
    spark: SparkSession,
    location: str,
    files: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1_000,
    lateness: str | None = None,
):
    """Stream every topic of a file log into partial traffic results.  A replayed batch rewrites its own.

    With ``lateness``, such as ``3 days``, the table gets the traffic of an hour once, when it ended that long before
    the newest message; messages that come later than that do not count.
    """
    accept_repeated_fields(spark)
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(log_path(location, files))
    if lateness is not None:
        closed = partial_traffic(stream.withWatermark("timestamp", lateness), F.window("timestamp", "1 hour").alias("janela"))
        return file_sink(_figures(closed.withColumn("inicio", F.col("janela.start"))), table_path, checkpoint, available_now)
    return run_stream(stream, lambda batch, number: write_batch(partial_traffic(batch), table_path, number), checkpoint, available_now)


def read_traffic(spark: SparkSession, table_path: str) -> DataFrame:
    """Traffic per hour and topic so far."""
    return merged_traffic(spark.read.schema(PARTIAL_SCHEMA).parquet(table_path))
