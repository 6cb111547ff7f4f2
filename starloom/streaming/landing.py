"""Landing streams: documents, plain append tables and topic replays.

Appends that need no side output use Spark's file sink, which commits each
micro-batch exactly once through its metadata log, so a restart after a
stop adds no duplicates.  The document sink writes through ``foreachBatch``
with bounded retries, as a write to an external store would.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from starloom.functions.messages import is_object, parse_json, utf8
from starloom.sources.topics import Topic, stream_topic
from starloom.streaming.runner import run_stream, with_retries, write_batch

log = logging.getLogger(__name__)

DOCUMENT_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("document", StringType()),
        StructField("batch_id", LongType()),
    ]
)

SKIPPED_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("raw", StringType()),
        StructField("batch_id", LongType()),
    ]
)


def file_sink(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append a stream to a Parquet folder through Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        query = writer.trigger(availableNow=True).start(path)
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="30 seconds").start(path)


def documents(messages: DataFrame) -> DataFrame:
    """Messages with their key text, value text and whether the value is a JSON object."""
    raw = utf8("value")
    return messages.select(
        "partition",
        "offset",
        utf8("key").alias("key"),
        raw.alias("document"),
        is_object(parse_json(raw)).alias("_is_object"),
    )


def document_sink(
    spark: SparkSession,
    topic: Topic,
    store_path: str,
    skipped_path: str,
    checkpoint: str,
    retries: int = 3,
    retry_delay_seconds: float = 5.0,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Store every JSON-object message as one document, insert only.

    Repeated messages stay repeated.  Values that are not JSON objects are
    skipped, logged and written to ``skipped_path``; the stream goes on.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = documents(batch).persist()
        try:
            good = docs.where(F.col("_is_object")).drop("_is_object")
            with_retries(lambda: write_batch(good, store_path, batch_id), retries, retry_delay_seconds, "document write")
            skipped = docs.where(~F.col("_is_object")).select("partition", "offset", F.col("document").alias("raw"))
            write_batch(skipped, skipped_path, batch_id)
            n = skipped.count()
            if n:
                log.warning("batch %d: %d messages skipped (not JSON objects)", batch_id, n)
        finally:
            docs.unpersist()

    return run_stream(stream_topic(spark, topic, max_files_per_trigger), handle, checkpoint, available_now)


def read_documents(spark: SparkSession, store_path: str) -> DataFrame:
    """Every stored document."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(store_path).drop("batch_id")


def read_skipped(spark: SparkSession, skipped_path: str) -> DataFrame:
    """Every message that the document sink skipped: its position and its value as text."""
    return spark.read.schema(SKIPPED_SCHEMA).parquet(skipped_path).drop("batch_id")


def keyed_text(messages: DataFrame) -> DataFrame:
    """``(id, mensagem)``: the key read as an integer and the value text; other keys are dropped."""
    key = utf8("key")
    rows = messages.select(
        F.when(key.rlike(r"^[+-]?\d+$"), key.try_cast("long")).alias("id"), utf8("value").alias("mensagem")
    )
    return rows.where(F.col("id").isNotNull())


def append_stream(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Land ``(id, mensagem)`` rows of a keyed text topic in a plain append table."""
    return file_sink(keyed_text(stream_topic(spark, topic, max_files_per_trigger)), table_path, checkpoint, available_now)


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Partition, offset, key and value as UTF-8 text, and the append time."""
    return messages.select("partition", "offset", utf8("key").alias("key"), utf8("value").alias("value"), "timestamp")


def replay_stream(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Replay a topic from its earliest offset into a table of decoded messages."""
    return file_sink(decoded_messages(stream_topic(spark, topic, max_files_per_trigger)), table_path, checkpoint, available_now)


REPLAY_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)
