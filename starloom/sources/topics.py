"""Keyed message topics, read and written with Kafka's column layout.

A topic is either a Kafka topic (``bootstrap_servers`` set; needs the Kafka
connector on the classpath) or a folder of Parquet files holding rows with
Kafka's columns ``key, value, topic, partition, offset, timestamp``.  Only
the reader and writer format differ, so every job downstream is the same
for both.  File topics can hold several topics in the same files; readers
select theirs by the ``topic`` column, which the Parquet scan pushes down.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from starloom.session import accept_repeated_fields

TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def log_path(location: str, files: str) -> str:
    """A path pattern that matches ``files`` in ``location``, both as single files and as folders of part files."""
    return location if files == "*.parquet" else f"{location.rstrip('/')}/{{{files}}}"


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``location`` is a folder of Parquet files (``files`` narrows which file
    names belong to the log) or, with ``bootstrap_servers``, ignored in
    favour of the Kafka cluster.
    """

    name: str
    location: str = ""
    files: str = "*.parquet"
    bootstrap_servers: str | None = None
    partitions: int = 6

    @property
    def path(self) -> str:
        """What to read of a file topic: ``files`` names files or folders of part files below ``location``."""
        return log_path(self.location, self.files)

    @property
    def is_kafka(self) -> bool:
        """Whether the topic lives on a Kafka cluster."""
        return bool(self.bootstrap_servers)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message of the topic from the earliest offset, as a batch."""
    accept_repeated_fields(spark)
    if topic.is_kafka:
        df = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .load()
        )
        return df.select(*TOPIC_COLUMNS)
    df = spark.read.schema(TOPIC_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(topic.path)
    return df.where(F.col("topic") == topic.name)


#: What one micro-batch takes at most, so that a first run over a long topic proceeds in steps.
MAX_FILES_PER_BATCH = 1_000
MAX_OFFSETS_PER_BATCH = 50_000_000


def stream_topic(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream starting at its earliest offset.

    For file topics each new file is read once, and ``max_files_per_trigger``
    (default MAX_FILES_PER_BATCH) bounds how much one micro-batch takes.
    Kafka topics are read MAX_OFFSETS_PER_BATCH messages at a time.
    """
    accept_repeated_fields(spark)
    if topic.is_kafka:
        df = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", str(MAX_OFFSETS_PER_BATCH))
            .load()
        )
        return df.select(*TOPIC_COLUMNS)
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", "*.parquet")
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or MAX_FILES_PER_BATCH))
    return reader.parquet(topic.path).where(F.col("topic") == topic.name)


def publish(messages: DataFrame, topic: Topic, publish_time: datetime | None = None) -> None:
    """Append keyed messages (``key``, ``value`` text columns) to a topic.

    On Kafka, the broker chooses partitions and offsets.  A file topic takes the
    messages as they are; its partition comes from the key, so one key's messages
    stay together, and they have no offsets.
    """
    keyed = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if topic.is_kafka:
        writer = keyed.write.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
        writer.option("topic", topic.name).save()
        return
    rows = keyed.withColumns(
        {
            "topic": F.lit(topic.name),
            "partition": F.pmod(F.xxhash64("key"), F.lit(topic.partitions)).cast("int"),
            "offset": F.lit(None).cast("long"),
            "timestamp": F.lit(publish_time).cast("timestamp") if publish_time else F.current_timestamp(),
        }
    )
    rows.write.mode("append").parquet(topic.location)
