"""Hourly topic traffic: batch figures add up, and the stream emits only closed windows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starloom.sources.topics import TOPIC_SCHEMA
from starloom.streaming.analytics import topic_traffic_stream, traffic_by_hour


def test_batch_traffic_adds_up(spark, sf01):
    log = spark.read.schema(TOPIC_SCHEMA).parquet(os.path.join(sf01, "mensagens.parquet"))
    traffic = traffic_by_hour(log)
    per_topic = {r["topic"]: r["n"] for r in traffic.groupBy("topic").agg(F.sum("mensagens").alias("n")).collect()}
    expected = {r["topic"]: r["count"] for r in log.groupBy("topic").count().collect()}
    assert per_topic == expected
    assert traffic.where(F.col("fim") != F.col("inicio") + F.expr("INTERVAL 1 HOUR")).count() == 0
    nulls = traffic.agg(F.sum("valores_nulos")).first()[0]
    assert nulls == log.where(F.col("value").isNull()).count()


def test_stream_emits_closed_windows_only(spark, sf01, scratch):
    table, ck = os.path.join(scratch, "traffic"), os.path.join(scratch, "ck")
    topic_traffic_stream(spark, sf01, "mensagens.parquet", table, ck, lateness="3 days")
    streamed = spark.read.parquet(table)
    log = spark.read.schema(TOPIC_SCHEMA).parquet(os.path.join(sf01, "mensagens.parquet"))
    cutoff = log.agg(F.max("timestamp")).first()[0]
    batch = traffic_by_hour(log).where(F.col("fim") <= F.lit(cutoff) - F.expr("INTERVAL 3 DAYS"))
    cols = ["inicio", "topic", "mensagens", "bytes", "nao_objeto", "valores_nulos"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0
