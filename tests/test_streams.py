"""Streams: upserts, rejects, documents, change capture, batch splits, restarts and replays."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.topics import Topic
from starloom.streaming import landing

T0 = datetime(2025, 6, 1, tzinfo=timezone.utc)
ARROW_SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
    ]
)


def write_topic_file(folder: str, name: str, topic: str, messages: list[tuple]) -> None:
    """Write (key, value, partition, offset) messages as one file of a file topic."""
    os.makedirs(folder, exist_ok=True)
    rows = {
        "key": [None if k is None else k.encode() for k, _, _, _ in messages],
        "value": [v if v is None or isinstance(v, bytes) else v.encode() for _, v, _, _ in messages],
        "topic": [topic] * len(messages),
        "partition": [p for _, _, p, _ in messages],
        "offset": [o for _, _, _, o in messages],
        "timestamp": [T0 + timedelta(minutes=o) for _, _, _, o in messages],
    }
    pq.write_table(pa.table(rows, schema=ARROW_SCHEMA), os.path.join(folder, f"{name}.parquet"))


def clock_from(start: datetime):
    state = {"t": start}

    def tick():
        state["t"] += timedelta(seconds=1)
        return state["t"]

    return tick


def test_documents_keep_repeats_and_skip_non_objects(spark, scratch):
    # Made-up documents; the same message is delivered twice.
    folder = os.path.join(scratch, "topic")
    doc = '{"sku":1,"tags":["a"],"estoque":{"loja":1}}'
    write_topic_file(folder, "a", "docs", [("SKU-1", doc, 0, 0), ("SKU-1", doc, 0, 1), ("2", "not json", 0, 2), ("3", None, 0, 3)])
    work = os.path.join(scratch, "w")
    store = os.path.join(work, "docs")
    landing.document_sink(spark, Topic("docs", folder), store, os.path.join(work, "skipped"), os.path.join(work, "ck"))
    landing.document_sink(spark, Topic("docs", folder), store, os.path.join(work, "skipped"), os.path.join(work, "ck"))
    docs = landing.read_documents(spark, store).collect()
    assert sorted((r["key"], r["document"]) for r in docs) == [("SKU-1", doc), ("SKU-1", doc)]


def test_append_stream_restart_adds_no_duplicates(spark, scratch):
    folder = os.path.join(scratch, "topic")
    write_topic_file(folder, "a", "t", [("1", "um", 0, 0), ("1", "um", 0, 1), ("x", "sem id", 0, 2)])
    work = os.path.join(scratch, "w")
    table, ck = os.path.join(work, "t"), os.path.join(work, "ck")
    landing.append_stream(spark, Topic("t", folder), table, ck)
    landing.append_stream(spark, Topic("t", folder), table, ck)
    write_topic_file(folder, "b", "t", [("2", "dois", 0, 3)])
    landing.append_stream(spark, Topic("t", folder), table, ck)
    rows = sorted(tuple(r) for r in spark.read.parquet(table).select("id", "mensagem").collect())
    assert rows == [(1, "um"), (1, "um"), (2, "dois")]
