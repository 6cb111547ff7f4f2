"""Exact duplicates by an exchange of compressed fingerprints.

Comparing whole texts needs every text in the shuffle.  Instead, each input
partition (a *sender*) sends only the sorted fingerprints of its texts, as
Golomb-Rice codes of their gaps, to the *owners* of the fingerprint ranges.
An owner answers each sender with a bitmap of the fingerprints that another
sender has too.  Only texts that are suspected after this are shuffled and
compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bit_filter import bit_is_set, build_filter, keep_listed
from starloom.llm.storage import materialize, read_corpus

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Two texts out of 30 billion share a fingerprint of this length by chance about once in 10,000 texts.
FINGERPRINT_BITS = 48
#: An owner gets about this many fingerprints at most, 8 bytes each.
FINGERPRINTS_PER_OWNER = 1 << 22


def encode_gaps(values: np.ndarray) -> tuple[int, bytes]:
    """Golomb-Rice code of ascending integers: the number of low bits per gap, and the code.

    The gaps' low bits come first, all of the same length, then their high parts in unary.
    """
    gaps = np.diff(values.astype(np.int64), prepend=0)
    low = max(0, int(np.log2(max(1.0, float(gaps.mean())))))
    ones = np.cumsum((gaps >> low) + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1, np.uint8)
    unary[ones] = 1
    low_bits = (gaps[:, None] >> np.arange(low)) & 1
    return low, np.packbits(np.concatenate([low_bits.astype(np.uint8).ravel(), unary])).tobytes()


def decode_gaps(low: int, count: int, code: bytes) -> np.ndarray:
    """The integers that ``encode_gaps`` was given."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    high = np.diff(np.flatnonzero(bits[low * count :])[:count], prepend=-1) - 1
    gaps = (high.astype(np.int64) << low) + bits[: low * count].reshape(count, low).astype(np.int64) @ (1 << np.arange(low))
    return np.cumsum(gaps)


SENT = "sender int, owner int, rank int, alone boolean, doc_id long, digest string, low int, count int, code binary"
_SENT_ARROW = pa.schema(
    [("sender", pa.int32()), ("owner", pa.int32()), ("rank", pa.int32()), ("alone", pa.bool_()), ("doc_id", pa.int64()),
     ("digest", pa.string()), ("low", pa.int32()), ("count", pa.int32()), ("code", pa.binary())]
)


def _send(owners: int):
    """Per partition: a row for each document, and a message for each owner of its fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [b for b in batches if len(b)]
        if not kept:
            return
        sender = TaskContext.get().partitionId()
        rows = pa.Table.from_batches(kept)
        prints = rows["fingerprint"].to_numpy()
        distinct, which, times = np.unique(prints, return_inverse=True, return_counts=True)
        owner = (distinct * owners >> FINGERPRINT_BITS) if owners < 1 << 15 else distinct // -(-(1 << FINGERPRINT_BITS) // owners)
        first = np.searchsorted(owner, owner)
        n = len(prints)
        documents = {
            "sender": np.full(n, sender), "owner": owner[which], "rank": (np.arange(len(distinct)) - first)[which],
            "alone": (times == 1)[which], "doc_id": rows["doc_id"], "digest": rows["digest"],
            "low": pa.nulls(n), "count": pa.nulls(n), "code": pa.nulls(n),
        }
        yield from pa.table(documents).cast(_SENT_ARROW).to_batches(max_chunksize=10_000)
        borders = [*np.unique(first).tolist(), len(distinct)]
        messages = []
        for start, end in zip(borders, borders[1:]):
            low, code = encode_gaps(distinct[start:end])
            messages.append({"sender": sender, "owner": int(owner[start]), "low": low, "count": end - start, "code": code})
        yield pa.RecordBatch.from_pylist(messages, schema=_SENT_ARROW)

    return run


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """One owner's answers: for each sender, which of its fingerprints other senders have too."""
    values = [decode_gaps(low, count, code) for low, count, code in zip(messages["low"], messages["count"], messages["code"])]
    _, which, times = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = np.split(times[which] > 1, np.cumsum([len(v) for v in values])[:-1])
    bitmaps = [np.packbits(s, bitorder="little").tobytes() if s.any() else None for s in shared]
    return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"], "bitmap": bitmaps}).dropna()


def fingerprint(digest: Column) -> Column:
    """The first FINGERPRINT_BITS bits of a hexadecimal digest."""
    return F.conv(F.substring(digest, 1, FINGERPRINT_BITS // 4), 16, 10).cast("long")


def exact_duplicates(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by text, white-space runs counting as one space.

    Returns one row per input row: doc_id, keep_id (the smallest doc_id of its
    group), group_size, kept (whether it is the one that stays) and
    text_sha256 of the text so normalised.  A null text counts as empty.  Null
    ids come after all others: a group of nothing but null ids has a null
    keep_id, and its rows all stay.  So do rows that repeat both id and text.

    ``owners`` is the number of fingerprint ranges.  By default there are as
    many as the session has shuffle partitions, and more in a large corpus, so
    that no owner gets more than FINGERPRINTS_PER_OWNER.
    """
    if not owners:
        owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // FINGERPRINTS_PER_OWNER))
    texts = docs.select(
        F.col("doc_id").cast("long"), F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("text")
    ).withColumn("digest", F.sha2("text", 256))
    texts = texts.withColumn("fingerprint", fingerprint(F.col("digest")))
    sent = materialize(texts.select("doc_id", "digest", "fingerprint").mapInArrow(_send(owners), SENT), "fingerprints")
    documents, messages = sent.where("code is null"), sent.where("code is not null")

    answers = (
        messages.select("sender", "owner", "low", "count", "code")
        .groupBy("owner")
        .applyInPandas(_answer, "sender int, owner int, bitmap binary")
    )
    elsewhere = documents.where("alone").join(answers, ["sender", "owner"]).where(bit_is_set(F.col("bitmap"), F.col("rank")))
    suspects = documents.where("not alone").select("digest").union(elsewhere.select("digest"))
    listed = build_filter(suspects.select(fingerprint(F.col("digest")).alias("fingerprint")), "fingerprint")

    groups = (
        keep_listed(texts, "fingerprint", listed)
        .groupBy("digest", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .drop("text")
    )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return documents.join(groups, "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table."""
    return exact_duplicates(read_corpus(spark, source_dir, "documents").select("doc_id", "text"))
