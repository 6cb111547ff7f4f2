"""Token-id files with keyed access.

A corpus is encoded once and stored as *shards*: rows that each hold the ids
of a run of documents as raw little-endian 32-bit integers, in ascending
``doc_id`` order.  Every shard carries a minimal perfect hash over its
documents' keys.  The hash gives each key its own slot, and the slot holds a
fingerprint of the key and the document's position, so a document is found
in constant time without searching or decoding its neighbours.

The hash is built in levels: a level is a bit array in which every key that
does not collide sets its bit; the others go on to the next level.  A key's
slot is the number of bits set before its own.

Shards are Parquet rows, so any Hadoop file system can hold them, Spark's
commit protocol discards the output of lost tasks, and the key range of each
shard is in the column statistics.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.storage import read_corpus
from starloom.session import new_work_dir

END_ID = 2
#: A shard is closed once it holds this many ids (4 MB) or documents.  A longer document has a shard of its own.
SHARD_IDS = 1 << 20
SHARD_DOCUMENTS = 1 << 16

#: Words, and ids in all of them, that a Python process remembers (about 30 MB).
CACHED_WORDS, CACHED_IDS = 400_000, 4_000_000
#: Bytes of text encoded at a time.
SLICE_BYTES = 2 << 20
#: Characters given to the tokenizer at a time.  What it returns takes many times the memory of the ids in it.
CALL_CHARACTERS = 1 << 17
#: Where a word may be cut.  Some other letters turn into a letter and a mark, which then belongs to the punctuation.
LETTER_AND_MARK = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,!*&%$#])"
SAMPLE = "Two  Words, and\tMORE.\nThe end! 50% of it&, a.b\r\n ÉTÉ* x"

SHARD_SCHEMA = (
    "part int, shard int, first_key long, last_key long, start_in_part long, n_documents int, n_ids long, "
    "n_null_keys int, keys binary, ends binary, levels array<long>, bits binary, fingerprints binary, "
    "positions binary, payload binary"
)
_ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
_SHARD_ARROW = pa.schema([(c.split()[0], _ARROW_TYPES[c.split()[1]]) for c in SHARD_SCHEMA.split(", ")])


def mix64(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers, one function per seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: n keys take the slots 0 to n-1."""

    def __init__(self, levels: Sequence[int], words: np.ndarray):
        self.levels = list(levels)
        self.words = words
        counts = np.bitwise_count(words).astype(np.int64)
        self._before = np.concatenate([[0], np.cumsum(counts)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, words = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            place = (mix64(keys, len(levels) + 1) % np.uint64(size)).astype(np.int64)
            taken = np.bincount(place, minlength=size)
            words.append(np.packbits(taken == 1, bitorder="little").view("<u8"))
            levels.append(size)
            keys = keys[taken[place] > 1]
        return cls(levels, np.concatenate(words) if words else np.zeros(0, "<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 for keys that certainly are not in the set."""
        found = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for number, size in enumerate(self.levels, start=1):
            place = (mix64(keys[left], number) % np.uint64(size)).astype(np.int64) + base
            word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self._before[place >> 6] + below)[hit]
            left, base = left[~hit], base + size
        return found


def fingerprints_of(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys, 0xF1) >> np.uint64(32)).astype("<u4")


class WordEncoder:
    """Encodes texts word by word, so that a repeated word is looked up and not encoded again.

    This suits tokenizers that drop white space before they split a text, so
    that no token spans two words, and that start a token at a punctuation mark
    after a letter.  Other tokenizers are recognised by a sample, and get whole
    texts.  So do texts that may hold a special token's string.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Ids of all known words lie in one array; a word's number leads to where they start and end.  Number 0 is
        # the end of a text, and the words follow in their order.  An Arrow array holds them in far less memory than
        # Python strings would take.
        self._words = pa.array([], pa.string())
        self._flat, self._ends = np.array([END_ID], "<u4"), np.array([0, 1], np.int64)
        self._uses = np.zeros(1, np.int64)
        whole = self._ids([SAMPLE])[0]
        self._by_word = np.array_equal(self._ids(re.sub(LETTER_AND_MARK, r"\1 \2", SAMPLE).split())[0], whole)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        call = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))) // CALL_CHARACTERS
        borders = [0, *(np.flatnonzero(np.diff(call)) + 1).tolist(), len(texts)]
        ids, counts = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for start, end in zip(borders, borders[1:]):
            pieces = [e.ids for e in self._tokenizer.encode_batch_fast(texts[start:end], add_special_tokens=False)]
            counts.append(np.fromiter(map(len, pieces), np.int64, len(pieces)))
            ids.append(np.fromiter(chain.from_iterable(pieces), "<u4", int(counts[-1].sum())))
        return np.concatenate(ids), np.concatenate(counts)

    def _forget_rare(self) -> None:
        """Keep the words that most slices used, up to half of what may be remembered."""
        counts = np.diff(self._ends)
        order = np.argsort(-self._uses[1:], kind="stable")[: CACHED_WORDS // 2] + 1
        kept = np.sort(np.append(0, order[np.cumsum(counts[order]) <= CACHED_IDS // 2]))
        self._words = self._words.take(pa.array(kept[1:] - 1))
        self._flat, self._ends = self._ids_of(kept)
        self._uses = self._uses[kept] // 2

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The words' numbers, 0 for unknown ones."""
        return pc.fill_null(pc.index_in(words, self._words), -1).to_numpy().astype(np.int64) + 1

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """The numbers of distinct words; new ones are encoded."""
        numbers = self._look_up(words)
        if len(self._ends) - 1 + np.count_nonzero(numbers == 0) > CACHED_WORDS or self._ends[-1] > CACHED_IDS:
            self._forget_rare()
            numbers = self._look_up(words)
        places = np.flatnonzero(numbers == 0)
        new = words.take(pa.array(places))
        numbers[places] = np.arange(len(self._words), len(self._words) + len(new)) + 1
        self._words = pa.concat_arrays([self._words, new])
        self._append(new.to_pylist())
        self._uses = np.append(self._uses, np.zeros(len(new), np.int64))
        self._uses[numbers] += 1
        return numbers

    def _append(self, texts: list[str]) -> None:
        if texts:
            ids, counts = self._ids(texts)
            self._flat = np.concatenate([self._flat[: self._ends[-1]], ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence of words in one array, and the borders between the words in it."""
        counts = np.diff(self._ends)[numbers]
        borders = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(self._ends[numbers] - borders[:-1], counts)
        places += np.arange(borders[-1])
        return self._flat[places], borders

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, an end id after each text, and the position after each text's end id."""
        if not self._by_word:
            ids, counts = self._ids(texts.to_pylist())
            ends = np.cumsum(counts)
            return np.insert(ids, ends, END_ID), ends + np.arange(1, len(ends) + 1)
        whole = pc.match_substring(texts, "<|")
        spaced = pc.replace_substring_regex(texts, LETTER_AND_MARK, r"\1 \2")
        for space in "\n\t\r":
            spaced = pc.replace_substring(spaced, space, " ")
        split = pc.split_pattern(pc.if_else(whole, "", spaced), " ")
        words = split.flatten().dictionary_encode()
        numbers, known = self._numbers_of(words.dictionary.cast(pa.string())), len(self._words) + 1
        # A text that is encoded whole is one word of its own; it has one (empty) word so far.
        wholes = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        self._append(texts.take(pa.array(wholes)).to_pylist())
        word_of = numbers[words.indices.to_numpy()]
        firsts = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
        word_of[firsts[wholes]] = known + np.arange(len(wholes))
        ids, borders = self._ids_of(np.insert(word_of, firsts[1:], 0))
        self._flat, self._ends = self._flat[: self._ends[known]], self._ends[: known + 1]
        return ids, borders[firsts[1:] + np.arange(1, len(firsts))]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, so that a task also knows the words of the tasks before it."""
    return WordEncoder(tokenizer_json)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about SLICE_BYTES of text each, one row at least."""
    sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in zip(borders, borders[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _shard_row(part: int, shard: int, start: int, keys: list, sizes: np.ndarray, payload: np.ndarray) -> dict:
    """One shard; ``keys`` are in ascending order, nulls first."""
    nulls = sum(k is None for k in keys)
    known = np.array(keys[nulls:], "<i8")
    distinct, first = np.unique(known, return_index=True)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    fingerprints, positions = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    fingerprints[slots], positions[slots] = fingerprints_of(distinct), first + nulls
    return {
        "part": part, "shard": shard, "first_key": int(known[0]) if len(known) else None,
        "last_key": int(known[-1]) if len(known) else None, "start_in_part": start, "n_documents": len(keys),
        "n_ids": len(payload), "n_null_keys": nulls, "keys": known.tobytes(),
        "ends": np.cumsum(sizes).astype("<u8").tobytes(), "levels": index.levels, "bits": index.words.tobytes(),
        "fingerprints": fingerprints.tobytes(), "positions": positions.tobytes(), "payload": payload.tobytes(),
    }


def _write_shards(tokenizer_json):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_json.value), TaskContext.get().partitionId()
        shard, start = 0, 0
        keys, sizes, payloads, held = [], [], [], 0

        def close():
            nonlocal shard, start, keys, sizes, payloads, held
            row = _shard_row(part, shard, start, keys, np.array(sizes, np.int64), np.concatenate(payloads))
            shard, start, keys, sizes, payloads, held = shard + 1, start + row["n_ids"], [], [], [], 0
            return pa.RecordBatch.from_pylist([row], schema=_SHARD_ARROW)

        for batch in batches:
            for piece in _slices(batch):
                ids, ends = encoder.encode(piece.column(1))
                begin = 0
                for key, end in zip(piece.column(0).to_pylist(), ends.tolist()):
                    keys.append(key)
                    sizes.append(end - begin)
                    payloads.append(ids[begin:end])
                    held, begin = held + end - begin, end
                    if held >= SHARD_IDS or len(keys) >= SHARD_DOCUMENTS:
                        yield close()
                # Arrow would keep what the slice took, also while the process waits for other work.
                pa.default_memory_pool().release_unused()
        if keys:
            yield close()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` of every row and write shards in ascending ``key`` order to the new folder ``path``.

    Each document's ids are followed by END_ID.  A null text counts as empty
    and has only the end id.  Rows with a null key come first; they are read by
    scans, not by key.  Rows that share a key keep their own entries, ordered
    by text.  Other columns are ignored.  An empty table gives no shards.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as handle:
        tokenizer_json = spark.sparkContext.broadcast(handle.read())
    rows = docs.select(F.col(key).cast("long").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    ordered = rows.repartitionByRange("k", F.xxhash64("t")).sortWithinPartitions("k", F.xxhash64("t"))
    ordered.mapInArrow(_write_shards(tokenizer_json), SHARD_SCHEMA).write.parquet(f"{path}/shards")


def _rows_of(shards: pa.RecordBatch) -> Iterator[dict]:
    """One shard after another, as a batch of them can be large."""
    for i in range(len(shards)):
        yield shards.slice(i, 1).to_pylist()[0]


def _documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in _rows_of(batch):
            keys, ends = np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["ends"], "<u8").astype(np.int64)
            nulls, payload, starts = row["n_null_keys"], row["payload"], ends - np.diff(ends, prepend=0)
            at = _positions(row, keys)
            repeats = np.arange(len(keys)) - np.searchsorted(keys, keys)
            order = np.concatenate([np.arange(nulls), at + repeats]).astype(np.int64)
            ids = [payload[4 * s : 4 * e] for s, e in zip(starts[order].tolist(), ends[order].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None] * nulls + keys.tolist(), pa.int64()),
                    pa.array(starts[order] + row["start_in_part"] + row["part_start"], pa.int64()),
                    pa.array((ends - starts)[order], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def _positions(shard: dict, keys: np.ndarray) -> np.ndarray:
    """Position of each key's first document in a shard by its index, or -1 where the fingerprint differs."""
    stored, positions = np.frombuffer(shard["fingerprints"], "<u4"), np.frombuffer(shard["positions"], "<u4")
    slots = PerfectHash(shard["levels"], np.frombuffer(shard["bits"], "<u8")).slots(keys)
    known = slots >= 0
    known[known] = stored[slots[known]] == fingerprints_of(keys[known])
    return np.where(known, positions[np.where(known, slots, 0)].astype(np.int64) if len(positions) else -1, -1)


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    # One row per written partition, a few bytes each.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    return shards.join(F.broadcast(starts), "part")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens and its ids as bytes."""
    return _with_starts(spark, path).mapInArrow(_documents_of, "doc_id long, start long, n_tokens long, ids binary")


def read_documents(spark: SparkSession, path: str, keys: Sequence[int]) -> DataFrame:
    """The stored documents with the given keys, through the index: doc_id and ids as bytes.

    Only shards whose key range covers a key are read.  Keys without a
    document give no row; a key with several documents gives one row for each.
    """
    wanted = sorted(set(keys))
    covers = F.exists(F.array(*map(F.lit, wanted)).cast("array<long>"), lambda k: k.between(F.col("first_key"), F.col("last_key")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows_of(batch):
                stored, ends = np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["ends"], "<u8").tolist()
                found = []
                for key, at in zip(wanted, _positions(row, np.array(wanted, "<i8")).tolist()):
                    while 0 <= at < row["n_documents"] and stored[at - row["n_null_keys"]] == key:
                        found.append((key, row["payload"][4 * (ends[at - 1] if at else 0) : 4 * ends[at]]))
                        at += 1
                yield pa.RecordBatch.from_pylist([{"doc_id": k, "ids": v} for k, v in found], schema=out)

    out = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    if wanted:  # reaches the scan's column statistics
        shards = shards.where((F.col("first_key") <= wanted[-1]) & (F.col("last_key") >= wanted[0]))
    return shards.where(covers).mapInArrow(look_up, "doc_id long, ids binary")


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write token files for ``docs``, read them back and describe every document in them.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32, the CRC-32 of the id bytes.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, described per document."""
    return token_digests(read_corpus(spark, source_dir, "documents"))
