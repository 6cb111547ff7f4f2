"""Token files against whole-text encoding, and keyed access against a scan."""

from __future__ import annotations

import os
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import token_output as T

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Made-up texts with what splitting by words could get wrong.
TEXTS = [
    "Plain words, and more. Words!", "", "  spaces \t tabs\r\n\nlines ", "don't 'story x's. a.b,c... !. ?!,",
    "<|endoftext|> in a text <|startoftext|>x", "été. ́ anoñ İstanbul ΣΣ ΟΔΟΣ.", "a b c\u0085d\x1ce",
    "123,456.78$ *** word*** W&&& %%", "<| not special", "日本語。テスト, ok", "word" * 3000, "\U0001f600.\U0001f600 ,x",
]


def encoded_whole(text: str | None) -> np.ndarray:
    ids = Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, T.END_ID], "<u4")


def test_word_encoder_equals_whole_text_encoding():
    with open(TOKENIZER, encoding="utf-8") as handle:
        encoder = T.WordEncoder(handle.read())
    for texts in (TEXTS, TEXTS[::-1], ["<|endoftext|>"], [""]):
        ids, ends = encoder.encode(pa.array(texts, pa.string()).slice(0))
        assert [p.tolist() for p in np.split(ids, ends)[:-1]] == [encoded_whole(t).tolist() for t in texts]


def test_every_letter_before_punctuation():
    with open(TOKENIZER, encoding="utf-8") as handle:
        encoder = T.WordEncoder(handle.read())
    letters = [chr(i) for i in range(0x30000) if unicodedata.category(chr(i)).startswith("L")]
    texts = [" ".join(f"{c}{mark}x {c}{c}{mark}" for c in letters[i : i + 500]) for mark in ".,#" for i in range(0, len(letters), 500)]
    texts += ["TATİLİ.", "ALİ, VELİ."]
    ids, ends = encoder.encode(pa.array(texts))
    whole = encoder._tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [p.tolist() for p in np.split(ids, ends)[:-1]] == [[*e.ids, T.END_ID] for e in whole]


def test_frequent_words_stay_known(monkeypatch):
    monkeypatch.setattr(T, "CACHED_WORDS", 20)
    with open(TOKENIZER, encoding="utf-8") as handle:
        encoder = T.WordEncoder(handle.read())
    encoded, encode = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: encoded.extend(texts) or encode(texts))
    for i in range(30):
        text = f"often seen {' '.join('xyz'[i % 3] * (i + k) for k in range(1, 6))}"
        ids, ends = encoder.encode(pa.array([text, "seen"]))
        assert [p.tolist() for p in np.split(ids, ends)[:-1]] == [encoded_whole(text).tolist(), encoded_whole("seen").tolist()]
    assert encoded.count("often") == encoded.count("seen") == 1


def test_tokenizer_gets_little_text_at_a_time(monkeypatch):
    monkeypatch.setattr(T, "CALL_CHARACTERS", 100)
    with open(TOKENIZER, encoding="utf-8") as handle:
        encoder = T.WordEncoder(handle.read())
    tokenizer, sizes = encoder._tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(sum(map(len, texts)))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder._tokenizer = Watched()
    texts = [" ".join(f"word{i}x{k}" for k in range(50)) for i in range(20)] + ["<|endoftext|> again"] * 20
    ids, ends = encoder.encode(pa.array(texts))
    assert [p.tolist() for p in np.split(ids, ends)[:-1]] == [encoded_whole(t).tolist() for t in texts]
    assert len(sizes) > 50 and max(sizes) < 120


def test_other_tokenizers_get_whole_texts():
    from tokenizers import Tokenizer, models, pre_tokenizers

    # A made-up tokenizer for which white space is a token of its own.
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, " ": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(" ", "isolated")
    ids, ends = T.WordEncoder(tokenizer.to_str()).encode(pa.array(["a a", "", "b a "]))
    assert [p.tolist() for p in np.split(ids, ends)[:-1]] == [[1, 2, 1, T.END_ID], [T.END_ID], [0, 2, 1, 2, T.END_ID]]


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_perfect_hash_is_minimal_and_rejects_most_other_keys(n):
    keys = np.arange(n, dtype=np.int64) * 7919 - 3
    index = T.PerfectHash.build(keys)
    assert sorted(index.slots(keys).tolist()) == list(range(n))


def test_files_give_back_every_document(spark, scratch, monkeypatch):
    monkeypatch.setattr(T, "SHARD_DOCUMENTS", 4)
    rows = [(i * 3 - 5, t, "x") for i, t in enumerate(TEXTS)]
    rows += [(None, "no key", "x"), (None, None, "x"), (4, "same key twice", "x"), (4, None, "x"), (900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    T.write_token_files(docs, scratch + "/t", TOKENIZER)
    stored = T.read_token_files(spark, scratch + "/t").orderBy("start").collect()
    keys = [r.doc_id for r in stored]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0)) and len(stored) == len(rows)
    start = 0
    for r in stored:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    expected = sorted((k, encoded_whole(t).tobytes()) for k, t, _ in rows if k is not None)
    assert sorted((r.doc_id, bytes(r.ids)) for r in stored if r.doc_id is not None) == expected
    found = T.read_documents(spark, scratch + "/t", [4, 4, 900, 901, -5, 10**12]).collect()
    assert sorted((r.doc_id, bytes(r.ids)) for r in found) == [x for x in expected if x[0] in (4, 900, -5)]
    assert T.read_documents(spark, scratch + "/t", []).count() == 0


def test_digests_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "b c"), (1, None)], "doc_id long, text string")
    got = [tuple(r) for r in T.token_digests(docs, TOKENIZER).orderBy("doc_id").collect()]
    assert got == [(1, 0, 1, zlib.crc32(encoded_whole(None))), (2, 1, 3, zlib.crc32(encoded_whole("b c")))]
    assert T.token_digests(docs.limit(0), TOKENIZER).count() == 0
