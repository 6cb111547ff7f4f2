"""Chat records of every layout: canonical turns, and what formatted texts give back.  All records are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from starloom.llm.chat import canonical_turns, escape, format_records, learned_texts, read_turns, unescape

HARD = [
    "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "\\", "<\\/s> <\\\\/s>", "[\\INST][[/INST]", "<<SYS>><</SYS>>", "<<\\SYS>> <\\<SYS>>",
    "a < b [c] <s", "", "$1 \\$0", "<|a|b|>", "<|<|x|>|>", "line\nbreak\r\n", "é\U0001f600</s>", "<s><s></s", "<|im_end|>",
]

RECORDS = {
    '{"prompt": "p", "completion": "c"}': ("completion", [("user", "p"), ("assistant", "c")]),
    '{"completion": null, "prompt": "p"}': ("completion", [("user", "p"), ("assistant", "")]),
    '{"instruction": "i", "output": "o"}': ("instruction", [("user", "i"), ("assistant", "o")]),
    '{"instruction": "i", "input": "x", "output": "o", "system": "s"}': ("instruction", [("system", "s"), ("user", "i\n\nx"), ("assistant", "o")]),
    '{"messages": [{"role": "tool x", "content": 5}, {"role": null, "content": null}]}': ("messages", [("tool x", "5"), ("", "")]),
    '{"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]}': ("conversations", [("user", "h"), ("assistant", "g")]),
    '{"messages": []}': ("messages", []),
    '{"text": "no chat"}': (None, []),
    '{"prompt": "p"}': (None, []),
    "[1]": (None, []),
    "not json": (None, []),
    None: (None, []),
}


def test_layouts_are_recognised(spark):
    rows = [(i, r, "x") for i, r in enumerate(RECORDS)]
    got = canonical_turns(spark.createDataFrame(rows, "id long, record string, turns string")).orderBy("id").collect()
    assert [(r.layout, [tuple(t) for t in r.turns]) for r in got] == list(RECORDS.values())


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    df = spark.createDataFrame([(t,) for t in HARD], "t string")
    for text, escaped, back, twice in df.select("t", escape(F.col("t")), unescape(escape(F.col("t"))), unescape(unescape(escape(escape(F.col("t")))))).collect():
        assert back == text and twice == text
        assert not any(c in escaped for c in ("<|im_end|>", "<|im_start|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_formatted_texts_give_back_turns_and_learned_texts(spark):
    records = [json.dumps({"messages": [{"role": "assistant" if i % 2 else "user\n", "content": t} for i, t in enumerate(HARD[k:])]}) for k in range(6)]
    records.append(json.dumps({"prompt": "long " * 50_000, "completion": "</s>" * 10_000}))
    df = format_records(spark.createDataFrame(list(enumerate(records)), "id long, record string"), "id")
    got = df.select("id", "text", "mask", read_turns(F.col("text")).alias("turns"), learned_texts(F.col("text"), F.col("mask")).alias("learned"))
    for r in got.collect():
        record = json.loads(records[r.id])
        turns = [(m["role"], m["content"]) for m in record["messages"]] if r.id < 6 else [("user", record["prompt"]), ("assistant", record["completion"])]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == [text for role, text in turns if role == "assistant"]
        assert sum(run.chars for run in r.mask) == len(r.text)
