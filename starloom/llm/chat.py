"""Chat records of different layouts as canonical turns, and as text for training.

Collections of conversations come as prompt and completion, as instructions,
or as lists of messages under various names.  The layout of a record is
recognised by a fingerprint: a hash of its nested field paths.  It selects a
mapping, which is an expression, that turns the record into turns.

The text format marks every turn.  Control strings inside a text get a
backslash after their first character, or one more if they have some, so no
text can pretend to end its turn, and taking one backslash away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"

#: For each layout: the nested field paths that records of it have, names in alphabetical order and a list's in
#: brackets, and the record's turns as an SQL expression over the record ``r``.
LAYOUTS: dict[str, tuple[tuple[str, ...], str]] = {
    "completion": (
        ("completion,prompt",),
        "array(struct('user', variant_get(r, '$.prompt', 'string')), struct('assistant', variant_get(r, '$.completion', 'string')))",
    ),
    "instruction": (
        ("instruction,output", "input,instruction,output", "instruction,output,system", "input,instruction,output,system"),
        "filter(array(struct('system', variant_get(r, '$.system', 'string')),"
        " struct('user', concat_ws('\\n\\n', variant_get(r, '$.instruction', 'string'), variant_get(r, '$.input', 'string'))),"
        " struct('assistant', variant_get(r, '$.output', 'string'))), t -> t.col1 != 'system' or t.col2 is not null)",
    ),
    "messages": (
        ("messages[content,role]", "messages[]"),
        "variant_get(r, '$.messages', 'array<struct<role:string,content:string>>')",
    ),
    "conversations": (
        ("conversations[from,value]", "conversations[]"),
        "transform(variant_get(r, '$.conversations', 'array<struct<from:string,value:string>>'),"
        " m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end, m.value))",
    ),
}

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat formats, without their first character.
_AFTER_ANGLE = r"\|[^|<>\\]*\|>|/?s>|<\\*/?SYS>>"
_AFTER_BRACKET = r"/?INST\]"


def field_paths(record: Column) -> Column:
    """The nested field names of a JSON value, without types, such as ``messages[content,role]``."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": ([A-Z_]+)(\(\d+,\d+\))?(?=[,>])", "")
    paths = F.regexp_replace(paths, r": ARRAY<(?:VOID|OBJECT<([^<>]*)>)>", "[$1]")
    return F.replace(F.regexp_extract(paths, "^OBJECT<(.*)>$", 1), F.lit(", "), F.lit(","))


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add columns layout and turns, read from the JSON texts in column ``record``; columns of these names are replaced.

    A turn has a role and a text; null ones become empty.  Records of an
    unknown layout, records that are no JSON objects, and nulls have a null
    layout and no turns.  An empty list of messages has no turns either.
    """
    parsed = records.select(F.struct(*[records[c] for c in records.columns]).alias("row"), F.try_parse_json(record).alias("r"))
    parsed = parsed.withColumn("fingerprint", F.xxhash64(field_paths(F.col("r"))))
    layout, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for name, (paths, expression) in LAYOUTS.items():
        fits = F.col("fingerprint").isin([F.xxhash64(F.lit(p)) for p in paths])
        layout = F.when(fits, F.lit(name)).otherwise(layout)
        turns = F.when(fits, F.expr(expression).cast(TURNS)).otherwise(turns)
    plain = F.transform(
        turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    )
    kept = [F.col("row")[c].alias(c) for c in records.columns if c not in ("layout", "turns")]
    return parsed.select(*kept, layout.alias("layout"), plain.alias("turns"))


def escape(text: Column) -> Column:
    """Make control strings in a text harmless.

    A control string is left alone but for a backslash after its first character.
    """
    return F.regexp_replace(text, rf"<(?=\\*(?:{_AFTER_ANGLE}))|\[(?=\\*(?:{_AFTER_BRACKET}))", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"(<)\\(?=\\*(?:{_AFTER_ANGLE}))|(\[)\\(?=\\*(?:{_AFTER_BRACKET}))", "$1$2")


def format_turns(turns: Column, learned_role: str = "assistant") -> tuple[Column, Column]:
    """The training text of a conversation, and its loss mask.

    The mask cuts the text into runs: each has a number of characters and says
    whether the model learns them.  It learns the texts of ``learned_role``,
    without the marks around them.
    """
    parts = F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("text"),
            (t["role"] == learned_role).alias("learned"),
        ),
    )
    text = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["text"], F.lit(TURN_END))), "")

    def run(chars: Column, learned: Column) -> Column:
        return F.struct(chars.alias("chars"), learned.alias("learned"))

    no = F.lit(False)
    mask = F.flatten(
        F.transform(
            parts,
            lambda p: F.array(run(F.length(p["head"]), no), run(F.length(p["text"]), p["learned"]), run(F.lit(len(TURN_END)), no)),
        )
    )
    return text, mask


def read_turns(text: Column) -> Column:
    """The turns of a training text that ``format_turns`` made."""
    marked = F.filter(F.split(text, F.lit(TURN_END.replace("|", r"\|"))), lambda part: part != "")
    return F.transform(
        marked,
        lambda part: F.struct(
            F.url_decode(F.regexp_extract(part, r"^<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
            unescape(F.regexp_replace(part, r"^<\|im_start\|>[^\n]*\n", "")).alias("text"),
        ),
    )


def learned_texts(text: Column, mask: Column) -> Column:
    """The runs of a training text that its mask marks as learned, unescaped, in order."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))
    cut = F.aggregate(
        mask,
        start,
        lambda done, run: F.struct(
            (done["at"] + run["chars"]).alias("at"),
            F.when(run["learned"], F.array_append(done["texts"], F.substring(text, done["at"], run["chars"]))).otherwise(done["texts"]).alias("texts"),
        ),
        lambda done: done["texts"],
    )
    return F.transform(cut, unescape)


def format_records(records: DataFrame, key: str, record: str = "record") -> DataFrame:
    """Format chat records of any known layout for training: ``key``, layout, text and mask.  See ``canonical_turns``."""
    turns = canonical_turns(records.select(key, record), record)
    text, mask = format_turns(F.col("turns"))
    return turns.select(key, "layout", text.alias("text"), mask.alias("mask"))


def describe_formatted(formatted: DataFrame, key: str) -> DataFrame:
    """What formatted conversations say when they are read back.

    Returns ``key``, n_turns, turns_sha256 (of role, line break, text, line
    break for each turn), loss_chars and loss_sha256 (of all learned texts in
    a row) and formatted_chars.
    """
    read = formatted.select(
        key, "text", read_turns(F.col("text")).alias("turns"), F.array_join(learned_texts(F.col("text"), F.col("mask")), "").alias("learned")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
