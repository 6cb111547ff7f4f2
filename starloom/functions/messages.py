"""Message codecs as column expressions: JSON encoding, typed decoding, keyed lines.

Decoding parses each value once into a ``VARIANT`` (``try_parse_json``),
then checks the JSON type of every field with ``schema_of_variant`` before
extracting it.  That catches what a schema-driven ``from_json`` lets
through (a number where text is expected is silently converted) and gives
each rejected message a reason, all in JVM expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import as_column

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")

ZONE_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)$"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?" + ZONE_SUFFIX[:-1] + "?$"
SPACE_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
PLAIN_DATE = r"^\d{4}-\d{2}-\d{2}$"
BR_DATE = r"^\d{2}/\d{2}/\d{4}$"
BR_DATETIME = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
EPOCH_SECONDS = r"^\d+$"
#: Seconds of the years 1 to 9999; other numbers, such as an epoch in microseconds, are no time in seconds.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


# --- encoding -------------------------------------------------------------------------


def to_json_object(fields: Mapping[str, Column | str]) -> Column:
    """A JSON object text of ``fields`` in order; null fields are written as ``null``."""
    cols = [(as_column(v) if not isinstance(v, str) else F.col(v)).alias(k) for k, v in fields.items()]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def wall_clock_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus a fraction when there is one."""
    return as_column(ts).cast("timestamp_ntz").cast("string")


# --- decoding -------------------------------------------------------------------------


def utf8(c: Column | str) -> Column:
    """Bytes read as UTF-8 text; null stays null.

    A message cut inside a multi-byte character is not valid UTF-8; its
    invalid sequences become U+FFFD instead of failing the whole batch.
    """
    return F.make_valid_utf8(as_column(c).cast("string"))


def parse_json(text: Column | str) -> Column:
    """The text as a VARIANT; null for invalid JSON or null text.

    Spark's parser stops after the first value and ignores what follows, such
    as a second object.  Text is therefore read as the only element of a list
    and as the only field of an object: what closes one of them early cannot
    close the other.
    """
    text = as_column(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(whole & F.variant_get(listed, "$[1]", "variant").isNull(), F.variant_get(listed, "$[0]", "variant"))


def json_kind(v: Column) -> Column:
    """Leading JSON type word of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN, VOID."""
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


def field(v: Column, path: str) -> Column:
    """A field of a VARIANT object as a VARIANT (SQL null when the field is absent)."""
    return F.variant_get(v, f"$.{path}", "variant")


def field_present(v: Column, path: str) -> Column:
    """The field exists and is not JSON null."""
    f = field(v, path)
    return f.isNotNull() & (json_kind(f) != "VOID")


def is_object(v: Column) -> Column:
    """True when the VARIANT is a JSON object (false for null)."""
    return F.coalesce(json_kind(v) == "OBJECT", F.lit(False))


def integer_field(v: Column, path: str) -> tuple[Column, Column]:
    """(value as long, ok) — ok is false when present but not a JSON integer."""
    f = field(v, path)
    present = field_present(v, path)
    ok = ~present | json_kind(f).isin(*INTEGER_KINDS)
    return F.when(present & ok, F.try_variant_get(v, f"$.{path}", "bigint")), ok


def string_field(v: Column, path: str) -> tuple[Column, Column]:
    """(value as text, ok) — ok is false when present but not a JSON string."""
    f = field(v, path)
    present = field_present(v, path)
    ok = ~present | (json_kind(f) == "STRING")
    return F.when(present & ok, F.try_variant_get(v, f"$.{path}", "string")), ok


def decimal_field(v: Column, path: str, precision: int = 10, scale: int = 4) -> tuple[Column, Column]:
    """(value as decimal, ok) — ok is false when present but not a number that fits."""
    f = field(v, path)
    present = field_present(v, path)
    kind = json_kind(f)
    numeric = kind.isin(*INTEGER_KINDS, "DECIMAL", "DOUBLE", "FLOAT")
    value = F.try_variant_get(v, f"$.{path}", f"decimal({precision},{scale})")
    ok = ~present | (numeric & value.isNotNull())
    return F.when(present & ok, value), ok


def text_field(v: Column, path: str) -> Column:
    """A present field rendered as text (strings unquoted, numbers as written)."""
    return F.when(field_present(v, path), F.try_variant_get(v, f"$.{path}", "string"))


def parse_datetime_lenient(raw: Column, kind: Column, zone: str = "America/Sao_Paulo") -> Column:
    """An instant from several layouts; anything else gives null.

    Accepted: epoch seconds (a JSON integer or digit string),
    ``yyyy-MM-dd HH:mm:ss``, ISO 8601 ``yyyy-MM-ddTHH:mm:ss`` with optional
    fraction and zone, ``yyyy-MM-dd`` (midnight), ``dd/MM/yyyy`` and
    ``dd/MM/yyyy HH:mm:ss``.  Layouts without a zone are wall-clock times in
    ``zone``.  ``kind`` is the JSON type word of the raw value.
    """

    epoch = kind.isin(*INTEGER_KINDS) | ((kind == "STRING") & raw.rlike(EPOCH_SECONDS))
    seconds = raw.try_cast("long")
    # Brazilian dates in ISO order, and midnight for layouts without a time.
    iso = F.regexp_replace(raw, r"^(\d{2})/(\d{2})/(\d{4})", "$3-$2-$1")
    wall = F.when(iso.rlike(PLAIN_DATE), F.concat(iso, F.lit(" 00:00:00"))).otherwise(iso)
    known = reduce(or_, (raw.rlike(p) for p in (ISO_DATETIME, SPACE_DATETIME, PLAIN_DATE, BR_DATETIME, BR_DATE)))
    # The zone is part of the text, so the session's own zone and its clock changes play no role.
    zoned = F.when(raw.rlike(ISO_DATETIME) & raw.rlike(ZONE_SUFFIX), raw).otherwise(F.concat(wall, F.lit(f" {zone}")))
    return F.when(epoch, F.when(seconds.between(*EPOCH_RANGE), F.timestamp_seconds(seconds))).when(
        (kind == "STRING") & known, zoned.try_cast("timestamp")
    )


def split_keyed_line(line: Column | str, separator: str = ":", keyed: bool = True) -> tuple[Column, Column]:
    """(key, value) of a console line split at the first ``separator``.

    A line without the separator, or any line when not ``keyed``, gives a
    null key and the whole line as value.  Nothing is trimmed.
    """
    text = as_column(line)
    if not keyed:
        return F.lit(None).cast("string"), text
    pos = F.instr(text, separator)
    has = pos > 0
    key = F.when(has, F.substring(text, F.lit(1), pos - 1))
    value = F.when(has, F.substr(text, pos + len(separator))).otherwise(text)
    return key, value
