"""Text expressions: Unicode white-space stripping, tokenising, descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space removed from text ends and used to split name tokens:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000 (29 characters).  Plain ``trim`` only
# removes spaces, and the regex class ``\s`` misses most of these.
WHITESPACE_CODEPOINTS = (
    list(range(0x0009, 0x000D + 1))
    + list(range(0x001C, 0x0020 + 1))
    + [0x0085, 0x00A0, 0x1680]
    + list(range(0x2000, 0x200A + 1))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# The same set as a Java regex character class.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{c:04x}}}" for c in WHITESPACE_CODEPOINTS) + "]"


def as_column(c: Column | str) -> Column:
    """A column given by name or as an expression."""
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(as_column(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or white space only (null for null)."""
    return F.length(strip_ws(c)) == 0


def split_ws(c: Column | str) -> Column:
    """Tokens of already-stripped text, split at runs of white space."""
    return F.split(as_column(c), WHITESPACE_CLASS + "+")


def fill_text(c: Column | str) -> Column:
    """Null text becomes the empty string."""
    return F.coalesce(as_column(c), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Null text becomes '' and white space is stripped from both ends."""
    return strip_ws(fill_text(c))


def concat_description(product: Column | str, colour: Column | str, size: Column | str) -> Column:
    """``product + ' ' + colour + ' ' + size`` with missing colour or size as ''.

    A null product gives null.  The gaps of missing parts stay, so a missing
    colour leaves two spaces (``concat_ws`` would drop them).
    """
    return F.concat(as_column(product), F.lit(" "), fill_text(colour), F.lit(" "), fill_text(size))
