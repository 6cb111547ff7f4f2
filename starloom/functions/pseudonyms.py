"""Name pseudonyms as built-in column expressions (no Python UDF).

Every method returns null for null input and returns empty or
white-space-only text unchanged; other names are stripped of Unicode white
space first and split into tokens at runs of it.  These labels are unsalted
and some keep real name tokens, so they are pseudonyms, not anonymous data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import as_column, is_blank, split_ws, strip_ws

# 2**96, 2**64 and 2**32 modulo 10,000: the weights that reduce a 128-bit
# number written as four 32-bit digits h0..h3 modulo 10,000.
_BUCKET_WEIGHTS = (336, 1616, 7296, 1)


def md5_bucket(stripped: Column, modulus_digits: int = 4) -> Column:
    """The 128-bit MD5 digest of the UTF-8 text, as an unsigned integer, mod 10,000.

    ``conv`` cannot take all 32 hex digits at once, so the digest is cut into
    four 8-digit parts and combined with the weights above.
    """
    if modulus_digits != 4:
        raise ValueError("only a 10,000 bucket is supported")
    digest = F.md5(stripped)
    total = None
    for i, weight in enumerate(_BUCKET_WEIGHTS):
        part = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        term = part * F.lit(weight)
        total = term if total is None else total + term
    return F.pmod(total, F.lit(10000))


def bucket_label(stripped: Column, prefix: str) -> Column:
    """``prefix`` + the four-digit zero-padded MD5 bucket."""
    return F.concat(F.lit(prefix), F.lpad(md5_bucket(stripped).cast("string"), 4, "0"))


def _guarded(name: Column | str, method: Callable[[Column], Column]) -> Column:
    raw = as_column(name)
    return F.when(raw.isNull() | is_blank(raw), raw).otherwise(method(strip_ws(raw)))


def _hash(s: Column) -> Column:
    return F.substring(F.sha2(s, 256), 1, 16)


def _mask(s: Column) -> Column:
    tokens = split_ws(s)
    n = F.size(tokens)
    length = F.length(s)
    single = F.when(
        length <= 2, F.concat(F.substring(s, 1, 1), F.lit("*"))
    ).otherwise(F.concat(F.substring(s, 1, 1), F.repeat(F.lit("*"), length - 2), F.substring(s, -1, 1)))
    masked = F.transform(
        tokens,
        lambda t, i: F.when(
            (i > 0) & (i < n - 1) & (F.length(t) > 3), t
        ).otherwise(F.concat(F.substring(t, 1, 1), F.lit("***"))),
    )
    return F.when(n == 1, single).otherwise(F.array_join(masked, " "))


def _initials(s: Column) -> Column:
    return F.array_join(F.transform(split_ws(s), lambda t: F.concat(F.substring(t, 1, 1), F.lit("."))), " ")


def _generic(s: Column) -> Column:
    return bucket_label(s, "Vendedor_")


def _role_alias(s: Column) -> Column:
    tokens = split_ws(s)
    n = F.size(tokens)
    candidates = F.when(n == 2, F.slice(tokens, 2, 1)).when(n >= 3, F.slice(tokens, 2, n - 2)).otherwise(
        F.array().cast("array<string>")
    )
    chosen = F.try_element_at(F.filter(candidates, lambda t: F.length(t) > 2), F.lit(1))
    return F.when(chosen.isNotNull(), F.concat(F.lit("VENDEDOR "), chosen)).otherwise(bucket_label(s, "VENDEDOR_"))


def name_hash(name: Column | str) -> Column:
    """First 16 lower-case hex digits of the SHA-256 of the stripped name."""
    return _guarded(name, _hash)


def name_mask(name: Column | str) -> Column:
    """One token: first and last character kept, inner ones starred (1-2 characters: first + '*').

    Several tokens: each becomes its first character + '***', except middle
    tokens longer than 3 characters, which stay whole.
    """
    return _guarded(name, _mask)


def name_initials(name: Column | str) -> Column:
    """Each token's first character and a dot, joined by single spaces."""
    return _guarded(name, _initials)


def name_generic(name: Column | str) -> Column:
    """``Vendedor_`` + the four-digit MD5 bucket of the stripped name."""
    return _guarded(name, _generic)


def name_role_alias(name: Column | str) -> Column:
    """``VENDEDOR `` + the first candidate token longer than 2 characters.

    Candidates are the second token of a two-token name, or the middle tokens
    of a longer one; with none, ``VENDEDOR_`` + the MD5 bucket.
    """
    return _guarded(name, _role_alias)


METHODS: dict[str, Callable[[Column | str], Column]] = {
    "hash": name_hash,
    "mask": name_mask,
    "initials": name_initials,
    "generic": name_generic,
    "vendedor": name_role_alias,
}
