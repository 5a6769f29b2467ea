"""Column expressions for the messy text of scraped listings.

Every function maps a ``Column`` to a ``Column`` and uses only built-in Spark
expressions, so it stays inside whole-stage code generation and behaves the same
with ANSI mode on or off and in any session time zone.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that scrapers write instead of leaving a field empty. They are compared
# after trimming and lower-casing.
NULL_TOKENS = [
    "", "nan", "none", "null", "na", "n/a", "n\\a", "undefined", "unknown",
    "not available", "n.a", "-", "--",
]

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent, with surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# Written out, not as ranges: Java finds listed characters with a single table lookup.
LETTERS = string.ascii_lowercase + string.digits


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_like(c: Column | str) -> Column:
    """True when the text is NULL or one of the null-like tokens."""
    c = col_of(c)
    return c.isNull() | F.lower(F.trim(c)).isin(*NULL_TOKENS)


def clean(c: Column | str) -> Column:
    """NULL for null-like text, otherwise the text exactly as it was."""
    c = col_of(c)
    return F.when(~is_null_like(c), c)


def empty_as_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def to_number(c: Column | str) -> Column:
    """Cleaned text read as a double; anything but a plain decimal number is NULL."""
    c = clean(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def normalise_label(c: Column | str) -> Column:
    """Canonical match text for categories, brands, aliases and brand words.

    Lower-cases, unifies ampersands and plus signs, turns separators and every
    character other than ASCII letters, digits, ``&`` and ``'`` into spaces, and
    collapses white space. Null-like or empty results are NULL, so all-Arabic
    text and ``N/A`` give NULL.
    """
    c = col_of(c)
    t = _only(F.replace(_unmarked(c), F.lit("&"), F.lit(" & ")), LETTERS + "&'")
    return F.when(~is_null_like(c) & ~is_null_like(t), t)


def _unmarked(c: Column) -> Column:
    """Trimmed lower-case text with ampersand entities and plus signs spelled out."""
    t = F.lower(F.trim(c))
    t = F.when(t.contains("&amp;"), F.regexp_replace(t, "&amp;(amp;)?", "&")).otherwise(t)
    return F.replace(t, F.lit("+"), F.lit(" plus "))


def _only(c: Column, characters: str) -> Column:
    """The text with all but the given characters turned into single spaces."""
    return F.trim(F.regexp_replace(c, f"[^{characters}]+", " "))


def title_case(c: Column | str) -> Column:
    """First letter of every space-separated word upper-cased, the rest lower."""
    return F.initcap(col_of(c))


def name_key(c: Column | str) -> Column:
    """Key under which brand predictions of a title are stored; empty for NULL.

    Arabic letters (U+0600 to U+06FF) count, so Arabic titles keep distinct keys.
    """
    return F.coalesce(_only(_unmarked(col_of(c)), LETTERS + "_&'\\x{0600}-\\x{06FF}"), F.lit(""))


# Words that state a size when they follow a number, and a pack when they precede one.
SIZE_UNITS = ("kg", "g", "gm", "ml", "l", "m", "cm", "mm", "inch", "oz")
PACK_WORDS = ("pack", "set", "bundle", "box")


def class_key_from_name_key(key: Column | str, size_units: Sequence[str] = SIZE_UNITS,
                            pack_words: Sequence[str] = PACK_WORDS) -> Column:
    """A name key without sizes, pack counts and numbers, shared by all variants of a product.

    A key that consists of nothing else stays as it is.
    """
    key = col_of(key)
    number = r"[0-9]+(\.[0-9]+)?"
    # Looking for a digit first spares most places the slower search for a word's edge.
    variable_parts = (
        rf"(?=[0-9])\b({number}\s*({'|'.join(size_units)}))\b",
        rf"\b(({'|'.join(pack_words)})\s*(of)?\s*[0-9]+)\b",
        rf"(?=[0-9])\b({number})\b",
    )
    product = key
    for part in variable_parts:
        product = F.regexp_replace(product, part, " ")
    return F.coalesce(empty_as_null(F.trim(F.regexp_replace(product, r"\s+", " "))), key)


def class_key(c: Column | str) -> Column:
    return class_key_from_name_key(name_key(c))


def leading_token(normalised: Column | str) -> Column:
    """Leading run of a-z, 0-9 and ' of normalised text, if two or more long."""
    tok = F.regexp_extract(col_of(normalised), f"^([{LETTERS}']+)", 1)
    return F.when((F.length(tok) >= 2) & ~is_null_like(tok), tok)
