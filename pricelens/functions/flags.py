"""Stock, image, RAM and storage flags as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import empty_as_null

STOCK_STRING = "stock_string"
PRICE_POSITIVE = "price_positive"
PRICE_FILLNA = "price_fillna"
STOCK_WORDS = "stock_words"

# Substrings that the stock_string strategy reads as "in stock".
STOCK_SUBSTRINGS = ["in_stock", "true", "1", "available"]

# Spellings that a boolean cast accepts.
BOOLEAN_TRUE = ["t", "true", "y", "yes", "1"]
BOOLEAN_FALSE = ["f", "false", "n", "no", "0"]

# Availability words, English and Arabic, read after trimming, lower-casing and
# reading "_" as a space.
AVAILABLE_WORDS = ["true", "1", "yes", "y", "available", "in stock",
                   "متوفر", "متاح", "موجود", "عندنا"]
UNAVAILABLE_WORDS = ["false", "0", "no", "n", "unavailable", "out of stock",
                     "غير متوفر", "غير متاح", "فير متاح", "مش موجود", "مش عندنا"]


def _flag(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def stock_string_flag(raw: Column) -> Column:
    low = F.lower(raw)
    hit = F.lit(False)
    for s in STOCK_SUBSTRINGS:
        hit = hit | low.contains(s)
    return _flag(hit)


def price_positive_flag(current: Column) -> Column:
    return _flag(current > 0)


def price_fillna_flag(raw: Column, current: Column) -> Column:
    t = F.lower(F.trim(raw))
    return (F.when(t.isin(*BOOLEAN_TRUE), F.lit(1))
            .when(t.isin(*BOOLEAN_FALSE), F.lit(0))
            .otherwise(price_positive_flag(current)))


def availability_word_flag(raw: Column) -> Column:
    """0/1 stock flag from English or Arabic words; other text read as an integer."""
    t = F.regexp_replace(F.lower(F.trim(raw)), "_", " ")
    as_int = F.when(F.trim(t).rlike(r"^[+-]?[0-9]+$"), F.trim(t).try_cast("int"))
    return (F.when(t.isin(*AVAILABLE_WORDS), F.lit(1))
            .when(t.isin(*UNAVAILABLE_WORDS), F.lit(0))
            .otherwise(F.coalesce(as_int, F.lit(0))))


def availability_flag(strategy: Column, raw: Column, current: Column) -> Column:
    """In-stock flag by the feed's strategy; unknown strategies act as price_fillna."""
    return (F.when(strategy == STOCK_STRING, stock_string_flag(raw))
            .when(strategy == PRICE_POSITIVE, price_positive_flag(current))
            .when(strategy == STOCK_WORDS, availability_word_flag(raw))
            .otherwise(price_fillna_flag(raw, current)))


PLACEHOLDER = "placeholder"
UNKNOWN_IMAGE = "unknown"
MISSING_IMAGE = "missing_url"


def image_columns(policy: Column, raw: Column) -> dict[str, Column]:
    """Cleaned image URL and its flag; a flag of 0 always comes with missing_url."""
    e = empty_as_null(raw)
    kept = (F.when((policy == PLACEHOLDER) & F.lower(e).contains("placeholder"), F.lit(None))
            .when((policy == UNKNOWN_IMAGE) & (e == "unknown"), F.lit(None))
            .otherwise(e))
    flag = _flag(kept.isNotNull() & (kept != "N/A"))
    return {
        "product_has_image_url": flag,
        "product_image_url": F.when(flag == 1, kept).otherwise(F.lit(MISSING_IMAGE)),
    }


def spec_columns(raw: Column, name: str) -> dict[str, Column]:
    """Spec text (RAM or storage) with its has-flag; missing text becomes unknown."""
    e = empty_as_null(raw)
    return {
        name: F.coalesce(e, F.lit("unknown")),
        f"product_has_{name.removeprefix('product_')}": _flag(e.isNotNull() & (F.lower(e) != "unknown")),
    }
