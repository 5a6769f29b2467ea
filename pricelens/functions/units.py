"""Measuring unit, weight and piece count of an offer.

A unit table lists the spellings of each unit. It serves both to read a weight
field and to find a quantity in a title, so a caller's own units work in both.
Quantities are never converted between units.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import clean, empty_as_null

PIECE = "Piece"

# Spellings of each unit; offers give volumes such as 500m in milliliters.
UNITS = {
    "Kilogram": ["kg", "kilogram", "kilograms"],
    "Gram": ["g", "gm", "gram", "grams"],
    "Milliliter": ["m", "ml", "milliliter"],
    "Liter": ["l", "liter", "liters"],
    PIECE: ["pc", "pcs", "piece"],
}

NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def quantity_text(raw_weight: Column, title: Column, units: Mapping[str, Sequence[str]] = UNITS) -> Column:
    """What the offer says about its size: the weight field, or else a number with a unit in the title."""
    spellings = "|".join(word for words in units.values() for word in words)
    in_title = F.regexp_extract(title, rf"(?i){NUMBER}\s*(?:{spellings})(?:\b|$)", 0)
    return F.coalesce(clean(raw_weight), empty_as_null(in_title))


def measures(quantity: Column, units: Mapping[str, Sequence[str]] = UNITS) -> dict[str, Column]:
    """``product_measuring_unit``, ``product_weight`` and ``product_count`` of a quantity text.

    Pieces are counted and weigh nothing; everything else is one item of that
    weight. A unit outside the table keeps its own name, and no unit means pieces.
    """
    word = empty_as_null(clean(F.lower(F.regexp_extract(quantity, "[A-Za-z]+", 0))))
    unit = F.initcap(word)
    for name, spellings in units.items():
        unit = F.when(word.isin(*spellings), F.lit(name)).otherwise(unit)
    unit = F.coalesce(unit, F.lit(PIECE))
    amount = F.regexp_extract(quantity, NUMBER, 0).try_cast("double")
    counted = unit == PIECE
    return {
        "product_measuring_unit": unit,
        "product_weight": F.when(counted, 0.0).otherwise(F.coalesce(amount, F.lit(0.0))),
        "product_count": F.when(counted, F.coalesce(amount, F.lit(1.0))).otherwise(1.0),
    }


def unit_columns(raw_weight: Column, title: Column, units: Mapping[str, Sequence[str]] = UNITS) -> dict[str, Column]:
    """The three measures of an offer from its weight field and title."""
    return measures(quantity_text(raw_weight, title, units), units)
