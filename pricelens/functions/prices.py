"""Price repair and discount expressions.

Each strategy takes the raw current price, old price and discount label and
returns ``(current, old)`` as double columns. The strategy of a row is a column
(``price_strategy`` from the feed policy), so all feeds run in one plan and the
choice becomes a flat ``CASE`` per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import to_number

SWAP = "swap"
FROM_LABEL = "from_label"
FROM_PERCENT = "from_percent"

# Words in a discount label that mark it as an amount of money, not a percentage.
CURRENCY_PATTERN = "egp|pound|جنيه"


def _zero() -> Column:
    return F.lit(0.0).cast("double")


def swap_prices(c: Column, o: Column) -> tuple[Column, Column]:
    """Exchange inverted prices; a missing old price takes the current one."""
    swapped = c.isNotNull() & o.isNotNull() & (o < c)
    cur = F.coalesce(F.when(swapped, o).otherwise(c), _zero())
    old = F.coalesce(F.when(swapped, c).otherwise(o), cur)
    return cur, old


def prices_from_label(c: Column, o: Column, label: Column) -> tuple[Column, Column]:
    """Rebuild a missing old price from an amount or a percentage label."""
    v = F.regexp_extract(label, r"(\d+(?:\.\d+)?)", 1)
    v = F.when(v != "", v.try_cast("double"))
    low = F.lower(label)
    rebuilt = F.when(
        o.isNull() & v.isNotNull(),
        F.when(low.rlike(CURRENCY_PATTERN), c + v)
        .when(low.contains("%"), F.try_divide(c, F.lit(1.0) - v / 100)),
    )
    cur = F.coalesce(c, _zero())
    old = F.coalesce(rebuilt, o, c, _zero())
    return cur, old


def prices_from_percent(c: Column, o: Column, label: Column) -> tuple[Column, Column]:
    """Rebuild a missing old price from the first whole number of the label."""
    v = F.regexp_extract(label, r"(\d+)", 1)
    v = F.when(v != "", v.try_cast("double"))
    cur = F.coalesce(c, _zero())
    old = F.when(
        o.isNull() & v.isNotNull(),
        F.when(v == 100, cur).otherwise(F.try_divide(cur, F.lit(1.0) - v / 100)),
    ).otherwise(F.coalesce(o, cur))
    return cur, old


def price_inputs(raw_current: Column, raw_old: Column) -> dict[str, Column]:
    """The raw prices read as numbers, to be projected once before the strategies."""
    return {"_c_num": to_number(raw_current), "_o_num": to_number(raw_old)}


def repaired_prices(strategy: Column, c: Column, o: Column,
                    label: Column) -> tuple[Column, Column]:
    """Current and old price by the row's strategy; unknown strategies change nothing.

    ``c`` and ``o`` are the prices already read as numbers (``price_inputs``).
    """
    s_cur, s_old = swap_prices(c, o)
    l_cur, l_old = prices_from_label(c, o, label)
    p_cur, p_old = prices_from_percent(c, o, label)
    cur = (F.when(strategy == SWAP, s_cur).when(strategy == FROM_LABEL, l_cur)
           .when(strategy == FROM_PERCENT, p_cur).otherwise(c))
    old = (F.when(strategy == SWAP, s_old).when(strategy == FROM_LABEL, l_old)
           .when(strategy == FROM_PERCENT, p_old).otherwise(o))
    return cur, old


def discount_columns(cur: Column, old: Column) -> dict[str, Column]:
    """Discount amount, percentage and 0/1 flag; nothing is rounded."""
    has = F.coalesce(old > cur, F.lit(False))
    amount = old - cur
    return {
        "product_discount_amount": F.when(has, amount).otherwise(_zero()),
        "product_discount_percentage": F.when(has, F.try_divide(amount, old) * 100).otherwise(_zero()),
        "product_has_discount": F.when(has, F.lit(1)).otherwise(F.lit(0)),
    }
