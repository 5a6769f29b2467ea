"""Row-wise steps that turn raw listing fields into typed silver columns.

Each step takes a DataFrame that already carries the resolved policy columns
(see ``operators.policy.attach_policy``) and adds columns. None of them
shuffles: the policy decides per row through ``CASE`` expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import calendar as cal
from pricelens.functions import flags, prices, units
from pricelens.functions.text import clean

UNKNOWN_PRODUCT = "unknown_product"
UNKNOWN_SELLER = "unknown_seller"
UNKNOWN = "unknown"


def with_base_columns(df: DataFrame, marketplaces: list[str]) -> DataFrame:
    """Product name, URL, seller, time-zone label and the marketplace flag.

    Feeds that keep the row's seller (marketplaces) name their vendors;
    every other feed is its own seller.
    """
    seller = F.when(F.col("keep_row_seller"),
                    F.coalesce(clean("product_seller"), F.lit(UNKNOWN_SELLER))
                    ).otherwise(F.col("feed"))
    df = df.withColumns({
        "product_name": F.coalesce(clean("title"), F.lit(UNKNOWN_PRODUCT)),
        "product_url_clean": F.coalesce(clean("product_url"), F.lit(UNKNOWN)),
        "product_seller_clean": seller,
        "timestamp_timezone_clean": F.coalesce(clean("timestamp_timezone"), F.lit(UNKNOWN)),
    })
    flag = (F.col("product_seller_clean").isin(*marketplaces) if marketplaces
            else F.lit(False))
    return df.withColumn("product_is_marketplace_seller", flag)


def with_prices(df: DataFrame) -> DataFrame:
    """Adds ``current_price``, ``old_price`` and the three discount columns."""
    df = df.withColumns(prices.price_inputs(F.col("product_current_price"),
                                            F.col("product_old_price")))
    cur, old = prices.repaired_prices(F.col("price_strategy"), F.col("_c_num"), F.col("_o_num"),
                                      F.col("product_discount"))
    df = df.withColumns({"current_price": cur, "old_price": old}).drop("_c_num", "_o_num")
    return df.withColumns(prices.discount_columns(F.col("current_price"), F.col("old_price")))


def with_availability(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "availability_flag",
        flags.availability_flag(F.col("availability"), F.col("product_availability"),
                                F.col("current_price")))


def with_media(df: DataFrame) -> DataFrame:
    cols = flags.image_columns(F.col("image_handling"), F.col("product_image_url"))
    cols = {"image_url": cols["product_image_url"],
            "product_has_image_url": cols["product_has_image_url"]}
    cols.update(flags.spec_columns(F.col("product_ram"), "ram"))
    cols.update(flags.spec_columns(F.col("product_storage"), "storage"))
    return df.withColumns(cols)


def with_units(df: DataFrame) -> DataFrame:
    """Adds ``product_measuring_unit``, ``weight_value`` and ``product_count``."""
    df = df.withColumn("_qty", units.quantity_text(F.col("product_weight"), F.col("title")))
    cols = units.measures(F.col("_qty"))
    cols["weight_value"] = cols.pop("product_weight")
    return df.withColumns(cols).drop("_qty")


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_local", cal.event_local(F.col("scraping_time")))
