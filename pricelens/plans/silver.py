"""Raw listings to the silver table: one lazy plan for every feed at once.

Order of work:

1. attach the feed policy (broadcast, one row per feed) and read the scrape time;
2. keep the latest row per feed, weekly load and dedup key (the only shuffle of
   the raw rows; keyless rows pass through);
3. derive prices, availability, media flags, units, categories and brand with
   row-wise expressions;
4. fill missing categories and brand from the prediction cache;
5. add the calendar (holidays by broadcast join) and clock attributes;
6. project the 70 silver columns plus ``feed`` and ``load_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import calendar as cal
from pricelens.operators import listing_fields as lf
from pricelens.operators.calendar import with_calendar, with_clock
from pricelens.operators.dedup import latest_per_key
from pricelens.operators.imputation import (
    BRAND, CATEGORY, SUBCATEGORY, cache_lookup_table, fill_from_lookup, with_title_keys,
)
from pricelens.operators.policy import attach_policy, marketplace_names
from pricelens.operators.taxonomy import Taxonomy
from pricelens.sources.holidays import holiday_calendar
from pricelens.sources.tables import Inputs

PRODUCT_COLUMNS = [
    "product_name", "product_url", "product_image_url", "product_seller", "product_category",
    "product_subcategory", "product_brand", "product_ram", "product_storage",
    "product_measuring_unit", "timestamp_timezone", "product_current_price",
    "product_old_price", "product_discount_amount", "product_discount_percentage",
    "product_weight", "product_count", "product_has_discount", "product_availability",
    "product_has_image_url", "product_has_ram", "product_has_storage",
    "product_is_marketplace_seller",
]
SILVER_COLUMNS = PRODUCT_COLUMNS + cal.CALENDAR_ORDER + cal.CLOCK_ORDER


def prepared_listings(inputs: Inputs, as_of: dt.datetime = cal.AS_OF) -> DataFrame:
    """Raw listings with their feed's resolved policy and the local scrape time."""
    df = attach_policy(inputs.listings, inputs.feed_policy)
    return df.withColumn("event_local", cal.event_local(F.col("scraping_time"), as_of))


def enriched(df: DataFrame, marketplaces: list[str]) -> DataFrame:
    """Row-wise derived columns of prepared listings; no shuffle."""
    df = lf.with_base_columns(df, marketplaces)
    df = lf.with_prices(df)
    df = lf.with_availability(df)
    df = lf.with_media(df)
    return lf.with_units(df)


def imputed(df: DataFrame, cache: DataFrame) -> DataFrame:
    """Fills missing targets from the prediction cache, else the fixed fallbacks."""
    df = with_title_keys(df)
    values = {CATEGORY: "category_label", SUBCATEGORY: "subcategory_label", BRAND: "brand_label"}
    return fill_from_lookup(df, cache_lookup_table(cache), values)


def listing_batch_load(inputs: Inputs, as_of: dt.datetime = cal.AS_OF,
                       taxonomy: Taxonomy | None = None,
                       marketplaces: list[str] | None = None) -> DataFrame:
    """The silver table: ``feed``, ``load_id`` and the 70 silver columns.

    ``taxonomy`` and ``marketplaces`` may be passed in when the plan is built
    repeatedly over the same configuration, as for each streaming micro-batch.
    """
    if taxonomy is None:
        taxonomy = Taxonomy.from_tables(inputs.taxonomy_aliases, inputs.taxonomy_rules,
                                        inputs.brand_words)
    if marketplaces is None:
        marketplaces = marketplace_names(inputs.feed_policy)
    # Only raw fields go through the dedup sort and shuffle. All other columns
    # are worked out for the rows that stay, and only if someone reads them.
    df = enriched(latest_per_key(prepared_listings(inputs, as_of)), marketplaces)
    return finished(df, inputs, taxonomy, ["feed", "load_id"])


def message_silver(messages: DataFrame, inputs: Inputs, taxonomy: Taxonomy, marketplaces: list[str]) -> DataFrame:
    """Silver rows of decoded messages that name a feed: one each, none dropped as a repeat.

    ``messages`` has ``feed``, ``broker_time`` and the raw fields. A scrape time
    that is missing, unreadable or later than its message counts as the
    message's time.
    """
    df = attach_policy(messages, inputs.feed_policy)
    df = df.withColumn("event_local", cal.event_local(F.col("scraping_time"), cal.utc_of(F.col("broker_time"))))
    return finished(enriched(df, marketplaces), inputs, taxonomy, ["feed"])


def finished(df: DataFrame, inputs: Inputs, taxonomy: Taxonomy, keys: list[str]) -> DataFrame:
    """``keys`` and the 70 silver columns of enriched listings: labels, calendar and clock added."""
    df = taxonomy.with_labels(df)
    df = imputed(df, inputs.prediction_cache)
    df = df.withColumn("_date", F.to_date(F.col("event_local")))
    df = with_calendar(df, "_date", holiday_calendar(inputs.holiday_responses))
    df = with_clock(df, "event_local")
    return df.select(
        *keys,
        F.col("product_name"),
        F.col("product_url_clean").alias("product_url"),
        F.col("image_url").alias("product_image_url"),
        F.col("product_seller_clean").alias("product_seller"),
        F.col(f"filled_{CATEGORY}").alias("product_category"),
        F.col(f"filled_{SUBCATEGORY}").alias("product_subcategory"),
        F.col(f"filled_{BRAND}").alias("product_brand"),
        F.col("ram").alias("product_ram"),
        F.col("storage").alias("product_storage"),
        "product_measuring_unit",
        F.col("timestamp_timezone_clean").alias("timestamp_timezone"),
        F.col("current_price").cast("double").alias("product_current_price"),
        F.col("old_price").cast("double").alias("product_old_price"),
        F.col("product_discount_amount").cast("double"),
        F.col("product_discount_percentage").cast("double"),
        F.col("weight_value").cast("double").alias("product_weight"),
        F.col("product_count").cast("double"),
        F.col("product_has_discount").cast("int"),
        F.col("availability_flag").cast("int").alias("product_availability"),
        F.col("product_has_image_url").cast("int"),
        F.col("product_has_ram").cast("int"),
        F.col("product_has_storage").cast("int"),
        "product_is_marketplace_seller",
        *[F.col(c) for c in cal.CALENDAR_ORDER],
        *[F.col(c) for c in cal.CLOCK_ORDER],
    )


def staged_listings(silver: DataFrame, as_of: dt.datetime = cal.AS_OF) -> DataFrame:
    """Silver rows fit for the star schema, without exact repeats."""
    return fit_for_star(silver, as_of).distinct()


def fit_for_star(silver: DataFrame, as_of: dt.datetime = cal.AS_OF) -> DataFrame:
    """Silver rows fit for the star schema. Repeats may stay: its tables keep one row per key.

    A row needs a product name, a seller and a category or subcategory. Dates
    after the as-of day are capped to it (the calendar keys are kept).
    """
    cap = F.lit(as_of.date())
    return (silver
            .filter(F.col("product_name").isNotNull() & F.col("product_seller").isNotNull()
                    & (F.col("product_category").isNotNull() | F.col("product_subcategory").isNotNull()))
            .withColumn("date", F.when(F.col("date") > cap, cap).otherwise(F.col("date")))
            .drop("load_id"))
