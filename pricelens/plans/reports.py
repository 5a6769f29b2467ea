"""Operational reports over raw listings, silver and the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import calendar as cal
from pricelens.functions.text import is_null_like, to_number
from pricelens.operators.listing_fields import with_prices
from pricelens.plans.warehouse import Star
from pricelens.sources.tables import RAW_FIELDS

# log2 of the HyperLogLog register count: about 0.8% relative standard error,
# 16 KiB per group at most, and exact counts while a group is small.
HLL_LG_K = 14


def distinct_products_by_seller(star: Star, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct products per seller and month from mergeable HLL sketches.

    Sketches are built per (seller key, month) with map-side merging, so every
    group costs a fixed amount of memory however many products it holds.
    """
    month = F.trunc(cal.date_from_id(F.col("date_id")), "month")
    sketches = (star.fact_product
                .groupBy("seller_sk", month.alias("month_start"))
                .agg(F.hll_sketch_agg(F.col("product_sk"), lg_k).alias("_sketch")))
    sellers = star.dim_seller.select("seller_sk", "product_seller")
    return (sketches.join(sellers, "seller_sk", "inner")
            .select("product_seller", "month_start",
                    F.hll_sketch_estimate("_sketch").cast("double").alias("approx_products")))


def latest_price_board(star: Star) -> DataFrame:
    """Per product, the fact row with the greatest date and time, with name and seller."""
    latest = (star.fact_product
              .groupBy("product_sk")
              .agg(F.max(F.struct("date_id", "time_id", "seller_sk", "product_current_price",
                                  "product_old_price", "product_discount_percentage",
                                  "product_availability")).alias("_w"))
              .select("product_sk", "_w.*"))
    names = star.dim_product.select("product_sk", "product_name")
    sellers = star.dim_seller.select("seller_sk", "product_seller")
    out = (latest.join(names, "product_sk", "left")
           .join(sellers, "seller_sk", "left"))
    return out.select("product_sk", "product_name", "product_seller", "date_id", "time_id",
                      "product_current_price", "product_old_price",
                      "product_discount_percentage", "product_availability")


def seller_price_summary(priced: DataFrame) -> DataFrame:
    """Rows, mean current price and total discount per seller.

    ``priced`` carries ``product_seller``, ``current_price`` and
    ``product_discount_amount`` (see ``operators.listing_fields.with_prices``).
    """
    return (priced.groupBy("product_seller")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg("current_price").alias("avg_current_price"),
                 F.sum("product_discount_amount").alias("total_discount")))


def feed_ingest_status(listings: DataFrame, silver: DataFrame, policy: DataFrame) -> DataFrame:
    """Per feed and load: registered, raw rows, silver rows and a load status."""
    raw = listings.groupBy("feed", "load_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    loaded = silver.groupBy("feed", "load_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    registered = policy.select("feed").distinct().withColumn("registered", F.lit(True))
    out = (raw.join(loaded, ["feed", "load_id"], "left")
           .join(registered, "feed", "left"))
    silver_rows = F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "feed", "load_id", F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.col("raw_rows").cast("bigint"), silver_rows.alias("silver_rows"),
        F.when(silver_rows > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"))


STAGES = ["read", "deduplicated", "staged"]


def stage_row_counts(listings: DataFrame, deduplicated: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows per feed after reading, deduplication and staging; empty stages count 0."""
    counts = (listings.groupBy("feed").agg(F.count(F.lit(1)).alias("read"))
              .join(deduplicated.groupBy("feed").agg(F.count(F.lit(1)).alias("deduplicated")),
                    "feed", "left")
              .join(staged.groupBy("feed").agg(F.count(F.lit(1)).alias("staged")), "feed", "left"))
    stack = ", ".join(f"'{s}', coalesce(`{s}`, 0)" for s in STAGES)
    return counts.selectExpr("feed", f"stack({len(STAGES)}, {stack}) AS (stage, rows)").select(
        "feed", "stage", F.col("rows").cast("bigint"))


def raw_listing_profile(listings: DataFrame, as_of: dt.datetime = cal.AS_OF) -> DataFrame:
    """Per feed and load: rows, exact repeats, missing URLs, unreadable prices and times.

    Identical rows are first collapsed with their multiplicity (hashing on the
    whole row spreads any hot key), then the profile sums the multiplicities.
    """
    distinct_rows = listings.groupBy("feed", "load_id", *RAW_FIELDS).agg(
        F.count(F.lit(1)).alias("_n"))
    utc = cal.parsed_utc(F.col("scraping_time"))
    n = F.col("_n")
    bad_price = ~is_null_like(F.col("product_current_price")) & to_number(
        F.col("product_current_price")).isNull()

    def times(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    return (distinct_rows.groupBy("feed", "load_id")
            .agg(F.sum(n).alias("rows"),
                 (F.sum(n) - F.count(F.lit(1))).alias("exact_repeats"),
                 times(is_null_like(F.col("product_url"))).alias("keyless"),
                 times(bad_price).alias("bad_current_price"),
                 times(utc.isNull()).alias("unreadable_time"),
                 times(utc > cal.as_of_literal(as_of)).alias("future_time"))
            .select("feed", "load_id",
                    *[F.col(c).cast("bigint") for c in ("rows", "exact_repeats", "keyless",
                                                         "bad_current_price", "unreadable_time",
                                                         "future_time")]))


def price_summary_from_raw(listings: DataFrame) -> DataFrame:
    """Seller summary of listings that carry a seller and raw price texts.

    ``listings`` has ``product_seller``, ``product_current_price``,
    ``product_old_price`` and optionally ``product_discount`` and
    ``price_strategy`` (default ``swap``). Prices are repaired as in silver.
    """
    if "price_strategy" not in listings.columns:
        listings = listings.withColumn("price_strategy", F.lit("swap"))
    if "product_discount" not in listings.columns:
        listings = listings.withColumn("product_discount", F.lit(None).cast("string"))
    return seller_price_summary(with_prices(listings))
