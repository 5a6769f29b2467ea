"""Runnable jobs of the library, one per report or table.

Every job takes a ``SparkSession`` and the folder that holds the input tables
(``<folder>/<table>.parquet``) and returns a lazy ``DataFrame``. Jobs that must
write (streams, cache appends, warehouse builds) write under the shared folder
named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import calendar as cal
from pricelens.functions.flags import availability_word_flag
from pricelens.functions.text import (
    NULL_TOKENS, class_key_from_name_key, clean, is_null_like, name_key, normalise_label,
    to_number,
)
from pricelens.operators import imputation as im
from pricelens.operators import listing_fields as lf
from pricelens.operators import predictions as pr
from pricelens.operators.calendar import calendar_table, clock_table
from pricelens.operators.dedup import latest_per_key
from pricelens.operators.policy import attach_policy, marketplace_names, resolved_feeds
from pricelens.operators.taxonomy import Taxonomy
from pricelens.plans import category_model as cm
from pricelens.plans import metrics as mx
from pricelens.plans import quality as qa
from pricelens.plans import reports as rp
from pricelens.plans import silver as sv
from pricelens.plans import price_history as ph
from pricelens.plans.silver_table import storable, store_history, store_load, stored_loads
from pricelens.plans.warehouse import STAR_INPUTS, TABLE_INPUTS, Star, build_star, read_star, rebuild_star, star_table
from pricelens.session import lasting_location, new_output_path, written
from pricelens.sources.lasting import LastingTable
from pricelens.sources.messages import MESSAGE_SCHEMA, bronze_rows, decode_messages
from pricelens.streaming import ingest
from pricelens.streaming import listings as st
from pricelens.streaming.price_board import read_price_board, run_price_board
from pricelens.sources.holidays import holiday_calendar as build_holiday_calendar
from pricelens.sources.tables import RAW_FIELDS, Inputs, read_table


log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs.load(spark, folder)


def _taxonomy(inputs: Inputs) -> Taxonomy:
    return Taxonomy.from_tables(inputs.taxonomy_aliases, inputs.taxonomy_rules, inputs.brand_words)


# ---------------------------------------------------------------- cleaning

def null_token_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw field with null-like tokens replaced by NULL, plus both prices as numbers."""
    df = read_table(spark, folder, "listings")
    return df.select(
        "feed", "load_id", *[clean(F.col(c)).alias(c) for c in RAW_FIELDS],
        to_number(F.col("product_current_price")).alias("current_num"),
        to_number(F.col("product_old_price")).alias("old_num"),
    )


def listing_base_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Product name, URL, seller, time-zone label and marketplace flag of every row."""
    inputs = _inputs(spark, folder)
    df = attach_policy(inputs.listings, inputs.feed_policy)
    df = lf.with_base_columns(df, marketplace_names(inputs.feed_policy))
    return df.select(
        "feed", "load_id", "product_name",
        F.col("product_url_clean").alias("product_url"),
        F.col("product_seller_clean").alias("product_seller"),
        F.col("timestamp_timezone_clean").alias("timestamp_timezone"),
        "product_is_marketplace_seller",
    )


def listing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired current and old prices with discount amount, percentage and flag."""
    inputs = _inputs(spark, folder)
    df = lf.with_prices(attach_policy(inputs.listings, inputs.feed_policy))
    return df.select(
        "feed", "load_id",
        F.col("product_current_price").alias("raw_current"),
        F.col("product_old_price").alias("raw_old"),
        F.col("product_discount").alias("raw_discount"),
        F.col("current_price").cast("double").alias("product_current_price"),
        F.col("old_price").cast("double").alias("product_old_price"),
        F.col("product_discount_amount").cast("double"),
        F.col("product_discount_percentage").cast("double"),
        F.col("product_has_discount").cast("int"),
    )


def listing_availability(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 in-stock flag of every row, by its feed's availability strategy."""
    inputs = _inputs(spark, folder)
    df = lf.with_availability(lf.with_prices(attach_policy(inputs.listings, inputs.feed_policy)))
    return df.select(
        "feed", "load_id",
        F.col("product_availability").alias("raw_availability"),
        F.col("current_price").cast("double").alias("product_current_price"),
        F.col("availability_flag").cast("int").alias("product_availability"),
    )


def availability_words(spark: SparkSession, folder: str) -> DataFrame:
    """Stock flag of every distinct availability text, read as English or Arabic words."""
    df = read_table(spark, folder, "listings").select(
        F.col("product_availability").alias("raw_availability")).distinct()
    return df.withColumn("availability_flag",
                         availability_word_flag(F.col("raw_availability")).cast("int"))


def listing_media_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned image URL, RAM and storage with their has-flags."""
    inputs = _inputs(spark, folder)
    df = lf.with_media(attach_policy(inputs.listings, inputs.feed_policy))
    return df.select(
        "feed", "load_id",
        F.col("product_image_url").alias("raw_image_url"),
        F.col("image_url").alias("product_image_url"),
        F.col("product_has_image_url").cast("int"),
        F.col("ram").alias("product_ram"),
        F.col("product_has_ram").cast("int"),
        F.col("storage").alias("product_storage"),
        F.col("product_has_storage").cast("int"),
    )


def label_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical match text of every category, brand, alias and brand-word text."""
    inputs = _inputs(spark, folder)
    lst = inputs.listings
    texts = (lst.select(F.col("product_category").alias("raw_text"))
             .unionByName(lst.select(F.col("product_subcategory").alias("raw_text")))
             .unionByName(lst.select(F.col("product_brand").alias("raw_text")))
             .unionByName(inputs.taxonomy_aliases.select(F.col("alias").alias("raw_text")))
             .unionByName(inputs.brand_words.select(F.col("word").alias("raw_text")))
             .filter(F.col("raw_text").isNotNull()).distinct())
    return texts.withColumn("normalised", normalise_label(F.col("raw_text")))


def listing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical category and subcategory of every row by the five-level cascade."""
    inputs = _inputs(spark, folder)
    df = _taxonomy(inputs).with_categories(inputs.listings)
    return df.select(
        "feed", "load_id",
        F.col("product_category").alias("raw_category"),
        F.col("product_subcategory").alias("raw_subcategory"),
        "title",
        F.col("category_label").alias("product_category"),
        F.col("subcategory_label").alias("product_subcategory"),
    )


def listing_units(spark: SparkSession, folder: str) -> DataFrame:
    """Measuring unit, weight and piece count of every row."""
    df = lf.with_units(read_table(spark, folder, "listings"))
    return df.select(
        "feed", "load_id", "title", F.col("product_weight").alias("raw_weight"),
        F.col("product_measuring_unit"),
        F.col("weight_value").cast("double").alias("product_weight"),
        "product_count",
    )


def listing_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Brand of every row from its brand field, categories or title, and which source won."""
    inputs = _inputs(spark, folder)
    df = attach_policy(inputs.listings, inputs.feed_policy)
    df = _taxonomy(inputs).with_brand(df)
    return df.select(
        "feed", "load_id",
        F.col("product_brand").alias("raw_brand"),
        F.col("product_category").alias("raw_category"),
        F.col("product_subcategory").alias("raw_subcategory"),
        "title",
        F.col("brand_label").alias("product_brand"),
        "brand_source",
    )


# ---------------------------------------------------------------- time

def listing_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Scrape time of every row as Cairo wall time, with the as-of instant for bad times."""
    df = read_table(spark, folder, "listings")
    return df.select("feed", "load_id", "scraping_time",
                     cal.event_local(F.col("scraping_time")).alias("event_local"))


def holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-year holiday table from the stored holiday-service replies."""
    return build_holiday_calendar(read_table(spark, folder, "holiday_responses"))


def listing_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The 29 calendar attributes of every date on which listings were scraped."""
    lst = read_table(spark, folder, "listings")
    dates = lst.select(F.to_date(cal.event_local(F.col("scraping_time"))).alias("date"))
    return calendar_table(dates, holiday_calendar(spark, folder))


def listing_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 clock attributes of every second of the day at which listings were scraped."""
    lst = read_table(spark, folder, "listings")
    times = lst.select(cal.event_local(F.col("scraping_time")).alias("ts"))
    return clock_table(times, "ts")


# ---------------------------------------------------------------- policy and dedup

def feed_policy_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Effective policy of every registered feed and every feed that sends data."""
    return resolved_feeds(read_table(spark, folder, "feed_policy"),
                          read_table(spark, folder, "listings"),
                          read_table(spark, folder, "listing_messages"))


def listing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The latest raw listing per feed, weekly load and dedup key; keyless rows kept."""
    inputs = _inputs(spark, folder)
    df = latest_per_key(sv.prepared_listings(inputs))
    return df.select("feed", "load_id", *RAW_FIELDS)


def keyless_listing_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a usable product URL, per feed and load, beside the load's total."""
    df = read_table(spark, folder, "listings")
    return (df.groupBy("feed", "load_id")
            .agg(F.count_if(is_null_like(F.col("product_url"))).alias("keyless_rows"),
                 F.count(F.lit(1)).alias("total_rows"))
            .filter(F.col("keyless_rows") > 0))


def title_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Brand key and size-free category key of every distinct title."""
    df = read_table(spark, folder, "listings").select("title").filter(
        F.col("title").isNotNull()).distinct()
    df = df.withColumn("name_key", name_key(F.col("title")))
    return df.withColumn("class_key", class_key_from_name_key(F.col("name_key")))


# ---------------------------------------------------------------- silver and staging

def listing_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """The silver table: every feed's listings cleaned, enriched, imputed and deduplicated."""
    return sv.listing_batch_load(_inputs(spark, folder))


def staged_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows fit for the star schema, without exact repeats."""
    return sv.staged_listings(listing_batch_load(spark, folder))


def _silver_and_star(spark: SparkSession, folder: str, columns: Collection[str] | None = None) -> tuple[DataFrame, Star]:
    """Silver as a written table and the star derived from it.

    With ``columns``, silver has only these and what the star reads; no others are worked out.
    """
    silver = listing_batch_load(spark, folder)
    if columns is not None:
        silver = silver.select(*[c for c in silver.columns if c in {*columns, *STAR_INPUTS, "date"}])
    silver = written(silver, "silver")
    return silver, _derived(spark, folder, sv.fit_for_star(silver))


def _derived(spark: SparkSession, folder: str, rows: DataFrame) -> Star:
    """The star over written rows fit for it; each consumer derives only the tables it reads.

    Only the staged table drops repeated rows, so no other table waits for that shuffle.
    """
    return replace(build_star(rows, holiday_calendar(spark, folder)), staged=rows.distinct())


def _star(spark: SparkSession, folder: str, with_staged: bool = False) -> Star:
    """The star of a finished build if ``spark.pricelens.warehouse`` names its folder, else one derived anew.

    Unless ``with_staged``, a star derived anew has only those columns of the
    staged table that the other tables read; no others are worked out.
    """
    finished = spark.conf.get("spark.pricelens.warehouse", None)
    if finished:
        return read_star(spark, finished)
    rows = sv.fit_for_star(listing_batch_load(spark, folder))
    return _derived(spark, folder, written(rows if with_staged else rows.select(*STAR_INPUTS), "staged"))


def _star_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the star; if it is derived anew, only the columns that it reads are worked out."""
    finished = spark.conf.get("spark.pricelens.warehouse", None)
    if finished:
        return getattr(read_star(spark, finished), name)
    rows = sv.fit_for_star(listing_batch_load(spark, folder)).select(*TABLE_INPUTS[name])
    return star_table(name, written(rows, "staged"), holiday_calendar(spark, folder))


# ---------------------------------------------------------------- star schema

def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: latest attributes per product URL."""
    return _star_table(spark, folder, "dim_product")


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension: every seller with its marketplace flag."""
    return _star_table(spark, folder, "dim_seller")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension: one row per observed day."""
    return _star_table(spark, folder, "dim_date")


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension: one row per observed second of the day."""
    return _star_table(spark, folder, "dim_time")


def fact_product(spark: SparkSession, folder: str) -> DataFrame:
    """Price fact: one row per product, day and second."""
    return _star_table(spark, folder, "fact_product")


def _lasting(spark: SparkSession, name: str, folder: str) -> LastingTable:
    return LastingTable(spark, lasting_location(spark, name, folder))


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the staged table, four dimensions and the fact in place of the last build; reports their row counts."""
    star = rebuild_star(staged_listings(spark, folder), holiday_calendar(spark, folder), _lasting(spark, "warehouse", folder))
    out = None
    for name, table in star.tables().items():
        rows = table.agg(F.count("*").alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written")
        out = rows if out is None else out.union(rows)
    return out


def silver_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces the lasting silver table by all earlier loads, appends the newest load, and reports each load."""
    silver = listing_batch_load(spark, folder)
    newest = read_table(spark, folder, "listings").agg(F.max("load_id")).first()[0]
    table = _lasting(spark, "silver", folder)
    store_history(silver.filter(F.col("load_id") < newest), table)
    store_load(silver, table, newest)
    mode = F.when(F.col("load_id") == newest, F.lit("append")).otherwise(F.lit("overwrite"))
    return stored_loads(table.read(storable(silver).schema)).select(
        "load_id", mode.alias("write_mode"), "rows_stored", "first_date", "last_date")


# ---------------------------------------------------------------- metrics

def metric_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The six headline metrics over the whole fact."""
    return mx.metrics(_star(spark, folder))


def metrics_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per seller and marketplace flag."""
    return mx.metrics(_star(spark, folder), ["product_seller", "product_is_marketplace_seller"])


def metrics_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per category and subcategory."""
    return mx.metrics(_star(spark, folder), ["product_category", "product_subcategory"])


def metrics_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per brand."""
    return mx.metrics(_star(spark, folder), ["product_brand"])


def metrics_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics along the day spine, days without facts included."""
    return mx.metrics_by_day(_star(spark, folder))


def metrics_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly metrics along the day spine, weeks without facts included."""
    return mx.metrics_by_week(_star(spark, folder))


def metrics_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly metrics."""
    out = mx.metrics(_star(spark, folder), grain="month")
    return out.withColumnRenamed("period_start", "month_start").select("month_start", *mx.MEASURES)


def metrics_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per part of day and AM/PM."""
    return mx.metrics(_star(spark, folder), ["part_of_day", "meridiem"])


def metrics_by_calendar_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics on weekends, holidays and per season."""
    return mx.metrics(_star(spark, folder), ["is_weekend", "is_holyday", "season"])


def metrics_by_product_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics by availability, discount flag and known image, RAM and storage."""
    return mx.metrics(_star(spark, folder), ["product_availability", "product_has_discount",
                                             "product_has_image_url", "product_has_ram",
                                             "product_has_storage"])


def metrics_query(spark: SparkSession, folder: str) -> DataFrame:
    """An example metric request: weekday prices of in-stock products by category and month."""
    return mx.metrics(_star(spark, folder), ["product_category"], grain="month",
                      filters={"is_weekend": [False], "product_availability": [1]},
                      measures=["avg_product_price", "sum_of_discounts", "fact_rows"])


def distinct_products_by_seller_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products per seller and month, with fixed memory per group."""
    return rp.distinct_products_by_seller(_star(spark, folder))


def latest_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's latest observed price, discount and availability."""
    return rp.latest_price_board(_star(spark, folder))


# ---------------------------------------------------------------- price history

def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a product's price moved against its previous observation."""
    return ph.price_change_events(_star(spark, folder))


def unfounded_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Advertised discounts no cheaper than the product was in the 30 days before."""
    return ph.unfounded_discounts(_star(spark, folder))


def category_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly like-for-like price index of every category."""
    return ph.category_price_index(_star(spark, folder))


def cross_seller_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Products offered by several sellers, with the cheapest seller and the price spread."""
    return ph.cross_seller_price_comparison(_star(spark, folder))


# ---------------------------------------------------------------- checks

def _tables(spark: SparkSession, folder: str, columns: Collection[str] | None = None) -> dict[str, DataFrame]:
    """The checked tables; ``columns`` names those that are tested, if not all are."""
    silver, star = _silver_and_star(spark, folder, columns)
    return qa.checked_tables(silver, star)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every column that must be filled."""
    return qa.not_null_counts(_tables(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of identifying columns."""
    return qa.unique_key_counts(_tables(spark, folder, []))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar and clock labels outside their allowed lists."""
    return qa.accepted_value_counts(_tables(spark, folder, qa.ACCEPTED_VALUES))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the allowed inclusive ranges."""
    return qa.range_counts(_tables(spark, folder, [*qa.RANGES, "year"]))


def check_boolean_values(spark: SparkSession, folder: str) -> DataFrame:
    """Flags whose text is not an accepted boolean spelling."""
    return qa.boolean_value_counts(_tables(spark, folder, qa.FLAG_COLUMNS))


def check_nonempty_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or blank names, URLs, sellers and product keys."""
    return qa.non_empty_counts(_tables(spark, folder, qa.NON_EMPTY))


def check_nonnegative_values(spark: SparkSession, folder: str) -> DataFrame:
    """Negative prices, discounts, weights and counts."""
    return qa.non_negative_counts(_tables(spark, folder, qa.NON_NEGATIVE))


def check_url_format(spark: SparkSession, folder: str) -> DataFrame:
    """Product URLs without an http or https scheme."""
    return qa.url_format_counts(_tables(spark, folder, ["product_url"]))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys without a dimension row, and NULL keys."""
    return qa.relationship_counts(_star(spark, folder))


def check_clock_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Time-dimension rows whose AM/PM or part-of-day flags contradict each other."""
    return qa.clock_consistency(_star_table(spark, folder, "dim_time"))


def check_calendar_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Date-dimension rows whose season, quarter or weekend disagree with the date."""
    return qa.calendar_consistency(_star_table(spark, folder, "dim_date"))


def check_image_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose has-image flag disagrees with the image URL."""
    return qa.image_flag_mismatches(_star_table(spark, folder, "dim_product"))


def check_discount_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose discount flag, amount and percentage disagree."""
    return qa.discount_consistency(_star_table(spark, folder, "fact_product"))


def check_fact_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Product, day and second combinations that repeat in the fact."""
    return qa.fact_grain_repeats(_star_table(spark, folder, "fact_product"))


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the newest listing date is recent enough."""
    return qa.freshness(listing_batch_load(spark, folder))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source grains of silver against the fact's row count."""
    silver, star = _silver_and_star(spark, folder, [])
    return qa.fact_reconciliation(silver, star.fact_product)


def staged_quality_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers whose staged products fail the declared column tests."""
    return qa.staged_quality_by_seller(_star(spark, folder, with_staged=True).staged)


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every column test and data assertion with its failure count and status."""
    silver, star = _silver_and_star(spark, folder)
    return qa.quality_suite(silver, star)


def quality_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The rows behind every failed data test, stored in place of those of the run before."""
    silver, star = _silver_and_star(spark, folder)
    return _lasting(spark, "quality_failures", folder).store(qa.failing_rows(silver, star), replace=True).select(
        "table_name", "test_name", "column_name", "row_key", "failing_rows", "failing_value")


# ---------------------------------------------------------------- operational reports

def seller_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean current price and total discount per seller, straight from raw listings."""
    inputs = _inputs(spark, folder)
    df = attach_policy(inputs.listings, inputs.feed_policy)
    df = lf.with_prices(lf.with_base_columns(df, marketplace_names(inputs.feed_policy)))
    return rp.seller_price_summary(df.withColumnRenamed("product_seller", "raw_seller")
                                   .withColumnRenamed("product_seller_clean", "product_seller"))


def feed_ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and weekly load: registered, raw rows, silver rows and status."""
    inputs = _inputs(spark, folder)
    return rp.feed_ingest_status(inputs.listings, sv.listing_batch_load(inputs), inputs.feed_policy)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feed after reading, after deduplication and after staging."""
    silver = written(listing_batch_load(spark, folder), "silver")
    return rp.stage_row_counts(read_table(spark, folder, "listings"), silver, sv.staged_listings(silver))


def raw_listing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and weekly file: repeats, missing URLs, unreadable prices and times."""
    return rp.raw_listing_profile(read_table(spark, folder, "listings"))


# ---------------------------------------------------------------- imputation

def cache_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """One usable predicted value per target and lookup key of the prediction cache."""
    return im.cache_lookup_table(read_table(spark, folder, "prediction_cache"))


def _labelled(inputs: Inputs) -> DataFrame:
    """Raw listings with their cascade labels and title keys."""
    df = _taxonomy(inputs).with_labels(attach_policy(inputs.listings, inputs.feed_policy))
    return im.with_title_keys(df)


LABEL_INPUTS = ["feed", "title", "product_category", "product_subcategory", "product_brand"]


def _labelled_combinations(inputs: Inputs) -> DataFrame:
    """Distinct label inputs with their row counts (``rows``), labelled once each.

    Listings repeat the same title and fields week after week, so the regex
    cascade runs on the distinct combinations rather than on every row; the
    pre-aggregation also combines map-side, so a hot product costs one row.
    """
    combos = inputs.listings.groupBy(*LABEL_INPUTS).agg(F.count(F.lit(1)).alias("rows"))
    df = _taxonomy(inputs).with_labels(attach_policy(combos, inputs.feed_policy))
    return im.with_title_keys(df)


CASCADE_COLUMNS = {im.CATEGORY: "category_label", im.SUBCATEGORY: "subcategory_label",
                   im.BRAND: "brand_label"}


def _unseen(inputs: Inputs) -> DataFrame:
    needed = im.needed_keys(_labelled_combinations(inputs), CASCADE_COLUMNS, extra=["rows", "feed"])
    per_key = needed.groupBy("target", "cache_key").agg(
        F.min("title").alias("title"), F.sum("rows").cast("bigint").alias("missing_rows"),
        F.min("feed").alias("feed"))
    lookup = im.cache_lookup_table(inputs.prediction_cache)
    return per_key.join(lookup.select("target", "cache_key"), ["target", "cache_key"], "left_anti")


def unseen_title_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per target, title keys still missing after the cascades that the cache cannot answer."""
    return _unseen(_inputs(spark, folder)).drop("feed")


def impute_from_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing with missing targets filled from the cache, else the fallbacks."""
    inputs = _inputs(spark, folder)
    df = im.fill_from_lookup(_labelled(inputs), im.cache_lookup_table(inputs.prediction_cache),
                             CASCADE_COLUMNS)
    return df.select("feed", "load_id", "title",
                     *[F.col(f"filled_{t}").alias(t) for t in im.TARGETS])


def imputation_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing with missing targets filled from the predictors' replies, which start the cache."""
    answers = predictor_cascade_merge(spark, folder).select("input_key", "predicted_value", "target")
    path = new_output_path(spark, "prediction_cache")
    pr.append_to_cache(answers, path)
    cache = spark.read.schema(answers.schema).parquet(path)
    df = im.fill_from_lookup(_labelled(_inputs(spark, folder)), im.cache_lookup_table(cache), CASCADE_COLUMNS)
    return df.select("feed", "load_id", "title", *[F.col(f"filled_{t}").alias(t) for t in im.TARGETS])


def predictor_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen keys batched into requests of at most 50 keys of one target."""
    unseen = _unseen(_inputs(spark, folder)).select("target", "cache_key", "title")
    return pr.batch_requests(unseen, ["target"])


def model_response_items(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value pairs parsed from the raw predictor replies."""
    items = pr.reply_items(read_table(spark, folder, "model_responses"))
    return items.drop("requested_at")


def predictor_cascade_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and key, the first non-blank answer in predictor priority order."""
    return pr.cascade_merge(pr.reply_items(read_table(spark, folder, "model_responses")))


def cache_append_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """New answers the cache cannot answer yet, appended to a cache dataset split by target."""
    merged = pr.cascade_merge(pr.reply_items(read_table(spark, folder, "model_responses")))
    lookup = im.cache_lookup_table(read_table(spark, folder, "prediction_cache"))
    rows = pr.new_cache_rows(merged, lookup)
    return _lasting(spark, "appended_predictions", folder).store(rows, replace=True, by=("target",))


def cache_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction cache rewritten, one row per target and key, into a new location."""
    path = pr.compact_cache(read_table(spark, folder, "prediction_cache"),
                            new_output_path(spark, "prediction_cache_compacted"))
    return spark.read.parquet(path).select("target", "input_key", "predicted_value")


# ---------------------------------------------------------------- expected results as SQL

_NULL_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

KEYLESS_LISTING_COUNT_SQL = f"""
SELECT feed, load_id,
       count(*) FILTER (WHERE product_url IS NULL
                        OR lower(trim(product_url)) IN ({_NULL_TOKENS_SQL})) AS keyless_rows,
       count(*) AS total_rows
FROM listings
GROUP BY feed, load_id
HAVING keyless_rows > 0
"""

FEED_POLICY_RESOLVED_SQL = """
WITH names AS (
    SELECT feed FROM feed_policy
    UNION SELECT feed FROM listings
    UNION SELECT decode(key) FROM listing_messages WHERE key IS NOT NULL
)
SELECT n.feed,
       p.feed IS NOT NULL AS registered,
       coalesce(p.price_strategy, 'swap') AS price_strategy,
       coalesce(p.availability, 'price_fillna') AS availability,
       coalesce(p.image_handling, 'basic') AS image_handling,
       coalesce(p.brand_strategy, 'combine_first') AS brand_strategy,
       coalesce(p.dedup_key, 'product_url') AS dedup_key,
       coalesce(p.keep_row_seller, false) AS keep_row_seller,
       coalesce(p.scraping_utc, false) AS scraping_utc
FROM names n LEFT JOIN feed_policy p ON n.feed = p.feed
"""

AVAILABILITY_WORDS_SQL = """
WITH raw AS (SELECT DISTINCT product_availability AS raw_availability FROM listings),
t AS (SELECT raw_availability, replace(lower(trim(raw_availability)), '_', ' ') AS w FROM raw)
SELECT raw_availability,
       CASE WHEN w IN ('true', '1', 'yes', 'y', 'available', 'in stock',
                       'متوفر', 'متاح', 'موجود', 'عندنا') THEN 1
            WHEN w IN ('false', '0', 'no', 'n', 'unavailable', 'out of stock',
                       'غير متوفر', 'غير متاح', 'فير متاح', 'مش موجود', 'مش عندنا') THEN 0
            WHEN regexp_full_match(trim(w), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(w) AS INTEGER), 0)
            ELSE 0 END AS availability_flag
FROM t
"""

CACHE_COMPACTION_SQL = """
SELECT target, input_key, min(predicted_value) AS predicted_value
FROM prediction_cache
WHERE trim(input_key) <> '' AND predicted_value IS NOT NULL AND trim(predicted_value) <> ''
GROUP BY target, input_key
"""

ORACLE_SQL = {
    "keyless_listing_count": KEYLESS_LISTING_COUNT_SQL,
    "feed_policy_resolved": FEED_POLICY_RESOLVED_SQL,
    "availability_words": AVAILABILITY_WORDS_SQL,
    "cache_compaction": CACHE_COMPACTION_SQL,
}


# ---------------------------------------------------------------- messages and streams

def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored message decoded into feed, broker time, status and the 18 fields."""
    return decode_messages(read_table(spark, folder, "listing_messages"))


def _messages_glob(folder: str) -> str:
    """Stored message files as a glob, which a file stream source accepts for files."""
    return f"{folder.rstrip('/')}/listing_messages.parque[t]"


def _stream_folder(spark: SparkSession, name: str) -> str:
    return new_output_path(spark, name)


def listing_stream_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the stored messages into a checkpointed bronze table and returns it."""
    base = _stream_folder(spark, "bronze")
    messages = st.read_message_stream(spark, _messages_glob(folder))
    st.run_bronze(messages, f"{base}/table", f"{base}/checkpoint")
    return spark.read.schema(_bronze_schema(spark)).parquet(f"{base}/table")


def _bronze_schema(spark: SparkSession):
    return bronze_rows(decode_messages(spark.createDataFrame([], MESSAGE_SCHEMA))).schema


def stream_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and decodable messages per feed key over the whole message stream."""
    base = _stream_folder(spark, "feed_counts")
    messages = st.read_message_stream(spark, _messages_glob(folder))
    st.run_feed_counts(messages, read_table(spark, folder, "feed_policy"), f"{base}/table",
                       f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def listing_stream_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Streams messages to bronze, then each bronze micro-batch to silver; returns silver."""
    base = _stream_folder(spark, "stream")
    messages = st.read_message_stream(spark, _messages_glob(folder))
    st.run_bronze(messages, f"{base}/bronze", f"{base}/bronze_checkpoint")
    bronze = spark.readStream.schema(_bronze_schema(spark)).parquet(f"{base}/bronze")
    inputs = _inputs(spark, folder)
    st.run_silver(bronze, inputs, f"{base}/silver", f"{base}/silver_checkpoint")
    if spark.read.schema(_bronze_schema(spark)).parquet(f"{base}/bronze").where("seller is not null").isEmpty():
        nothing = spark.createDataFrame([], _bronze_schema(spark))
        return st.silver_from_bronze(nothing, inputs, _taxonomy(inputs), marketplace_names(inputs.feed_policy), 0).withColumn("batch_id", F.lit(0))
    return spark.read.parquet(f"{base}/silver")


def scheduled_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly run: drains the messages into bronze, rejects and silver, then rebuilds and tests the warehouse.

    Returns the new price fact. All tables last: a later run reads only messages that are new.
    """
    inputs = _inputs(spark, folder)
    taxonomy, marketplaces = _taxonomy(inputs), marketplace_names(inputs.feed_policy)

    def silver_part(decoded: DataFrame) -> DataFrame:
        named = ingest.bronze_part(decoded).where("seller <> ''").withColumnsRenamed({"seller": "feed", "datetimezone": "broker_time"})
        return sv.message_silver(named, inputs, taxonomy, marketplaces)

    bronze, rejects, silver = (_lasting(spark, f"stream_{name}", folder) for name in ("bronze", "rejects", "silver"))
    messages = st.read_message_stream(spark, _messages_glob(folder))
    ingest.run_ingest(messages, {bronze: ingest.bronze_part, rejects: ingest.rejected_part, silver: silver_part},
                      lasting_location(spark, "stream_checkpoint", folder))

    empty = decode_messages(spark.createDataFrame([], MESSAGE_SCHEMA))
    rows = silver.read(silver_part(empty).schema)
    star = rebuild_star(sv.staged_listings(rows), holiday_calendar(spark, folder), _lasting(spark, "stream_warehouse", folder))
    for check in qa.quality_suite(rows, star).where("status <> 'pass'").collect():
        log.warning("%s on %s.%s: %d failures", check.check_name, check.table_name, check.column_name, check.failures)
    return star.fact_product


def live_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the stored messages into the current price and stock state of every product."""
    base = _stream_folder(spark, "price_board")
    run_price_board(st.read_message_stream(spark, _messages_glob(folder)), read_table(spark, folder, "feed_policy"),
                    f"{base}/versions", f"{base}/checkpoint")
    return read_price_board(spark, f"{base}/versions")


# ---------------------------------------------------------------- model training

def category_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted categories for titles the cascade left unresolved, by a trained classifier.

    Its accuracy on held-out titles, and that of always predicting the most
    common label, are kept in the lasting table ``category_model_quality``.
    """
    predicted, quality = cm.train_and_predict(_labelled_combinations(_inputs(spark, folder)))
    measured = spark.range(1).select(*[F.lit(value).alias(name) for name, value in quality.items()])
    _lasting(spark, "category_model_quality", folder).store(measured, replace=True)
    return predicted


def listing_imputation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fills missing targets through the cache and a predictor; a later run asks for no answered key again.

    New answers last beside the given cache, and the listings with all values
    filled in replace those of the run before. The predictor here is the
    deterministic first-word brand guesser.
    """
    inputs = _inputs(spark, folder)
    answers = _lasting(spark, "predicted_values", folder)
    needed = im.needed_keys(_labelled_combinations(inputs), CASCADE_COLUMNS, extra=["feed"])
    result = pr.run_imputation(needed, inputs.prediction_cache, [pr.first_word_brand], answers)
    _lasting(spark, "imputed_listings", folder).store(_filled(inputs, answers), replace=True)
    return result


def _filled(inputs: Inputs, answers: LastingTable) -> DataFrame:
    """Every listing with its missing targets filled from the cache, the predictors' answers, else the fallbacks."""
    cache = inputs.prediction_cache.select("input_key", "predicted_value", "target").unionByName(answers.read(pr.CACHE_SCHEMA))
    df = im.fill_from_lookup(_labelled(inputs), im.cache_lookup_table(cache), CASCADE_COLUMNS)
    return df.select("feed", "load_id", "title", *[F.col(f"filled_{t}").alias(t) for t in im.TARGETS])


def weekly_imputation_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that each weekly load needs, finds in the lasting cache, asks for and gets, and rows left to fallbacks."""
    inputs = _inputs(spark, folder)
    counted = inputs.listings.groupBy(*LABEL_INPUTS, "load_id").agg(F.count("*").alias("rows"))
    combinations = counted.groupBy(*LABEL_INPUTS).agg(F.collect_list(F.struct("load_id", "rows")).alias("loads"))
    labelled = im.with_title_keys(_taxonomy(inputs).with_labels(attach_policy(combinations, inputs.feed_policy)))
    needs = im.needed_keys(labelled, CASCADE_COLUMNS, extra=["loads"], with_empty=True)
    needs = needs.select("target", "cache_key", F.inline("loads"))
    merged = pr.cascade_merge(pr.reply_items(read_table(spark, folder, "model_responses")))
    return pr.weekly_runs(written(needs, "weekly-needs"), inputs.prediction_cache, merged)
