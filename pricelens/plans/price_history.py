"""How prices move over time and between sellers, from the star schema.

All reports leave out prices that are not above 0 (unreadable ones) and the
product with the stand-in URL ``unknown``, which gathers all listings without a
URL. Facts are first aggregated per product and period, so windows over one
product hold at most one row per day, week or month, however hot it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.calendar import date_from_id
from pricelens.functions.text import name_key
from pricelens.plans.reports import latest_price_board
from pricelens.plans.warehouse import Star, md5_hex

UNKNOWN_URL = "unknown"
UNKNOWN_NAME = "unknown_product"


def priced_facts(star: Star) -> DataFrame:
    """Facts of known products with a readable price, with their ``day``."""
    return (star.fact_product
            .filter((F.col("product_current_price") > 0)
                    & (F.col("product_sk") != md5_hex(F.lit(UNKNOWN_URL))))
            .withColumn("day", date_from_id(F.col("date_id"))))


def price_change_events(star: Star) -> DataFrame:
    """Weeks in which a product's last price differs from that of its previous week with a price."""
    weekly = (priced_facts(star)
              .groupBy("product_sk", F.to_date(F.trunc("day", "week")).alias("week_start"))
              .agg(F.max_by("product_current_price", F.struct("date_id", "time_id")).alias("current_price")))
    earlier = Window.partitionBy("product_sk").orderBy("week_start")
    moved = (weekly
             .withColumn("previous_week_start", F.lag("week_start").over(earlier))
             .withColumn("previous_price", F.lag("current_price").over(earlier))
             .filter(F.col("current_price") != F.col("previous_price"))
             .withColumn("change_amount", F.col("current_price") - F.col("previous_price")))
    return (moved.join(star.dim_product.select("product_sk", "product_name"), "product_sk", "left")
            .select("product_sk", "week_start", "product_name", "previous_week_start", "previous_price",
                    "current_price", "change_amount",
                    (F.col("change_amount") / F.col("previous_price") * 100).alias("change_percentage")))


def unfounded_discounts(star: Star, days: int = 30) -> DataFrame:
    """Discounted offers that cost no less than the product did in the ``days`` days before."""
    facts = priced_facts(star)
    before = Window.partitionBy("product_sk").orderBy("day_number").rangeBetween(-days, -1)
    prior = (facts.groupBy("product_sk", "date_id", F.unix_date("day").alias("day_number"))
             .agg(F.min("product_current_price").alias("lowest"))
             .select("product_sk", "date_id", F.min("lowest").over(before).alias("lowest_prior_price")))
    claims = facts.filter(F.col("product_has_discount") == 1)
    return (claims.join(prior, ["product_sk", "date_id"])
            .filter(F.col("product_current_price") >= F.col("lowest_prior_price"))
            .join(star.dim_seller.select("seller_sk", "product_seller"), "seller_sk", "left")
            .select("product_sk", "date_id", "time_id", "product_seller", "product_current_price",
                    "product_old_price", "product_discount_percentage", "lowest_prior_price"))


def category_price_index(star: Star) -> DataFrame:
    """Monthly price index per category, 100 in its first month, over products priced in both months.

    A product's months are among its category's months, so it has a price in the
    category's previous month exactly when that is its own previous month.
    """
    monthly = (priced_facts(star)
               .groupBy("product_sk", F.to_date(F.trunc("day", "month")).alias("month_start"))
               .agg(F.avg("product_current_price").alias("price")))
    own = Window.partitionBy("product_sk").orderBy("month_start")
    steps = (monthly
             .withColumn("since", F.lag("month_start").over(own))
             .withColumn("step", F.log(F.col("price") / F.lag("price").over(own)))
             .join(star.dim_product.select("product_sk", "product_category"), "product_sk")
             .groupBy("product_category", "month_start", "since")
             .agg(F.count("*").alias("n"), F.avg("step").alias("step")))
    # One entry per earlier month, so the list is bounded by the calendar.
    months = steps.groupBy("product_category", "month_start").agg(
        F.sum("n").alias("products"), F.collect_list(F.struct("since", "n", "step")).alias("steps"))
    so_far = Window.partitionBy("product_category").orderBy("month_start")
    matched = F.get(F.filter("steps", lambda s: s["since"] == F.col("previous")), F.lit(0))
    return (months
            .withColumn("previous", F.lag("month_start").over(so_far))
            .withColumn("matched", matched)
            .select("product_category", "month_start", "products",
                    F.coalesce("matched.n", F.lit(0)).cast("bigint").alias("matched_products"),
                    (100 * F.exp(F.sum(F.coalesce("matched.step", F.lit(0.0))).over(so_far))).alias("price_index")))


def cross_seller_price_comparison(star: Star) -> DataFrame:
    """Products that several sellers offer: the cheapest seller and how far latest prices lie apart.

    Products are the same when their names agree up to case and punctuation.
    """
    names = star.dim_product.filter(
        (F.col("product_url") != UNKNOWN_URL) & (F.col("product_name") != UNKNOWN_NAME)
    ).select("product_sk", name_key(F.col("product_name")).alias("name_key"))
    offers = (latest_price_board(star)
              .filter(F.col("product_current_price") > 0)
              .select("product_sk", "product_seller", "product_current_price")
              .join(names.filter(F.col("name_key") != ""), "product_sk")
              .groupBy("name_key", "product_seller").agg(F.min("product_current_price").alias("price")))
    compared = offers.groupBy("name_key").agg(
        F.count("*").alias("sellers"), F.min(F.struct("price", "product_seller")).alias("lowest"),
        F.max("price").alias("highest_price"))
    lowest = F.col("lowest.price")
    return compared.filter(F.col("sellers") > 1).select(
        "name_key", "sellers", lowest.alias("lowest_price"), F.col("lowest.product_seller").alias("cheapest_seller"),
        "highest_price", ((F.col("highest_price") - lowest) / lowest * 100).alias("spread_percentage"))
