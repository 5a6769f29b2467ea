"""The six price and discount metrics, sliced by any dimension attribute or time grain.

Measures (all over fact rows, NULLs skipped):

* ``avg_product_price``, ``max_product_price``, ``min_product_price`` of the
  current price; ``sum_of_discounts``; ``avg_discount_percentage`` (zeros
  included); ``total_products_listed`` (sum of piece counts); ``fact_rows``.

Every measure is decomposable, so a request is answered in two steps: the fact
is first aggregated by the foreign keys the request needs (a map-side combine
that also flattens hot products), then the much smaller partial result is
joined to the named dimensions and aggregated again by the requested columns.
The large product dimension is therefore joined one row per product, never one
row per fact.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.calendar import date_from_id
from pricelens.plans.warehouse import SPINE_DAYS, SPINE_START, Star, time_spine
from pricelens.session import written

MEASURES = ["avg_product_price", "max_product_price", "min_product_price", "sum_of_discounts",
            "avg_discount_percentage", "total_products_listed", "fact_rows"]

# Dimension attribute -> (dimension table, key column).
DIMENSION_OF = {
    **{c: ("dim_product", "product_sk") for c in (
        "product_brand", "product_category", "product_subcategory", "product_has_image_url",
        "product_has_ram", "product_has_storage", "product_name", "product_url")},
    **{c: ("dim_seller", "seller_sk") for c in ("product_seller", "product_is_marketplace_seller")},
    **{c: ("dim_date", "date_id") for c in (
        "day_name", "month_name", "is_weekend", "is_holyday", "season", "year", "month",
        "quarter", "is_workday")},
    **{c: ("dim_time", "time_id") for c in ("part_of_day", "meridiem", "hour_24")},
}
FACT_ATTRIBUTES = ["product_availability", "product_has_discount", "product_measuring_unit"]
GRAINS = ["day", "week", "month", "quarter", "year"]


def _partials() -> list[Column]:
    p = F.col("product_current_price")
    return [
        F.sum(p).alias("_sum_p"), F.count(p).alias("_n_p"),
        F.max(p).alias("_max_p"), F.min(p).alias("_min_p"),
        F.sum("product_discount_amount").alias("_sum_d"),
        F.sum("product_discount_percentage").alias("_sum_pct"),
        F.count("product_discount_percentage").alias("_n_pct"),
        F.sum("product_count").alias("_sum_cnt"),
        F.count(F.lit(1)).alias("_rows"),
    ]


def _finals() -> list[Column]:
    return [
        F.try_divide(F.sum("_sum_p"), F.sum("_n_p")).alias("avg_product_price"),
        F.max("_max_p").alias("max_product_price"),
        F.min("_min_p").alias("min_product_price"),
        F.sum("_sum_d").alias("sum_of_discounts"),
        F.try_divide(F.sum("_sum_pct"), F.sum("_n_pct")).alias("avg_discount_percentage"),
        F.sum("_sum_cnt").alias("total_products_listed"),
        F.sum("_rows").cast("bigint").alias("fact_rows"),
    ]


def metrics(star: Star, group_by: list[str] | None = None, grain: str | None = None,
            filters: dict[str, list] | None = None, measures: list[str] | None = None) -> DataFrame:
    """Answer a metric request over the star schema.

    ``group_by`` names dimension attributes (see ``DIMENSION_OF``) or fact
    attributes; ``grain`` adds ``period_start`` at day, week, month, quarter or
    year grain; ``filters`` keeps rows whose attribute is in the given values.
    """
    group_by = list(group_by or [])
    filters = dict(filters or {})
    measures = measures or MEASURES
    if grain is not None and grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    wanted = group_by + [c for c in filters if c not in group_by]
    unknown = [c for c in wanted if c not in DIMENSION_OF and c not in FACT_ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown attributes: {unknown}")
    tables = star.tables()
    dims_needed: dict[str, list[str]] = {}
    for c in wanted:
        if c in DIMENSION_OF:
            dims_needed.setdefault(DIMENSION_OF[c][0], []).append(c)
    keys = [DIMENSION_OF[cols[0]][1] for cols in dims_needed.values()]
    fact_cols = [c for c in wanted if c in FACT_ATTRIBUTES]
    fact = star.fact_product
    for c in fact_cols:
        if c in filters:
            fact = fact.filter(F.col(c).isin(*filters[c]))
    pre_keys = list(dict.fromkeys(keys + fact_cols + (["date_id"] if grain else [])))
    part = fact.groupBy(*pre_keys).agg(*_partials()) if pre_keys else fact.agg(*_partials())
    for dim_name, cols in dims_needed.items():
        key = DIMENSION_OF[cols[0]][1]
        dim = tables[dim_name].select(key, *cols)
        for c in cols:
            if c in filters:
                dim = dim.filter(F.col(c).isin(*filters[c]))
        if dim_name in ("dim_date", "dim_time"):
            dim = F.broadcast(dim)
        how = "inner" if any(c in filters for c in cols) else "left"
        part = part.join(dim, key, how)
    out_keys = list(group_by)
    if grain:
        day = date_from_id(F.col("date_id"))
        part = part.withColumn("period_start", day if grain == "day" else F.trunc(day, grain))
        out_keys.append("period_start")
    result = part.groupBy(*out_keys).agg(*_finals()) if out_keys else part.agg(*_finals())
    return result.select(*out_keys, *measures)


def _observed_days(days: DataFrame) -> DataFrame:
    """Days of the spine between the first and last of the observed ``days`` (period_start), as ``date_day``."""
    ends = days.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    return ends.select(F.explode(F.sequence("lo", "hi")).alias("date_day")).join(time_spine(days.sparkSession), "date_day")


def _along(periods: DataFrame, values: DataFrame, period: str) -> DataFrame:
    """One row per period; those without facts have NULL measures and no rows."""
    out = periods.join(values.withColumnRenamed("period_start", period), period, "left")
    return out.select(period, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m)
                                if m == "fact_rows" else F.col(m) for m in MEASURES])


def metrics_by_day(star: Star) -> DataFrame:
    """Daily metrics on the day spine between the first and last fact day."""
    daily = written(metrics(star, grain="day"), "daily-metrics")
    return _along(_observed_days(daily), daily, "date_day")


def metrics_by_week(star: Star) -> DataFrame:
    """Weekly metrics (from Monday) over the days of the spine, weeks without facts included."""
    observed = star.fact_product.select(date_from_id(F.col("date_id")).alias("period_start"))
    weeks = _observed_days(observed).select(F.to_date(F.trunc("date_day", "week")).alias("week_start")).distinct()
    day_number = F.datediff(date_from_id(F.col("date_id")), F.lit(SPINE_START).cast("date"))
    on_spine = replace(star, fact_product=star.fact_product.filter(day_number.between(0, SPINE_DAYS - 1)))
    return _along(weeks, metrics(on_spine, grain="week"), "week_start")
