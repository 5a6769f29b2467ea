"""Filling missing category, subcategory and brand from stored model predictions.

Predictions are keyed by a normalised title key: the size-free signature for
category and subcategory, the plain name key for brand. The cache is a growing
table of earlier predictions; it is re-keyed into one usable value per target
and key, joined to the listings, and only keys that it cannot answer are ever
sent to a predictor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import (
    class_key, class_key_from_name_key, clean, is_null_like, name_key,
)

CATEGORY = "product_category"
SUBCATEGORY = "product_subcategory"
BRAND = "product_brand"
TARGETS = [CATEGORY, SUBCATEGORY, BRAND]

# Values written when neither the cascade, the cache nor a predictor has one.
FALLBACKS = {CATEGORY: "unknown", SUBCATEGORY: "unknown", BRAND: "unbranded"}


def key_for_target(target: Column, title: Column) -> Column:
    """Lookup key of a title for a target column (a column of target names)."""
    return F.when(target == BRAND, name_key(title)).otherwise(class_key(title))


def usable_value(v: Column) -> Column:
    return F.when(F.trim(v) != "", F.lower(F.trim(v)))


def cache_lookup_table(cache: DataFrame) -> DataFrame:
    """One usable predicted value per target and lookup key.

    Values are trimmed and lower-cased; among several, the smallest wins.
    """
    return (cache
            .select("target", key_for_target(F.col("target"), F.col("input_key")).alias("cache_key"),
                    usable_value(F.col("predicted_value")).alias("predicted_value"))
            .filter((F.col("cache_key") != "") & F.col("predicted_value").isNotNull())
            .groupBy("target", "cache_key")
            .agg(F.min("predicted_value").alias("predicted_value")))


def with_title_keys(df: DataFrame, title: str = "title") -> DataFrame:
    """Adds ``name_key`` (brand lookups) and ``class_key`` (category lookups)."""
    df = df.withColumn("name_key", name_key(F.col(title)))
    return df.withColumn("class_key", class_key_from_name_key(F.col("name_key")))


def missing(c: Column) -> Column:
    return is_null_like(c)


def needed_keys(df: DataFrame, values: dict[str, str], extra: list[str] | None = None, with_empty: bool = False) -> DataFrame:
    """(target, cache_key, title) for each listing row and target it is missing.

    ``values`` maps each target to the column holding its cascade result; ``df``
    must carry ``name_key`` and ``class_key``. Empty keys count only ``with_empty``. All
    targets come out of one pass over ``df`` (an explode, not a union).
    """
    needs = []
    for target, col in values.items():
        key = F.col("name_key") if target == BRAND else F.col("class_key")
        needs.append(F.struct(F.lit(target).alias("target"),
                              F.when(missing(F.col(col)) & (F.lit(with_empty) | (key != "")), F.coalesce(key, F.lit("")) if with_empty else key).alias("cache_key")))
    extra = extra or []
    exploded = df.select("title", *extra, F.explode(F.array(*needs)).alias("_n"))
    return (exploded.filter(F.col("_n.cache_key").isNotNull())
            .select("_n.target", "_n.cache_key", "title", *extra))


def fill_from_lookup(df: DataFrame, lookup: DataFrame, values: dict[str, str],
                     fallbacks: dict[str, str] | None = None) -> DataFrame:
    """Adds ``filled_<target>`` columns: cascade value, else looked-up value, else fallback.

    ``lookup`` has one row per (target, cache_key). Category and subcategory
    share the signature key, so they are resolved by one join on it; brand by
    one join on the name key.
    """
    fallbacks = fallbacks or FALLBACKS
    by_class = (lookup.filter(F.col("target").isin(CATEGORY, SUBCATEGORY))
                .groupBy("cache_key")
                .agg(F.max(F.when(F.col("target") == CATEGORY, F.col("predicted_value"))).alias("_c_cat"),
                     F.max(F.when(F.col("target") == SUBCATEGORY, F.col("predicted_value"))).alias("_c_sub"))
                .withColumnRenamed("cache_key", "class_key"))
    by_name = (lookup.filter(F.col("target") == BRAND)
               .select(F.col("cache_key").alias("name_key"), F.col("predicted_value").alias("_c_brand")))
    df = df.join(by_class, on="class_key", how="left").join(by_name, on="name_key", how="left")
    cached = {CATEGORY: "_c_cat", SUBCATEGORY: "_c_sub", BRAND: "_c_brand"}
    out = {}
    for target, col in values.items():
        v = F.when(~missing(F.col(col)), F.col(col)).otherwise(
            F.coalesce(F.col(cached[target]), F.lit(fallbacks[target])))
        out[f"filled_{target}"] = clean(v) if target != BRAND else v
    return df.withColumns(out).drop("_c_cat", "_c_sub", "_c_brand")
