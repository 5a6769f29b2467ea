"""Readers for the input tables of a run, given the folder that holds them.

Every input is one Parquet dataset named ``<folder>/<table>.parquet``. Reading
is lazy: nothing is scanned until a query needs it, and Catalyst prunes the
columns and pushes the filters of each query into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_FIELDS = [
    "title", "name", "product_current_price", "product_old_price", "product_discount",
    "product_url", "product_image_url", "product_seller", "product_availability",
    "product_category", "product_subcategory", "product_unit", "product_weight",
    "scraping_time", "timestamp_timezone", "product_brand", "product_ram", "product_storage",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Inputs:
    """The tables one run of the listing jobs reads."""

    listings: DataFrame
    feed_policy: DataFrame
    taxonomy_aliases: DataFrame
    taxonomy_rules: DataFrame
    brand_words: DataFrame
    holiday_responses: DataFrame
    prediction_cache: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(**{name: read_table(spark, folder, name)
                      for name in cls.__dataclass_fields__})
