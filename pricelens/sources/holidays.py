"""Holiday calendar built from stored replies of a public-holiday service.

Replies are kept as raw JSON text, one row per fetch. The calendar takes, per
year and country, the latest reply that holds a holiday list, explodes it with
its list positions and keeps the first entry of each date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_HOLIDAY_TYPE = "observance"

REPLY_SCHEMA = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("holidays", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("date", T.StructType([T.StructField("iso", T.StringType())])),
            T.StructField("type", T.ArrayType(T.StringType())),
        ]))),
    ])),
])


def holiday_calendar(replies: DataFrame) -> DataFrame:
    """One row per holiday date: ``holiday_date``, ``name``, ``holiday_type``, ``year``."""
    parsed = (replies
              .withColumn("reply", F.from_json("body", REPLY_SCHEMA, {"mode": "PERMISSIVE"}))
              .withColumn("holidays", F.col("reply.response.holidays"))
              .filter(F.col("holidays").isNotNull()))
    latest = (parsed.groupBy("year", "country")
              .agg(F.max_by("holidays", "fetched_at").alias("holidays")))
    entries = latest.select("year", "country", F.posexplode("holidays").alias("pos", "h"))
    entries = entries.select(
        "year", "country", "pos",
        F.try_to_date(F.substring(F.col("h.date.iso"), 1, 10), "yyyy-MM-dd").alias("holiday_date"),
        F.col("h.name").alias("name"),
        F.coalesce(F.get(F.col("h.type"), 0), F.lit(DEFAULT_HOLIDAY_TYPE)).alias("holiday_type"),
    ).filter(F.col("holiday_date").isNotNull())
    first = (entries.groupBy("holiday_date")
             .agg(F.min_by(F.struct("name", "holiday_type", "year"),
                           F.struct("year", "country", "pos")).alias("h")))
    return first.select("holiday_date", "h.name", "h.holiday_type", F.col("h.year").cast("int").alias("year"))
