"""The current price and stock state of every product, kept from the message stream.

The stream keeps one row of state per product: its newest offer by scrape time.
Each micro-batch appends only the products that it changed. A reader takes the
newest version of each, so late messages, replayed batches and restarts leave
the board as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import calendar as cal
from pricelens.functions.text import is_null_like
from pricelens.operators import listing_fields as lf
from pricelens.operators.policy import attach_policy
from pricelens.sources.messages import OK, decode_messages

PRODUCT = ["feed", "product_url"]
# Newest first by these fields; the last three tell any two messages apart.
RECENCY = ["event_local", "broker_time", "topic", "partition", "offset"]
STATE = ["title", "product_current_price", "product_old_price", "product_availability"]


def offers(messages: DataFrame, policy: DataFrame) -> DataFrame:
    """Priced offers of decodable messages that name a feed and a product.

    A scrape time that is missing, unreadable or later than the message counts
    as the time of the message.
    """
    decoded = (decode_messages(messages)
               .filter((F.col("status") == OK) & F.col("seller").isNotNull() & ~is_null_like("product_url"))
               .withColumnRenamed("seller", "feed"))
    priced = lf.with_availability(lf.with_prices(attach_policy(decoded, policy)))
    return priced.select(
        *PRODUCT, cal.event_local(F.col("scraping_time"), cal.utc_of(F.col("broker_time"))).alias("event_local"),
        *RECENCY[1:], "title",
        F.col("current_price").cast("double").alias("product_current_price"),
        F.col("old_price").cast("double").alias("product_old_price"),
        F.col("availability_flag").cast("int").alias("product_availability"))


def newest(versions: DataFrame) -> DataFrame:
    """The newest version of every product; combined map-side, so a hot product is no burden."""
    return (versions.groupBy(*PRODUCT).agg(F.max(F.struct(*RECENCY, *STATE)).alias("offer"))
            .select(*PRODUCT, "offer.*"))


def run_price_board(messages: DataFrame, policy: DataFrame, path: str, checkpoint: str) -> None:
    """Brings the board's versions under ``path`` up to date, then stops."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(path)

    query = (newest(offers(messages, policy)).writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_price_board(spark: SparkSession, path: str) -> DataFrame:
    """One row per feed and product URL."""
    return newest(spark.read.parquet(path)).select(*PRODUCT, "event_local", *STATE)
