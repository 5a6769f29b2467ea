"""CSV files of many feeds as one raw listing table.

Each feed is read and stored on its own, so a missing or unreadable file fails
that feed alone. Columns are matched by header name, whatever their order.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import written
from pricelens.sources.tables import RAW_FIELDS

LISTING_SCHEMA = "feed string, load_id bigint, " + ", ".join(f"{c} string" for c in RAW_FIELDS)

# Quotes are doubled inside quoted fields; backslashes, line breaks and outer spaces are plain text.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

log = logging.getLogger(__name__)


@dataclass
class FeedStatus:
    """Outcome of one feed: ``ok`` with its row count, or ``failed`` with the reason."""

    feed: str
    status: str
    rows: int = 0
    reason: str | None = None


def read_feed(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """The records of one feed's CSV file; empty fields and missing columns are NULL."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    present = set(df.columns)
    text = lambda c: F.nullif(F.col(f"`{c}`"), F.lit("")) if c in present else F.lit(None).cast("string")
    return df.select(F.lit(feed).alias("feed"), text("load_id").cast("bigint").alias("load_id"),
                     *[text(c).alias(c) for c in RAW_FIELDS])


def load_feeds(spark: SparkSession, paths: dict[str, str], at_once: int = 8) -> tuple[DataFrame, list[FeedStatus]]:
    """Load the CSV file of every feed in ``paths``; returns all rows and one status per feed."""
    def load(item: tuple[str, str]) -> tuple[DataFrame | None, FeedStatus]:
        feed, path = item
        try:
            rows = written(read_feed(spark, feed, path), "feed")
            return rows, FeedStatus(feed, "ok", rows.count())
        except PySparkException as error:
            log.warning("feed %s failed: %s", feed, error)
            return None, FeedStatus(feed, "failed", reason=str(error))

    with ThreadPoolExecutor(at_once) as pool:
        results = list(pool.map(load, paths.items()))
    loaded = spark.createDataFrame([], LISTING_SCHEMA)
    for rows, _ in results:
        if rows is not None:
            loaded = loaded.unionByName(rows)
    return loaded, [status for _, status in results]
