"""One raw listing per feed, weekly load and dedup key: the latest scrape wins.

Implemented as an aggregation rather than a window: ``min`` over a struct of
(ordering, payload) is a commutative combine, so Spark pre-aggregates each key
inside every map task before the shuffle. A hot key, such as one popular
product holding a tenth of all rows, therefore sends one row per map task
instead of all its rows to a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import is_null_like
from pricelens.sources.tables import RAW_FIELDS


def dedup_key(policy_col: str = "dedup_key") -> F.Column:
    """Text of the row's dedup column: the URL, or the title for name-keyed feeds."""
    return F.when(F.col(policy_col) == "product_name", F.col("title")).otherwise(F.col("product_url"))


def latest_per_key(df: DataFrame, fields: list[str] | None = None,
                   order_col: str = "event_local") -> DataFrame:
    """Keeps one row per (feed, load_id, dedup key); keyless rows pass through.

    ``df`` needs ``feed``, ``load_id``, ``dedup_key`` (policy), ``order_col`` and
    the raw fields. The survivor has the latest ``order_col``, then the smallest
    raw fields in column order, NULL first. Other columns of ``df`` are kept.
    """
    fields = fields or RAW_FIELDS
    df = df.withColumn("_key", dedup_key())
    keyless = df.filter(is_null_like(F.col("_key")))
    keyed = df.filter(~is_null_like(F.col("_key")))
    rest = [c for c in df.columns if c not in ("feed", "load_id", "_key")]
    # Wall-clock parts, negated so that the latest is smallest; no session time zone is involved.
    at = F.col(order_col)
    ordering = [(-F.unix_date(F.to_date(at))).alias("_day"),
                (-(F.hour(at) * 3600 + F.minute(at) * 60 + F.date_part(F.lit("SECOND"), at))).alias("_second")]
    best = (keyed.groupBy("feed", "load_id", "_key")
            .agg(F.min(F.struct(*ordering, *[F.col(f) for f in fields],
                                *[F.col(c) for c in rest if c not in fields])).alias("_w")))
    survivors = best.select("feed", "load_id", *[F.col(f"_w.{c}").alias(c) for c in rest])
    return survivors.unionByName(keyless.drop("_key"))
