"""Per-feed policy: which repair, availability, image, brand and dedup rules apply.

The policy is a small table with one row per registered feed. It is joined to
the listings on ``feed`` so that every feed runs through one plan, instead of
one plan per feed; unregistered feeds and unset settings take the defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Default value of every policy setting.
POLICY_DEFAULTS = {
    "price_strategy": "swap",
    "availability": "price_fillna",
    "image_handling": "basic",
    "brand_strategy": "combine_first",
    "dedup_key": "product_url",
    "keep_row_seller": False,
    "scraping_utc": False,
}

POLICY_COLUMNS = list(POLICY_DEFAULTS)


def resolve_policy(policy: DataFrame) -> DataFrame:
    """One row per registered feed with every setting filled in."""
    return policy.select(
        "feed",
        *[F.coalesce(F.col(k), F.lit(v)).alias(k) for k, v in POLICY_DEFAULTS.items()],
    )


def attach_policy(df: DataFrame, policy: DataFrame) -> DataFrame:
    """Add the resolved policy columns to every row, by feed.

    Spark broadcasts the policy, one row per feed, by its size. Feeds missing
    from it get the defaults.
    """
    resolved = resolve_policy(policy).withColumn("registered", F.lit(True))
    joined = df.join(resolved, on="feed", how="left")
    return joined.withColumns({
        **{k: F.coalesce(F.col(k), F.lit(v)) for k, v in POLICY_DEFAULTS.items()},
        "registered": F.coalesce(F.col("registered"), F.lit(False)),
    })


def marketplace_names(policy: DataFrame) -> list[str]:
    """Names of the feeds whose rows keep their own seller (the marketplaces)."""
    rows = resolve_policy(policy).filter(F.col("keep_row_seller")).select("feed").collect()
    return sorted(r.feed for r in rows)


def resolved_feeds(policy: DataFrame, listings: DataFrame, messages: DataFrame | None) -> DataFrame:
    """Effective policy of every feed that is registered or sends data."""
    names = listings.select("feed")
    if messages is not None:
        names = names.unionByName(
            messages.filter(F.col("key").isNotNull())
            .select(F.col("key").cast("string").alias("feed")))
    names = names.unionByName(policy.select("feed")).distinct()
    return attach_policy(names, policy).select("feed", "registered", *POLICY_COLUMNS)
