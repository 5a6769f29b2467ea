"""Data-quality checks over silver and the star schema.

Column checks (not NULL, accepted values, ranges, boolean spellings, non-empty
text, non-negative numbers, URL scheme) run as one aggregation pass per table:
every check of every column is a ``count_if`` in a single ``agg``, and the
one-row result is unpivoted into ``(table_name, column_name, violations)``.
Row assertions return the violating keys, so an empty result is a pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import calendar as cal
from pricelens.plans.warehouse import Star

NOT_NULL_EXEMPT = {"product_category", "product_subcategory", "product_brand", "holyday_name"}
SILVER_NOT_NULL_EXEMPT = {"product_measuring_unit", "product_ram", "product_storage",
                          "time_12", "time_24"}

ACCEPTED_VALUES = {
    "month_name": cal.MONTH_NAMES,
    "day_name": cal.DAY_NAMES,
    "season": cal.SEASONS,
    "meridiem": cal.MERIDIEMS,
    "part_of_day": cal.PARTS_OF_DAY,
}

FLAG_COLUMNS = [
    "product_has_discount", "product_availability", "product_has_image_url", "product_has_ram",
    "product_has_storage", "product_is_marketplace_seller", "is_holyday",
    "is_weekend", "is_workday", "is_leap_year", "is_month_start", "is_month_end",
    "is_quarter_start", "is_quarter_end", "is_year_start", "is_year_end", "is_week_start",
    "is_week_end", "is_winter", "is_spring", "is_summer", "is_autumn",
    "is_am", "is_pm", "is_morning", "is_afternoon", "is_evening", "is_night", "is_noon",
    "is_midnight", "is_midday",
]
BOOLEAN_SPELLINGS = ["0", "1", "TRUE", "FALSE", "true", "false"]

RANGES = {
    "product_discount_percentage": (0, 100), "day": (1, 31), "month": (1, 12),
    "quarter": (1, 4), "day_of_week": (1, 7), "day_of_year": (1, 366), "week_of_year": (1, 53),
    "hour_24": (0, 23), "hour_12": (0, 12), "minute": (0, 59), "second": (0, 59),
}
NON_EMPTY = ["product_name", "product_url", "product_seller"]
NON_NEGATIVE = ["product_current_price", "product_discount_amount", "product_discount_percentage",
                "product_weight", "product_count"]
UNIQUE_KEYS = {
    "dim_date": ["date_id", "date"], "dim_product": ["product_sk", "product_url"],
    "dim_seller": ["seller_sk", "product_seller"], "dim_time": ["time_id"],
    "fact_product": ["fact_id"],
}


def checked_tables(silver: DataFrame, star: Star) -> dict[str, DataFrame]:
    return {"silver": silver, "dim_product": star.dim_product, "dim_seller": star.dim_seller,
            "dim_date": star.dim_date, "dim_time": star.dim_time,
            "fact_product": star.fact_product}


def _column_counts(tables: dict[str, DataFrame],
                   checks: Callable[[str, DataFrame], dict[str, Column]]) -> DataFrame:
    """One row per (table, column): the number of rows for which the check fails."""
    parts = []
    for name, df in tables.items():
        conds = checks(name, df)
        if not conds:
            continue
        counts = df.agg(*[F.count_if(c).alias(col) for col, c in conds.items()])
        stack = ", ".join(f"'{col}', `{col}`" for col in conds)
        parts.append(counts.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(conds)}, {stack}) AS (column_name, violations)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("violations").cast("bigint"))


SILVER_LIKE = ("silver", "staged_listings")


def _not_null(name: str, df: DataFrame) -> dict[str, Column]:
    exempt = NOT_NULL_EXEMPT | (SILVER_NOT_NULL_EXEMPT if name in SILVER_LIKE else set())
    return {c: F.col(c).isNull() for c in df.columns if c not in exempt}


def _accepted_values(name: str, df: DataFrame) -> dict[str, Column]:
    return {c: F.col(c).isNotNull() & ~F.col(c).isin(*vals)
            for c, vals in ACCEPTED_VALUES.items() if c in df.columns}


def _boolean_values(name: str, df: DataFrame) -> dict[str, Column]:
    return {c: F.col(c).isNotNull() & ~F.col(c).cast("string").isin(*BOOLEAN_SPELLINGS)
            for c in FLAG_COLUMNS if c in df.columns}


def _ranges(name: str, df: DataFrame, silver_years: tuple[int, int] = (2026, 2027),
            dim_date_years: tuple[int, int] = (2024, 2030)) -> dict[str, Column]:
    bounds = dict(RANGES)
    if name in SILVER_LIKE:
        bounds["year"] = silver_years
    elif name == "dim_date":
        bounds["year"] = dim_date_years
    return {c: F.coalesce(~F.col(c).between(lo, hi), F.lit(False))
            for c, (lo, hi) in bounds.items() if c in df.columns}


def _nonempty_strings(name: str, df: DataFrame) -> dict[str, Column]:
    cols = NON_EMPTY + (["product_sk"] if name == "dim_product" else [])
    return {c: F.col(c).isNull() | (F.trim(F.col(c)) == "") for c in cols if c in df.columns}


def _nonnegative_values(name: str, df: DataFrame) -> dict[str, Column]:
    return {c: F.coalesce(F.col(c) < 0, F.lit(False)) for c in NON_NEGATIVE if c in df.columns}


def _url_format(name: str, df: DataFrame) -> dict[str, Column]:
    if name not in (*SILVER_LIKE, "dim_product"):
        return {}
    u = F.col("product_url")
    return {"product_url": u.isNotNull() & ~(u.startswith("http://") | u.startswith("https://"))}


COLUMN_TESTS = {"not_null": _not_null, "accepted_values": _accepted_values,
                "boolean_values": _boolean_values, "ranges": _ranges,
                "nonempty_strings": _nonempty_strings, "nonnegative_values": _nonnegative_values}


def not_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _column_counts(tables, _not_null)


def accepted_value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _column_counts(tables, _accepted_values)


def boolean_value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _column_counts(tables, _boolean_values)


def range_counts(tables: dict[str, DataFrame], **years: tuple[int, int]) -> DataFrame:
    """``silver_years`` and ``dim_date_years`` may replace the allowed years."""
    return _column_counts(tables, lambda name, df: _ranges(name, df, **years))


def non_empty_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _column_counts(tables, _nonempty_strings)


def non_negative_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _column_counts(tables, _nonnegative_values)


def staged_quality_by_seller(staged: DataFrame) -> DataFrame:
    """Per seller, test and column: products with a failing staged row, beside all its products.

    Rows are reduced to distinct products before they are counted, so a hot
    seller or product is combined map-side.
    """
    failures = [F.when(failed, F.struct(F.lit(test).alias("test_name"), F.lit(c).alias("column_name")))
                for test, rule in COLUMN_TESTS.items() for c, failed in rule("staged_listings", staged).items()]
    failing = (staged.select("product_seller", "product_url", F.explode(F.array_compact(F.array(*failures))).alias("f"))
               .select("product_seller", "product_url", "f.*").distinct()
               .groupBy("product_seller", "test_name", "column_name").agg(F.count("*").alias("failing_products")))
    products = (staged.select("product_seller", "product_url").distinct()
                .groupBy("product_seller").agg(F.count("*").alias("products")))
    return failing.join(products, "product_seller")


def url_format_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _column_counts(tables, _url_format)


def unique_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values that occur more than once, per key column."""
    parts = []
    for name, cols in UNIQUE_KEYS.items():
        df = tables[name]
        for c in cols:
            dupes = (df.filter(F.col(c).isNotNull()).groupBy(c).count()
                     .agg(F.count_if(F.col("count") > 1).alias("violations")))
            parts.append(dupes.select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                      F.col("violations").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relationship_counts(star: Star) -> DataFrame:
    """Fact rows whose foreign key is NULL or has no row in its dimension.

    Fact rows are first counted per key (map-side combine), so the join to
    the dimension sees one row per key however skewed the fact is.
    """
    parts = []
    for key, dim in _links(star):
        per_key = star.fact_product.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        keys = (dim.select(key).filter(F.col(key).isNotNull()).distinct()
                .withColumn("_found", F.lit(True)))
        if key in ("date_id", "time_id"):
            keys = F.broadcast(keys)
        linked = per_key.join(keys, key, "left")
        orphan = F.col(key).isNotNull() & F.col("_found").isNull()
        parts.append(linked.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
            .alias("null_keys"),
        ).select(F.lit(key).alias("column_name"), "orphans", "null_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# What names a row of each table to those who look a failure up.
ROW_KEYS = {"silver": "product_url", "dim_product": "product_url", "dim_seller": "product_seller",
            "dim_date": "date_id", "dim_time": "time_id", "fact_product": "fact_id"}


def failing_rows(silver: DataFrame, star: Star) -> DataFrame:
    """The rows behind the column, uniqueness and relationship tests.

    Per table, test, column and row key: how many rows fail, and the smallest
    of their values as text. All column tests of a table share one pass; rows
    are combined per key before they are shuffled.
    """
    tables = checked_tables(silver, star)
    column_tests = {**COLUMN_TESTS, "url_format": _url_format}
    parts = []
    for name, df in tables.items():
        failures = [F.when(failed, _failure(test, c)) for test, rule in column_tests.items() for c, failed in rule(name, df).items()]
        parts.append((name, df, F.explode(F.array_compact(F.array(*failures)))))
    for name, columns in UNIQUE_KEYS.items():
        for c in columns:
            repeated = tables[name].where(F.col(c).isNotNull()).groupBy(c).count().where("count > 1")
            parts.append((name, tables[name].join(repeated, c, "left_semi"), _failure("unique_keys", c)))
    fact = star.fact_product
    for c, dimension in _links(star):
        orphans = fact.select(c).distinct().join(dimension, c, "left_anti").where(F.col(c).isNotNull())
        linkless = fact.join(orphans, c, "left_semi").unionByName(fact.where(F.col(c).isNull()))
        parts.append(("fact_product", linkless, _failure("relationships", c)))
    failing = [df.select(F.lit(name).alias("table_name"), F.col(ROW_KEYS[name]).cast("string").alias("row_key"), failure.alias("f"))
               .groupBy("table_name", "f.test_name", "f.column_name", "row_key")
               .agg(F.count("*").alias("failing_rows"), F.min("f.value").alias("failing_value")) for name, df, failure in parts]
    out = failing[0]
    for part in failing[1:]:
        out = out.unionByName(part)
    return out


def _failure(test: str, column: str) -> Column:
    return F.struct(F.lit(test).alias("test_name"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"))


def _links(star: Star) -> list[tuple[str, DataFrame]]:
    """The fact's foreign keys with their dimensions."""
    return [("product_sk", star.dim_product), ("seller_sk", star.dim_seller),
            ("date_id", star.dim_date), ("time_id", star.dim_time)]


def _rule_rows(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    flagged = df.select(key, F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r))
                                       for r, c in rules.items()]).alias("_r"))
    return (flagged.select(key, F.explode("_r").alias("rule"))
            .filter(F.col("rule").isNotNull()))


def _as_int(flag: str) -> Column:
    return F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))


def clock_consistency(dim_time: DataFrame) -> DataFrame:
    parts = sum((_as_int(f) for f in ("is_morning", "is_afternoon", "is_evening", "is_night")),
                F.lit(0))
    return _rule_rows(dim_time, "time_id", {
        "am_pm": (F.col("is_am") == F.col("is_pm")) | (F.col("is_am") != (F.col("meridiem") == "AM")),
        "one_part_of_day": parts != 1,
    })


def calendar_consistency(dim_date: DataFrame) -> DataFrame:
    seasons = sum((_as_int(f) for f in ("is_winter", "is_spring", "is_summer", "is_autumn")),
                  F.lit(0))
    m = F.col("month")
    return _rule_rows(dim_date, "date_id", {
        "one_season": seasons != 1,
        "quarter_month": F.col("quarter") != F.floor((m - 1) / 3) + 1,
        "season_month": F.col("season") != cal.season_of(m),
        "weekend_day_name": F.col("is_weekend") != F.col("day_name").isin("Friday", "Saturday"),
    })


def image_flag_mismatches(dim_product: DataFrame) -> DataFrame:
    url = F.lower(F.col("product_image_url"))
    bad = (((F.col("product_has_image_url") == 1) & (url == "missing_url"))
           | ((F.col("product_has_image_url") == 0) & (url.isNull() | (url != "missing_url"))))
    return dim_product.filter(bad).select("product_sk", "product_has_image_url", "product_image_url")


def discount_consistency(fact: DataFrame) -> DataFrame:
    cur, old = F.col("product_current_price"), F.col("product_old_price")
    amt, pct = F.col("product_discount_amount"), F.col("product_discount_percentage")
    has = F.col("product_has_discount")
    return _rule_rows(fact, "fact_id", {
        "amount": (has == 1) & (F.abs(amt - (old - cur)) > 0.01),
        "percentage": (has == 1) & (old > 0)
        & (F.abs(pct - F.try_divide(old - cur, old) * 100) > 0.5),
        "flag_set": (has == 1) & ((amt <= 0) | (pct <= 0)),
        "flag_clear": (has == 0) & ((amt != 0) | (pct != 0)),
    })


def fact_grain_repeats(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("product_sk", "date_id", "time_id")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def freshness(silver: DataFrame, as_of: dt.date = cal.AS_OF.date(),
              warn_after: int = 3, error_after: int = 7) -> DataFrame:
    newest = silver.agg(F.max("date").alias("newest_date"))
    age = F.datediff(F.lit(as_of), F.col("newest_date"))
    return newest.select(
        "newest_date", age.cast("int").alias("age_days"),
        F.when(F.col("newest_date").isNull() | (age > error_after), F.lit("error"))
        .when(age > warn_after, F.lit("warn")).otherwise(F.lit("pass")).alias("status"))


def fact_reconciliation(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct (URL, date, time) grains of the source against the fact's rows."""
    grains = source.select("product_url", "date_id", "time_id").distinct().agg(
        F.count(F.lit(1)).alias("source_grains"), F.lit(None).cast("bigint").alias("fact_rows"))
    rows = fact.agg(F.lit(None).cast("bigint").alias("source_grains"),
                    F.count(F.lit(1)).alias("fact_rows"))
    both = grains.unionByName(rows).agg(F.max("source_grains").alias("source_grains"),
                                        F.max("fact_rows").alias("fact_rows"))
    return both.select(
        F.col("source_grains").cast("bigint"), F.col("fact_rows").cast("bigint"),
        (F.col("source_grains") == F.col("fact_rows")).alias("passed"))


def quality_suite(silver: DataFrame, star: Star, as_of: dt.date = cal.AS_OF.date()) -> DataFrame:
    """Every column test and data assertion; one row per check with its failure count."""
    tables = {**checked_tables(silver, star), "staged_listings": star.staged}
    column_checks = {
        "not_null": not_null_counts(tables),
        "accepted_values": accepted_value_counts(tables),
        "boolean_values": boolean_value_counts(tables),
        "accepted_range": range_counts(tables),
        "not_empty_string": non_empty_counts(tables),
        "positive_value": non_negative_counts(tables),
        "valid_url": url_format_counts(tables),
        "unique": unique_key_counts(tables),
    }
    parts = [df.select(F.lit(name).alias("check_name"), "table_name", "column_name",
                       F.col("violations").cast("bigint").alias("failures"))
             for name, df in column_checks.items()]
    rel = relationship_counts(star)
    parts.append(rel.select(F.lit("relationships").alias("check_name"),
                            F.lit("fact_product").alias("table_name"), "column_name",
                            (F.col("orphans") + F.col("null_keys")).cast("bigint").alias("failures")))
    assertions = {
        ("clock_consistency", "dim_time"): clock_consistency(star.dim_time),
        ("calendar_consistency", "dim_date"): calendar_consistency(star.dim_date),
        ("image_flag", "dim_product"): image_flag_mismatches(star.dim_product),
        ("discount_consistency", "fact_product"): discount_consistency(star.fact_product),
        ("fact_grain", "fact_product"): fact_grain_repeats(star.fact_product),
    }
    for (name, table), df in assertions.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
            F.lit(None).cast("string").alias("column_name"), F.col("failures").cast("bigint")))
    recon = fact_reconciliation(silver, star.fact_product)
    parts.append(recon.select(F.lit("fact_reconciliation").alias("check_name"),
                              F.lit("fact_product").alias("table_name"),
                              F.lit(None).cast("string").alias("column_name"),
                              F.abs(F.col("source_grains") - F.col("fact_rows")).alias("failures")))
    fresh = freshness(silver, as_of)
    parts.append(fresh.select(F.lit("freshness").alias("check_name"), F.lit("silver").alias("table_name"),
                              F.lit("date").alias("column_name"),
                              F.when(F.col("status") == "error", 1).otherwise(0).cast("bigint")
                              .alias("failures"),
                              F.when(F.col("status") == "warn", F.lit("warn")).alias("status")))
    out = parts[-1]
    for p in parts[:-1]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("check_name", "table_name", "column_name", "failures",
                      F.coalesce("status", F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass"))).alias("status"))
