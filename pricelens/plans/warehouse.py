"""The star schema built from staged listings: four dimensions and the price fact.

Scale notes:

* ``dim_product`` and the fact keep one row per group with ``min`` over a
  struct that starts with the ordering columns. That is an aggregate with a
  map-side combine, so a hot product cannot pile its rows onto one reducer.
* Surrogate keys are MD5 digests of the natural keys, so the fact computes its
  product and seller keys directly instead of joining the large product
  dimension; the link checks in ``plans.quality`` prove every key has its row.
* The date and time dimensions are bounded by the calendar (a few thousand
  days, at most 86,400 seconds) and are joined by broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import calendar as cal
from pricelens.operators.calendar import with_calendar
from pricelens.sources.lasting import LastingTable

PRODUCT_ATTRIBUTES = [
    "product_name", "product_brand", "product_category", "product_subcategory", "product_url",
    "product_has_image_url", "product_image_url", "product_has_ram", "product_has_storage",
    "product_ram", "product_storage",
]
FACT_VALUES = [
    "product_current_price", "product_old_price", "product_discount_amount",
    "product_discount_percentage", "product_has_discount", "product_availability",
    "product_count", "product_weight", "product_measuring_unit",
]
# What each dimension and the fact read of the staged table.
TABLE_INPUTS = {
    "dim_product": ["date_id", "time_id", *PRODUCT_ATTRIBUTES],
    "dim_seller": ["product_seller", "product_is_marketplace_seller"],
    "dim_date": ["date_id"],
    "dim_time": ["time_id", "timestamp_timezone"],
    "fact_product": ["product_url", "product_seller", "date_id", "time_id", "timestamp_timezone", *FACT_VALUES],
}
STAR_INPUTS = list(dict.fromkeys(c for columns in TABLE_INPUTS.values() for c in columns))
TABLES = ["staged_listings", "dim_product", "dim_seller", "dim_date", "dim_time", "fact_product"]


def md5_hex(c: F.Column) -> F.Column:
    return F.md5(c.cast("string"))


def dim_product(staged: DataFrame) -> DataFrame:
    """Latest attributes of every product URL, keyed by the MD5 of the URL."""
    latest = (staged.groupBy("product_url")
              .agg(F.min(F.struct(
                  (-F.col("date_id")).alias("_d"), (-F.col("time_id")).alias("_t"),
                  *[F.col(c) for c in PRODUCT_ATTRIBUTES])).alias("_w")))
    return latest.select(md5_hex(F.col("product_url")).alias("product_sk"),
                         *[F.col(f"_w.{c}").alias(c) for c in PRODUCT_ATTRIBUTES])


def dim_seller(staged: DataFrame) -> DataFrame:
    """Every distinct seller with its marketplace flag, keyed by the MD5 of the name."""
    return (staged.groupBy("product_seller")
            .agg(F.max("product_is_marketplace_seller").alias("product_is_marketplace_seller"))
            .select(md5_hex(F.col("product_seller")).alias("seller_sk"), "product_seller",
                    "product_is_marketplace_seller"))


def dim_date(staged: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per observed ``date_id``, the date read back from the id."""
    ids = staged.select("date_id").filter(F.col("date_id").isNotNull()).distinct()
    dated = ids.withColumn("_d", cal.date_from_id(F.col("date_id")))
    out = with_calendar(dated.drop("date_id"), "_d", holidays)
    return out.select(*cal.CALENDAR_ORDER)


def dim_time(staged: DataFrame) -> DataFrame:
    """One row per observed ``time_id`` with its clock attributes and a zone label."""
    ids = (staged.groupBy("time_id")
           .agg(F.min("timestamp_timezone").alias("timestamp_timezone"))
           .filter(F.col("time_id").isNotNull()))
    t = F.col("time_id")
    cols = cal.clock_columns_from_parts(F.floor(t / 10000).cast("int"),
                                        (F.floor(t / 100) % 100).cast("int"), (t % 100).cast("int"))
    return ids.select(*[cols[c].alias(c) for c in cal.CLOCK_ORDER], "timestamp_timezone")


def fact_product(staged: DataFrame, dates: DataFrame, times: DataFrame) -> DataFrame:
    """One row per product URL, day and second, linked to the four dimensions.

    When several staged rows share a grain, the smallest seller wins, then the
    smallest values in column order. Rows whose date or time has no dimension
    row are left out (semi joins against the bounded date and time tables).
    """
    keyed = (staged
             .join(F.broadcast(dates.select("date_id")), "date_id", "left_semi")
             .join(F.broadcast(times.select("time_id")), "time_id", "left_semi")
             .filter(F.col("product_url").isNotNull() & F.col("product_seller").isNotNull()))
    grain = (keyed.groupBy("product_url", "date_id", "time_id")
             .agg(F.min(F.struct("product_seller", *FACT_VALUES)).alias("_w")))
    return grain.select(
        F.md5(F.concat(F.col("product_url"), F.col("date_id").cast("string"),
                       F.col("time_id").cast("string"), F.col("_w.product_seller"))).alias("fact_id"),
        md5_hex(F.col("product_url")).alias("product_sk"),
        md5_hex(F.col("_w.product_seller")).alias("seller_sk"),
        F.col("date_id").cast("bigint"),
        F.col("time_id").cast("int"),
        *[F.col(f"_w.{c}").alias(c) for c in FACT_VALUES],
    )


@dataclass
class Star:
    """The staged table and the star schema built from it."""

    staged: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    dim_date: DataFrame
    dim_time: DataFrame
    fact_product: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"staged_listings": self.staged, "dim_product": self.dim_product,
                "dim_seller": self.dim_seller, "dim_date": self.dim_date,
                "dim_time": self.dim_time, "fact_product": self.fact_product}


def build_star(staged: DataFrame, holidays: DataFrame) -> Star:
    dates = dim_date(staged, holidays)
    times = dim_time(staged)
    return Star(staged, dim_product(staged), dim_seller(staged), dates, times,
                fact_product(staged, dates, times))


def star_table(name: str, staged: DataFrame, holidays: DataFrame) -> DataFrame:
    """The dimension or fact ``name`` alone; ``staged`` needs no columns but its ``TABLE_INPUTS``."""
    if name == "dim_date":
        return dim_date(staged, holidays)
    if name == "fact_product":
        return fact_product(staged, dim_date(staged, holidays), dim_time(staged))
    return {"dim_product": dim_product, "dim_seller": dim_seller, "dim_time": dim_time}[name](staged)


SPINE_START, SPINE_DAYS = "2024-01-01", 3650


def time_spine(spark, start: str = SPINE_START, days: int = SPINE_DAYS) -> DataFrame:
    """Consecutive days that time-based metrics align to."""
    return spark.range(days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_day"))


def write_star(staged: DataFrame, holidays: DataFrame, folder: str) -> Star:
    """Writes the six tables as a full build under the new ``folder``; returns them read back.

    To replace an earlier build, write to a new part of a lasting table and publish it:
    see ``rebuild_star``.

    The staged table is written first, range-clustered by product name and
    seller (scrape date and time split a hot product across files), and the
    dimensions and the fact are built from the written copy, so the silver plan
    runs once. The fact is written after its dimensions, one folder per date,
    so that a filter on dates reads those days only.
    """
    def stored(name: str, df: DataFrame, *by: str) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("errorifexists").partitionBy(*by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

    staged = stored("staged_listings", staged
                    .repartitionByRange("product_name", "product_seller", "date_id", "time_id")
                    .sortWithinPartitions("product_name", "product_seller"))
    dates = stored("dim_date", dim_date(staged, holidays))
    times = stored("dim_time", dim_time(staged))
    products, sellers = stored("dim_product", dim_product(staged)), stored("dim_seller", dim_seller(staged))
    fact = fact_product(staged, dates, times).repartitionByRange("date_id", "time_id")
    fact = fact.sortWithinPartitions("date_id", "time_id")
    return Star(staged, products, sellers, dates, times, stored("fact_product", fact, "date_id"))


def rebuild_star(staged: DataFrame, holidays: DataFrame, builds: LastingTable) -> Star:
    """Builds the six tables anew and puts them in place of the last build, all at once."""
    folder = builds.new_part()
    star = write_star(staged, holidays, folder)
    builds.publish(folder, replace=True)
    return star


def read_star(spark, folder: str) -> Star:
    """The tables of a finished build."""
    *others, fact = [spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in TABLES]
    return Star(*others, fact.select("fact_id", "product_sk", "seller_sk", F.col("date_id").cast("bigint"), "time_id", *FACT_VALUES))
