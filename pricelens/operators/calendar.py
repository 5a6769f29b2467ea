"""Calendar, holiday and clock attributes attached to listings or to key tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import calendar as cal

NOT_A_HOLIDAY = "N/A"


def with_calendar(df: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    """Adds the 29 calendar columns for the date in ``date_col``.

    The holiday calendar holds at most one row per day of the years it covers,
    so Spark broadcasts it by its size.
    """
    hol = holidays.select(
        F.col("holiday_date").alias("_hdate"), F.col("name").alias("_hname"))
    df = df.join(hol, F.col(date_col) == F.col("_hdate"), "left")
    cols = cal.calendar_columns(F.col(date_col))
    cols["is_holyday"] = F.when(F.col("_hdate").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    cols["holyday_name"] = F.when(F.col("_hdate").isNotNull(), F.col("_hname")).otherwise(
        F.lit(NOT_A_HOLIDAY))
    return df.withColumns(cols).drop("_hdate", "_hname")


def calendar_table(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per distinct date of ``dates.date`` with every calendar column."""
    distinct = dates.select(F.col("date").alias("_d")).filter(F.col("_d").isNotNull()).distinct()
    out = with_calendar(distinct, "_d", holidays)
    return out.select(*cal.CALENDAR_ORDER)


def with_clock(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumns(cal.clock_columns(F.col(ts_col)))


def clock_table(times: DataFrame, ts_col: str) -> DataFrame:
    """One row per distinct second of the day among ``times[ts_col]``."""
    secs = times.select(F.hour(ts_col).alias("h"), F.minute(ts_col).alias("m"),
                        F.second(ts_col).alias("s")).filter(F.col("h").isNotNull()).distinct()
    return secs.select(*[c.alias(k) for k, c in cal.clock_columns_from_parts(
        F.col("h"), F.col("m"), F.col("s")).items()]).select(*cal.CLOCK_ORDER)
