"""Silver as a lasting table: created once, then extended load by load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.calendar import AS_OF
from pricelens.sources.lasting import LastingTable


def storable(silver: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Silver with upper-case column names; dates outside the years 1 to 9999 become the as-of date."""
    def column(field: T.StructField):
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            c = F.when(F.year(c).between(1, 9999) | c.isNull(), c).otherwise(F.lit(as_of.date()).cast(field.dataType))
        return c.alias(field.name.upper())
    return silver.select(*[column(f) for f in silver.schema])


def store_history(silver: DataFrame, table: LastingTable) -> None:
    """Put ``silver`` in place of all that the table holds."""
    table.store(storable(silver), replace=True)


def store_load(silver: DataFrame, table: LastingTable, load_id: int) -> None:
    """Add the rows of one weekly load; a load that was added before is not added again."""
    table.store(storable(silver.where(F.col("load_id") == load_id)), key=f"load {load_id}")


def stored_loads(table: DataFrame) -> DataFrame:
    """Rows and date range of every weekly load in the table."""
    return table.groupBy(F.col("LOAD_ID").alias("load_id")).agg(
        F.count("*").alias("rows_stored"), F.min("DATE").alias("first_date"), F.max("DATE").alias("last_date"))
