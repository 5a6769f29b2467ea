"""Checks and single tables work out only the columns that they read. All rows are made up for the tests."""

from pyspark.sql import functions as F

from pricelens import tasks
from pricelens.plans.silver import SILVER_COLUMNS
from pricelens.plans.warehouse import STAR_INPUTS, TABLE_INPUTS, star_table


def test_stored_silver_has_the_tested_columns_and_those_of_the_star(spark, monkeypatch):
    silver = spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in SILVER_COLUMNS])
    monkeypatch.setattr(tasks, "listing_batch_load", lambda *_: silver)
    monkeypatch.setattr(tasks, "_derived", lambda *_: None)
    stored, _ = tasks._silver_and_star(spark, "listings", ["year"])
    assert set(stored.columns) == {"year", "date", *STAR_INPUTS}


def test_one_table_needs_only_its_inputs(spark):
    staged = spark.createDataFrame([(90000, "UTC"), (90000, "EET"), (None, "UTC")], "time_id int, timestamp_timezone string")
    assert set(staged.columns) == set(TABLE_INPUTS["dim_time"])
    rows = star_table("dim_time", staged, None).select("time_id", "timestamp_timezone", "part_of_day").collect()
    assert [tuple(r) for r in rows] == [(90000, "EET", "morning")]
