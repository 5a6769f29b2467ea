"""Lasting silver and warehouse tables: a second build takes the place of the first."""

import os

import pytest
from pyspark.sql import functions as F

from pricelens import tasks
from pricelens.plans.silver_table import storable, store_history, store_load, stored_loads
from pricelens.plans.warehouse import read_star, rebuild_star
from pricelens.session import written
from pricelens.sources.lasting import LastingTable


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def silver(spark, folder):
    return written(tasks.listing_batch_load(spark, folder), "silver")


def test_second_build_replaces_first(spark, folder, silver, tmp_path):
    staged, holidays = silver.drop("load_id").distinct(), tasks.holiday_calendar(spark, folder)
    builds = LastingTable(spark, str(tmp_path / "warehouse"))
    rebuild_star(staged, holidays, builds)
    early = read_star(spark, builds.parts()[0])
    later = staged.where("date_id >= 20260101")
    built = rebuild_star(later, holidays, builds)
    assert len(builds.parts()) == 1
    star = read_star(spark, builds.parts()[0])
    fact = star.fact_product
    assert fact.schema == built.fact_product.schema and fact.agg(F.min("date_id")).first()[0] >= 20260101
    assert fact.count() == later.select("product_url", "date_id", "time_id").distinct().count() < early.fact_product.count()
    assert "PartitionFilters: [isnotnull(date_id" in fact.where("date_id = 20260105")._jdf.queryExecution().toString()


def test_silver_load_by_load(spark, silver, tmp_path):
    table = LastingTable(spark, str(tmp_path / "silver"))
    loads = {row.load_id: row["count"] for row in silver.groupBy("load_id").count().collect()}
    newest = max(loads)
    for _ in range(2):
        store_history(silver.where(F.col("load_id") < newest), table)
        store_load(silver, table, newest)
        store_load(silver, table, newest)
        stored = table.read(storable(silver).schema)
        assert {row.load_id: row.rows_stored for row in stored_loads(stored).collect()} == loads
    assert stored.columns == [c.upper() for c in silver.columns]


def test_stream_fact_has_every_offer(spark, folder):
    fact = tasks.scheduled_stream_run(spark, folder)
    rows = fact.count()
    assert 0 < rows <= tasks.message_decode(spark, folder).where("status = 'ok' and seller <> ''").count()
    assert tasks.scheduled_stream_run(spark, folder).select("fact_id").exceptAll(fact.select("fact_id")).count() == 0
