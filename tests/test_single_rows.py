"""Odd single rows neither stop a job nor change the result of others. All input is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.functions import units
from pricelens.functions.calendar import date_from_id
from pricelens.functions.text import class_key_from_name_key
from pricelens.operators.dedup import latest_per_key
from pricelens.operators.predictions import batch_requests, reply_items


def test_any_year_makes_a_date(spark):
    row = spark.range(1).select(date_from_id(F.lit(260613)).alias("old"), date_from_id(F.lit(20260613)).alias("new")).first()
    assert row.old == dt.date(26, 6, 13)
    assert row.new == dt.date(2026, 6, 13)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_latest_scrape_wins_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("""select 'f' feed, 1L load_id, 'product_url' dedup_key, 'u' product_url, title, cast(at as timestamp_ntz) event_local
            from values ('early', '2026-03-08 02:50:00'), ('late', '2026-03-08 03:10:00') v(title, at)""")
        assert [r.title for r in latest_per_key(df, ["title", "product_url"]).collect()] == ["late"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("reply, keys", [
    ('[{"input_key": "a", "predicted_value": "x"}]', ["a"]),
    ('```json\n[{"input_key": "a"}, {"input_key": null}, 3]\n```', ["a"]),
    ('{"items": [{"input_key": "a"}], "model": "m"}', ["a"]),
    ('[{"input_key": "a"}] Hope this helps!', []),
    ('{"items": "[{\\"input_key\\": \\"a\\"}]"}', []),
    ('[{"input_key": "a"', []),
])
def test_replies_that_do_not_parse_give_no_rows(spark, reply, keys):
    df = spark.createDataFrame([(1, "t", 1, dt.datetime(2026, 1, 1), reply)],
                               "request_id long, target string, tier int, requested_at timestamp, response string")
    assert [r.input_key for r in reply_items(df).collect()] == keys


def test_requests_are_full_but_for_the_last_of_each_feed(spark):
    df = spark.range(620).select(F.when(F.col("id") < 7, "small").otherwise("large").alias("feed"), F.lit("brand").alias("target"),
                                 F.concat(F.lit("k"), "id").alias("cache_key"))
    sizes = sorted(r["count"] for r in batch_requests(df, ["feed", "target"]).groupBy("request_id").count().collect())
    assert sizes == [7, 13] + [50] * 12


def test_own_units_are_found_in_fields_and_titles(spark):
    own = {"Pound": ["lb", "lbs"]}
    df = spark.createDataFrame([("3 lbs", "x"), (None, "Rice 2.5 lb bag")], "w string, t string")
    rows = df.select(*[c.alias(n) for n, c in units.unit_columns(F.col("w"), F.col("t"), own).items()]).collect()
    assert [tuple(r) for r in rows] == [("Pound", 3.0, 1.0), ("Pound", 2.5, 1.0)]


def test_own_size_and_pack_words(spark):
    key = class_key_from_name_key(F.lit("rice 5 lb crate of 6"), size_units=["lb"], pack_words=["crate"])
    assert spark.range(1).select(key).first()[0] == "rice"
