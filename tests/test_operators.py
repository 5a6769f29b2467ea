"""Operators on small rows built here, including odd ones, and laws on the given tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pricelens import tasks
from pricelens.operators import predictions as pr
from pricelens.operators.imputation import cache_lookup_table
from pricelens.sources.holidays import holiday_calendar
from pricelens.sources.lasting import LastingTable


def test_reply_items_tolerates_fences_wrappers_and_junk(spark):
    # replies made up for the test: fenced, wrapped in an object, truncated, prose, NULL
    rows = [
        (1, "product_brand", 1, dt.datetime(2025, 1, 1), '```json\n[{"input_key": "a", "predicted_value": "X"}]\n```'),
        (2, "product_brand", 1, dt.datetime(2025, 1, 1), '{"predictions": [{"input_key": "b", "predicted_value": null, "confidence": 0.5}, 7, {"input_key": null, "predicted_value": "z"}]}'),
        (3, "product_brand", 1, dt.datetime(2025, 1, 1), '[{"input_key": "c", "predicted_value": "y"}, {"input_'),
        (4, "product_brand", 1, dt.datetime(2025, 1, 1), 'Sure! Here are the brands.'),
        (5, "product_brand", 1, dt.datetime(2025, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "request_id long, target string, tier int, requested_at timestamp, response string")
    got = sorted((r.request_id, r.item_index, r.input_key, r.predicted_value)
                 for r in pr.reply_items(df).collect())
    assert got == [(1, 0, "a", "X"), (2, 0, "b", None)]


def test_cascade_merge_prefers_lower_tier_then_earlier(spark):
    rows = [
        (10, 0, "t", 2, dt.datetime(2025, 1, 1), "k", " Late "),
        (11, 0, "t", 1, dt.datetime(2025, 1, 3), "k", "  "),
        (12, 0, "t", 1, dt.datetime(2025, 1, 2), "k", "First"),
        (13, 0, "t", 1, dt.datetime(2025, 1, 2), "k", "second"),
        (14, 0, "t", 3, dt.datetime(2025, 1, 1), "m", "Only"),
    ]
    items = spark.createDataFrame(rows, "request_id long, item_index int, target string, tier int, "
                                        "requested_at timestamp, input_key string, predicted_value string")
    got = sorted(tuple(r) for r in pr.cascade_merge(items).collect())
    assert got == [("t", "k", "first", 1), ("t", "m", "only", 3)]


def test_holiday_calendar_latest_good_reply_and_first_entry(spark):
    # holiday replies made up for the test
    good_old = '{"response": {"holidays": [{"name": "Old", "date": {"iso": "2026-01-05"}}]}}'
    good_new = ('{"response": {"holidays": [{"name": "A", "date": {"iso": "2026-03-27"}, "type": ["National holiday"]},'
                ' {"name": "B", "date": {"iso": "2026-03-27"}, "type": ["Local"]},'
                ' {"name": "C", "date": {"iso": "2026-05-01T00:00:00+02:00"}, "type": []},'
                ' {"name": "D", "date": {"iso": "garbage"}}]}}')
    error = '{"meta": {"code": 429}}'
    rows = [(2026, "EG", dt.datetime(2025, 12, 1), good_old), (2026, "EG", dt.datetime(2025, 12, 2), good_new),
            (2026, "EG", dt.datetime(2025, 12, 3), error)]
    df = spark.createDataFrame(rows, "year int, country string, fetched_at timestamp, body string")
    got = sorted(tuple(r) for r in holiday_calendar(df).collect())
    assert got == [(dt.date(2026, 3, 27), "A", "National holiday", 2026),
                   (dt.date(2026, 5, 1), "C", "observance", 2026)]


def test_cache_lookup_ignores_case_padding_and_repeats(spark):
    rows = [("product_brand", "Zenora Fan", " Zenora "), ("product_brand", "zenora  fan", "zenora"),
            ("product_brand", "zenora fan", "zenora"), ("product_category", "Milk 1.5 L Pack of 6", "Dairy"),
            ("product_category", "  ", "x"), ("product_brand", "k", None)]
    df = spark.createDataFrame(rows, "target string, input_key string, predicted_value string")
    got = sorted(tuple(r) for r in cache_lookup_table(df).collect())
    assert got == [("product_brand", "zenora fan", "zenora"), ("product_category", "milk", "dairy")]


def test_imputation_asks_in_turn_and_never_twice(spark, tmp_path):
    calls = tmp_path / "calls"

    def asked():
        lines = calls.read_text().splitlines() if calls.exists() else []
        return sorted(line for line in lines if line.startswith("first ")), sorted(line for line in lines if line.startswith("second "))

    def predictor(name, answers_it):
        def answer(feed, target, items):
            with calls.open("a") as log:
                log.writelines(f"{name} {key}\n" for key, _ in items)
            if target == "product_category":
                raise RuntimeError("made-up failure of one request kind")
            return {key: f" {name.upper()} " if answers_it(key) else " " for key, _ in items}
        return answer

    predictors = [predictor("first", lambda key: key < "key060"), predictor("second", lambda key: key != "key119")]
    needed = spark.createDataFrame(
        [("product_brand", f"key{i:03d}", f"Title {i}", "feed_a") for i in range(120)]
        + [("product_brand", "key000", "Another title", "feed_b"),
           ("product_category", "cat", "Title", "feed_a"), ("product_brand", "cached", "C", "feed_a")],
        "target string, cache_key string, title string, feed string")
    cache = spark.createDataFrame([("cached", "kept", "product_brand")], pr.CACHE_SCHEMA)
    answers = LastingTable(spark, str(tmp_path / "answers"))

    got = {r.input_key: (r.predicted_value, r.source) for r in pr.run_imputation(needed, cache, predictors, answers, run="monday").collect()}
    assert len(got) == 122 and got["cached"] == ("kept", "cache")
    assert got["key000"] == ("first", "predictor") and got["key060"] == ("second", "predictor")
    assert got["key119"] == ("unbranded", "fallback") and got["cat"] == ("unknown", "fallback")
    first, second = asked()
    assert first == ["first cat"] + [f"first key{i:03d}" for i in range(120)]
    assert second == ["second cat"] + [f"second key{i:03d}" for i in range(60, 120)]

    again = pr.run_imputation(needed, cache, predictors, answers, run="monday")
    assert {r.input_key: (r.predicted_value, r.source) for r in again.collect()} == got
    assert asked() == (first, second) and answers.read(pr.CACHE_SCHEMA).count() == 119
    pr.run_imputation(needed, cache, predictors, answers, run="tuesday").collect()
    assert asked()[0] == sorted(first + ["first cat", "first key119"]) and answers.read(pr.CACHE_SCHEMA).count() == 119


def test_weekly_runs_ask_answered_keys_once(spark):
    needs = spark.createDataFrame([
        (1, "product_brand", "old", 2), (1, "product_brand", "new", 3), (1, "product_brand", "odd", 1), (1, "product_brand", "", 4),
        (2, "product_brand", "new", 5), (2, "product_brand", "odd", 1), (2, "product_brand", "odd", 1), (3, "product_brand", "", 9)],
        "load_id long, target string, cache_key string, rows long")
    cache = spark.createDataFrame([("old", "x", "product_brand"), ("odd", " ", "product_brand")], pr.CACHE_SCHEMA)
    merged = spark.createDataFrame([("New", "y", "product_brand"), ("old", "z", "product_brand")], pr.CACHE_SCHEMA)
    rows = sorted(tuple(r) for r in pr.weekly_runs(needs, cache, merged).collect())
    assert rows == [(1, "product_brand", 3, 1, 2, 1, 5), (2, "product_brand", 2, 1, 1, 0, 2)]


def test_batch_requests_bounds(spark):
    keys = spark.createDataFrame([("t1" if i % 3 else "t2", f"k{i}", "x") for i in range(1000)],
                                 "target string, cache_key string, title string")
    req = pr.batch_requests(keys, ["target"])
    sizes = req.groupBy("request_id").agg(F.count("*").alias("n"), F.countDistinct("target").alias("t"))
    assert sizes.agg(F.max("n")).first()[0] <= 50
    assert sizes.agg(F.max("t")).first()[0] == 1
    assert req.count() == 1000 and req.select("target", "cache_key").distinct().count() == 1000


def test_dedup_law_on_odd_rows(spark, odd):
    out = tasks.listing_dedup(spark, odd)
    policy = spark.read.parquet(os.path.join(odd, "feed_policy.parquet"))
    keyed = out.join(policy.select("feed", "dedup_key"), "feed", "left").withColumn(
        "_k", F.when(F.col("dedup_key") == "product_name", F.col("title")).otherwise(F.col("product_url")))
    tokens = ["", "nan", "none", "null", "na", "n/a", "n\\a", "undefined", "unknown",
              "not available", "n.a", "-", "--"]
    keyed = keyed.filter(F.col("_k").isNotNull() & ~F.lower(F.trim("_k")).isin(*tokens))
    assert keyed.groupBy("feed", "load_id", "_k").count().filter("count > 1").count() == 0
    raw = spark.read.parquet(os.path.join(odd, "listings.parquet"))
    assert out.count() <= raw.count()


def test_prices_do_not_depend_on_partitioning(spark, small):
    a = tasks.listing_prices(spark, small)
    b = a.repartition(3)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_star_checks_pass_on_odd_rows(spark, odd):
    rel = {r.column_name: (r.orphans, r.null_keys) for r in tasks.check_relationships(spark, odd).collect()}
    assert rel == {"product_sk": (0, 0), "seller_sk": (0, 0), "date_id": (0, 0), "time_id": (0, 0)}
    uniq = tasks.check_unique_keys(spark, odd).filter("violations > 0").count()
    assert uniq == 0
    assert tasks.check_fact_grain(spark, odd).count() == 0
    assert tasks.check_discount_consistency(spark, odd).count() == 0
    assert tasks.check_clock_consistency(spark, odd).count() == 0
    assert tasks.check_calendar_consistency(spark, odd).count() == 0
    assert tasks.check_image_flag(spark, odd).count() == 0


def test_metric_totals_match_brute_force(spark, small):
    fact = tasks.fact_product(spark, small).toPandas()
    got = tasks.metric_totals(spark, small).first()
    assert got.fact_rows == len(fact)
    assert abs(got.avg_product_price - fact.product_current_price.mean()) < 1e-6
    assert abs(got.sum_of_discounts - fact.product_discount_amount.sum()) < 1e-4
    assert got.total_products_listed == fact.product_count.sum()
