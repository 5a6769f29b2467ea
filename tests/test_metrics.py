"""Metrics over a small star, worked out by hand, and values filled into listings."""

import datetime as dt

import pytest

from pricelens import tasks
from pricelens.operators.imputation import BRAND, CATEGORY, SUBCATEGORY, fill_from_lookup
from pricelens.plans import metrics as mx
from pricelens.plans.category_model import train_and_predict
from pricelens.plans.warehouse import STAR_INPUTS, Star

FACTS = [  # product, seller, date, time, price, discount, percentage, pieces, available, discounted
    ("p1", "s1", 20260101, 90000, 10.0, 2.0, 20.0, 1.0, 1, 1),
    ("p1", "s1", 20260103, 90000, 20.0, 0.0, 0.0, 3.0, 1, 0),
    ("p2", "s1", 20260112, 210000, None, None, None, None, 0, 0),
    ("p2", "s2", 20260112, 210000, 6.0, 3.0, 50.0, 2.0, 1, 1),
]


@pytest.fixture(scope="module")
def star(spark):
    table = spark.createDataFrame
    return Star(
        staged=None,
        dim_product=table([("p1", "home", "lamps", "acme"), ("p2", "food", None, "zenora")], "product_sk string, product_category string, product_subcategory string, product_brand string"),
        dim_seller=table([("s1", "One", 0), ("s2", "Two", 1)], "seller_sk string, product_seller string, product_is_marketplace_seller int"),
        dim_date=table([(20260101, 0), (20260103, 1), (20260112, 0)], "date_id long, is_weekend int"),
        dim_time=table([(90000, "morning"), (210000, "night")], "time_id int, part_of_day string"),
        fact_product=table(FACTS, "product_sk string, seller_sk string, date_id long, time_id int, product_current_price double, product_discount_amount double, "
                                  "product_discount_percentage double, product_count double, product_availability int, product_has_discount int"))


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_totals_skip_nulls(star):
    assert rows(mx.metrics(star)) == [(12.0, 20.0, 6.0, 5.0, 70 / 3, 6.0, 4)]


@pytest.mark.parametrize("by, expected", [
    (["product_seller", "product_is_marketplace_seller"], [("One", 0, 15.0, 3), ("Two", 1, 6.0, 1)]),
    (["product_brand"], [("acme", 15.0, 2), ("zenora", 6.0, 2)]),
    (["product_category", "product_subcategory"], [("food", None, 6.0, 2), ("home", "lamps", 15.0, 2)]),
    (["part_of_day"], [("morning", 15.0, 2), ("night", 6.0, 2)]),
    (["is_weekend"], [(0, 8.0, 3), (1, 20.0, 1)]),
    (["product_availability", "product_has_discount"], [(0, 0, None, 1), (1, 0, 20.0, 1), (1, 1, 8.0, 2)]),
])
def test_metrics_by_attributes(star, by, expected):
    assert rows(mx.metrics(star, by, measures=["avg_product_price", "fact_rows"])) == expected


def test_filters_and_months(star):
    found = mx.metrics(star, ["product_seller"], grain="month", filters={"product_category": ["food"], "product_availability": [1]}, measures=["sum_of_discounts"])
    assert rows(found) == [("Two", dt.date(2026, 1, 1), 3.0)]
    with pytest.raises(ValueError):
        mx.metrics(star, ["shoe_size"])


def test_periods_without_facts(star):
    days = {row.date_day: (row.avg_product_price, row.fact_rows) for row in mx.metrics_by_day(star).collect()}
    assert len(days) == 12 and days[dt.date(2026, 1, 1)] == (10.0, 1) and days[dt.date(2026, 1, 2)] == (None, 0)
    weeks = {row.week_start: (row.max_product_price, row.fact_rows) for row in mx.metrics_by_week(star).collect()}
    assert weeks == {dt.date(2025, 12, 29): (20.0, 2), dt.date(2026, 1, 5): (None, 0), dt.date(2026, 1, 12): (6.0, 2)}


def test_values_filled_into_listings(spark):
    listings = spark.createDataFrame([(1, "lamp", "red lamp", None, "home", None), (2, "lamp", "lamp", "n/a", None, "Acme"), (3, "", "", None, None, None)],
                                     "id int, class_key string, name_key string, c string, s string, b string")
    lookup = spark.createDataFrame([(CATEGORY, "lamp", "lighting"), (SUBCATEGORY, "lamp", "lamps"), (BRAND, "red lamp", "red")], "target string, cache_key string, predicted_value string")
    filled = fill_from_lookup(listings, lookup, {CATEGORY: "c", SUBCATEGORY: "s", BRAND: "b"})
    assert rows(filled.select("id", *[f"filled_{t}" for t in (CATEGORY, SUBCATEGORY, BRAND)])) == [
        (1, "lighting", "home", "red"), (2, "lighting", "lamps", "Acme"), (3, None, None, "unbranded")]


def test_no_labels_no_predictions(spark):
    predicted, quality = train_and_predict(spark.createDataFrame([("a lamp", None), (None, None)], "title string, category_label string"))
    assert predicted.count() == 0 and predicted.columns == ["title", "predicted_category"] and quality["holdout_titles"] == 0


def test_metrics_work_out_only_the_columns_they_read(spark, small):
    assert tasks._star(spark, small).staged.columns == STAR_INPUTS
    assert set(tasks._star(spark, small, with_staged=True).staged.columns) > set(STAR_INPUTS)


def test_checks_read_the_star_from_stored_silver(spark, small):
    silver, star = tasks._silver_and_star(spark, small)
    assert set(star.dim_seller.inputFiles()) == set(silver.inputFiles())
