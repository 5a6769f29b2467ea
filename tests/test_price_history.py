"""Price reports over a small star schema whose rows are made up for the test."""

import pytest

from pricelens.plans import price_history as ph
from pricelens.plans.quality import staged_quality_by_seller
from pricelens.plans.warehouse import Star, md5_hex
from pricelens.sources.feed_files import load_feeds
from pyspark.sql import functions as F

OFFERS = [
    # url, name, category, seller, date_id, price, discounted
    ("u1", "Kettle X1", "home", "a", 20250106, 100.0, 0),
    ("u1", "Kettle X1", "home", "a", 20250107, 80.0, 0),
    ("u1", "Kettle X1", "home", "a", 20250203, 90.0, 1),
    ("u1", "Kettle X1", "home", "a", 20250204, 0.0, 1),
    ("u2", "kettle x1!", "home", "b", 20250115, 60.0, 1),
    ("u3", "Lamp", None, "b", 20250115, 10.0, 0),
    ("u3", "Lamp", None, "b", 20250315, 10.0, 1),
    ("unknown", "Kettle X1", "home", "c", 20250115, 1.0, 0),
    ("unknown", "Kettle X1", "home", "c", 20250203, 9.0, 1),
]


@pytest.fixture(scope="module")
def star(spark):
    rows = spark.createDataFrame(OFFERS, "product_url string, product_name string, product_category string, "
                                         "product_seller string, date_id long, product_current_price double, product_has_discount int")
    rows = rows.select("*", md5_hex(F.col("product_url")).alias("product_sk"), md5_hex(F.col("product_seller")).alias("seller_sk"),
                       F.lit(0).alias("time_id"), F.col("product_current_price").alias("product_old_price"),
                       F.lit(0.0).alias("product_discount_percentage"), F.lit(1).alias("product_availability"))
    products = rows.select("product_sk", "product_url", "product_name", "product_category").distinct()
    return Star(rows, products, rows.select("seller_sk", "product_seller").distinct(), None, None,
                rows.drop("product_url", "product_name", "product_category", "product_seller"))


def test_price_changes_compare_last_prices_of_weeks(star):
    row, = ph.price_change_events(star).collect()
    assert (row.product_name, row.previous_price, row.current_price, row.change_percentage) == ("Kettle X1", 80.0, 90.0, 12.5)
    assert (str(row.previous_week_start), str(row.week_start)) == ("2025-01-06", "2025-02-03")


def test_unfounded_discounts_look_back_thirty_days(star):
    row, = ph.unfounded_discounts(star).collect()
    assert (row.product_seller, row.date_id, row.lowest_prior_price) == ("a", 20250203, 80.0)


def test_price_index_moves_with_matched_products_only(star):
    rows = {(r.product_category, str(r.month_start)): r for r in ph.category_price_index(star).collect()}
    assert len(rows) == 4
    assert (rows["home", "2025-01-01"].products, rows["home", "2025-01-01"].price_index) == (2, 100)
    assert rows["home", "2025-02-01"].matched_products == 1
    assert rows["home", "2025-02-01"].price_index == pytest.approx(100)
    assert rows[None, "2025-03-01"].matched_products == 1


def test_sellers_are_compared_by_name_key(star):
    dearer = Star(**{**star.__dict__, "fact_product": star.fact_product.filter("date_id <> 20250204")})
    row, = ph.cross_seller_price_comparison(dearer).collect()
    assert (row.sellers, row.cheapest_seller, row.lowest_price, row.highest_price, row.spread_percentage) == (2, "b", 60.0, 90.0, 50.0)


def test_failing_products_per_seller(spark):
    staged = spark.createDataFrame([("a", "u", -1.0), ("a", "u", -1.0), ("a", None, -2.0), ("a", "v", 3.0), ("b", "w", 3.0)],
                                   "product_seller string, product_url string, product_current_price double")
    found = {(r.product_seller, r.test_name, r.column_name): (r.failing_products, r.products)
             for r in staged_quality_by_seller(staged).collect()}
    assert found == {("a", "nonnegative_values", "product_current_price"): (2, 3),
                     ("a", "not_null", "product_url"): (1, 3), ("a", "nonempty_strings", "product_url"): (1, 3)}


def test_a_missing_feed_does_not_stop_the_others(spark, tmp_path):
    file = tmp_path / "one.csv"
    file.write_bytes('title,load_id,product_brand\n" a ""b"", \\c\r\nd ",7,\n"N/A",8,"x"\n'.encode())
    rows, statuses = load_feeds(spark, {"one": str(file), "none": str(tmp_path / "none.csv")})
    assert [(s.feed, s.status, s.rows) for s in statuses] == [("one", "ok", 2), ("none", "failed", 0)]
    assert {(r.feed, r.load_id, r.title, r.product_brand, r.name) for r in rows.collect()} == {
        ("one", 7, ' a "b", \\c\r\nd ', None, None), ("one", 8, "N/A", "x", None)}
