"""Every data-quality check finds exactly the faults planted in a small star schema made up for the test."""

import datetime as dt

import pytest

from pricelens.plans import quality as qa
from pricelens.plans.warehouse import Star

DAY = dt.date(2026, 6, 25)


@pytest.fixture(scope="module")
def silver(spark):
    return spark.createDataFrame([
        ("Lamp", "https://a.example/1", "x", DAY, 20260625, 90000, 2026, "June", 1, 5.0),
        ("Lamp", "ftp://a.example/2", "x", DAY, 20260625, 90000, 2026, "June", 1, 5.0),
        (" ", "https://a.example/3", "x", DAY, 20260625, 90000, 2026, "Juno", 2, -1.0),
        ("Lamp", "https://a.example/4", None, DAY, 20260625, 90000, 2031, "June", 0, 5.0),
    ], "product_name string, product_url string, product_seller string, date date, date_id long, time_id int, "
       "year int, month_name string, product_availability int, product_current_price double")


@pytest.fixture(scope="module")
def star(spark):
    products = spark.createDataFrame([
        ("p1", "https://a.example/1", 1, "https://a.example/1.png"),
        ("p2", "https://a.example/2", 1, "missing_url"),
        ("p2", "https://a.example/3", 0, "MISSING_URL"),
        ("p4", "https://a.example/4", 0, None),
    ], "product_sk string, product_url string, product_has_image_url int, product_image_url string")
    sellers = spark.createDataFrame([("s1", "x"), ("s2", "x")], "seller_sk string, product_seller string")
    dates = spark.createDataFrame([
        (20260625, DAY, 6, 2, "Summer", "Thursday", False, False, False, True, False),
        (20260626, DAY + dt.timedelta(1), 6, 3, "Summer", "Friday", True, False, False, True, False),
        (20260627, DAY + dt.timedelta(2), 6, 2, "Winter", "Saturday", True, False, False, True, False),
        (20260628, DAY + dt.timedelta(3), 6, 2, "Summer", "Sunday", True, False, False, True, False),
        (20260629, DAY + dt.timedelta(4), 6, 2, "Summer", "Monday", False, True, False, True, False),
    ], "date_id long, date date, month int, quarter int, season string, day_name string, is_weekend boolean, "
       "is_winter boolean, is_spring boolean, is_summer boolean, is_autumn boolean")
    times = spark.createDataFrame([
        (90000, "AM", True, False, True, False, False, False),
        (1, "AM", True, True, False, False, False, True),
        (2, "PM", True, False, False, False, False, True),
        (3, "AM", True, False, True, False, False, True),
        (150000, "PM", False, True, False, False, False, False),
    ], "time_id int, meridiem string, is_am boolean, is_pm boolean, is_morning boolean, is_afternoon boolean, "
       "is_evening boolean, is_night boolean")
    fact = spark.createDataFrame([
        ("f1", "p1", "s1", 20260625, 90000, 80.0, 100.0, 20.0, 20.0, 1),
        ("f2", "p2", "s1", 20260625, 90000, 80.0, 100.0, 30.0, 20.0, 1),
        ("f3", "no product", "s1", 20260625, 90000, 80.0, 100.0, 20.0, 25.0, 1),
        ("f4", "p1", None, 20260626, 90000, 100.0, 90.0, -10.0, -11.11, 1),
        ("f5", "p1", "s1", 20260101, 1, 50.0, 50.0, 5.0, 0.0, 0),
        ("f1", "p1", "s1", 20260625, 90000, 50.0, 50.0, 0.0, 0.0, 0),
        ("f7", "p1", "s1", 20260625, 77, 50.0, 50.0, 0.0, 0.0, 0),
    ], "fact_id string, product_sk string, seller_sk string, date_id long, time_id int, product_current_price double, "
       "product_old_price double, product_discount_amount double, product_discount_percentage double, product_has_discount int")
    staged = spark.createDataFrame([("Lamp", "https://a.example/1", -2.0), ("Lamp", "https://a.example/1", 2.0)],
                                   "product_name string, product_url string, product_current_price double")
    return Star(staged, products, sellers, dates, times, fact)


def test_row_checks_name_the_planted_rows(star):
    found = lambda df: {tuple(r) for r in df.collect()}
    assert found(qa.clock_consistency(star.dim_time)) == {
        (1, "am_pm"), (2, "am_pm"), (3, "one_part_of_day"), (150000, "one_part_of_day")}
    assert found(qa.calendar_consistency(star.dim_date)) == {
        (20260626, "quarter_month"), (20260627, "season_month"), (20260628, "weekend_day_name"), (20260629, "one_season")}
    assert found(qa.discount_consistency(star.fact_product)) == {
        ("f2", "amount"), ("f3", "percentage"), ("f4", "flag_set"), ("f5", "flag_clear")}
    assert found(qa.image_flag_mismatches(star.dim_product)) == {("p2", 1, "missing_url"), ("p4", 0, None)}
    assert found(qa.fact_grain_repeats(star.fact_product)) == {("p1", 20260625, 90000, 2)}
    assert found(qa.relationship_counts(star)) == {
        ("product_sk", 1, 0), ("seller_sk", 0, 1), ("date_id", 1, 0), ("time_id", 1, 0)}


def test_suite_reports_each_planted_fault_and_nothing_else(silver, star):
    rows = qa.quality_suite(silver, star, as_of=dt.date(2026, 6, 30)).collect()
    assert {(r.check_name, r.table_name, r.column_name): r.failures for r in rows if r.status == "fail"} == {
        ("not_null", "silver", "product_seller"): 1,
        ("not_null", "dim_product", "product_image_url"): 1,
        ("not_null", "fact_product", "seller_sk"): 1,
        ("accepted_values", "silver", "month_name"): 1,
        ("boolean_values", "silver", "product_availability"): 1,
        ("accepted_range", "silver", "year"): 1,
        ("accepted_range", "fact_product", "product_discount_percentage"): 1,
        ("not_empty_string", "silver", "product_name"): 1,
        ("not_empty_string", "silver", "product_seller"): 1,
        ("positive_value", "silver", "product_current_price"): 1,
        ("positive_value", "staged_listings", "product_current_price"): 1,
        ("positive_value", "fact_product", "product_discount_amount"): 1,
        ("positive_value", "fact_product", "product_discount_percentage"): 1,
        ("valid_url", "silver", "product_url"): 1,
        ("unique", "dim_product", "product_sk"): 1,
        ("unique", "dim_seller", "product_seller"): 1,
        ("unique", "fact_product", "fact_id"): 1,
        ("relationships", "fact_product", "product_sk"): 1,
        ("relationships", "fact_product", "seller_sk"): 1,
        ("relationships", "fact_product", "date_id"): 1,
        ("relationships", "fact_product", "time_id"): 1,
        ("clock_consistency", "dim_time", None): 4,
        ("calendar_consistency", "dim_date", None): 4,
        ("image_flag", "dim_product", None): 2,
        ("discount_consistency", "fact_product", None): 4,
        ("fact_grain", "fact_product", None): 1,
        ("fact_reconciliation", "fact_product", None): 3,
    }
    assert [(r.check_name, r.failures) for r in rows if r.status == "warn"] == [("freshness", 0)]


@pytest.mark.parametrize("day, status", [(28, "pass"), (29, "warn"), (33, "error")])
def test_freshness_by_age(silver, day, status):
    as_of = dt.date(2026, 6, 1) + dt.timedelta(day - 1)
    assert qa.freshness(silver, as_of).first().status == status
