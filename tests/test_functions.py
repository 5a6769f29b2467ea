"""Hand-worked cases for the column expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.functions import calendar as cal
from pricelens.functions import flags, prices, units
from pricelens.functions.text import class_key, clean, name_key, normalise_label, to_number


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw,expected", [
    (" N/A ", None), ("Unknown", None), (" Milk ", " Milk "), ("--", None), ("", None),
    ("n\\a", None), ("nana", "nana"),
])
def test_clean(spark, raw, expected):
    assert one(spark, clean, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("1299", 1299.0), (" 12.5 ", 12.5), ("1,299", None), ("EGP 250", None), ("-3", -3.0),
    ("1e3", 1000.0), ("12d", None), ("N/A", None),
])
def test_to_number(spark, raw, expected):
    assert one(spark, to_number, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Home &amp; Kitchen/Tools+", "home & kitchen tools plus"),
    ("أجهزة منزلية", None), ("N/A", None), ("  Mobiles &amp;amp; Tablets ", "mobiles & tablets"),
    ("O'Bara", "o'bara"), ("tel-amar", "tel amar"),
])
def test_normalise_label(spark, raw, expected):
    assert one(spark, normalise_label, raw) == expected


def test_label_patterns_list_their_letters(spark):
    every = "".join(map(chr, range(33, 1600)))
    assert set(one(spark, normalise_label, every)) - set(" plus") <= set("abcdefghijklmnopqrstuvwxyz0123456789&'")
    assert not set("abcdefghijklmnopqrstuvwxyz0123456789&'") - set(one(spark, normalise_label, every))
    assert not any("a-z" in str(key(F.col("v"))) for key in (normalise_label, name_key))


def test_title_keys_drop_sizes_and_packs_at_word_edges(spark):
    # Made-up titles.
    assert [one(spark, class_key, t) for t in ("rice 500 g a4 bag", "tea pack of 6 x2 1kg", "7up 330ml", "12")] == ["rice a4 bag", "tea x2", "7up", "12"]


def test_normalise_label_is_idempotent(spark):
    df = spark.createDataFrame([("Home &amp; Kitchen/Tools+",), ("A|B,,C",), ("x & y",)], "v string")
    once = df.select(normalise_label(F.col("v")).alias("v"))
    twice = once.select(normalise_label(F.col("v")).alias("v"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_title_keys(spark):
    assert one(spark, name_key, "Milk 1.5 L Pack of 6") == "milk 1 5 l pack of 6"
    assert one(spark, class_key, "Milk 1.5 L Pack of 6") == "milk"
    assert one(spark, class_key, "500 g") == "500 g"
    assert one(spark, name_key, None) == ""


def _prices(spark, strategy, cur, old, label):
    df = spark.createDataFrame([(strategy, cur, old, label)], "s string, c string, o string, l string")
    df = df.select("*", *[v.alias(k) for k, v in prices.price_inputs(F.col("c"), F.col("o")).items()])
    c, o = prices.repaired_prices(F.col("s"), F.col("_c_num"), F.col("_o_num"), F.col("l"))
    row = df.select(c.alias("cur"), o.alias("old")).first()
    return row.cur, row.old


def test_swap(spark):
    assert _prices(spark, "swap", "100", "80", None) == (80.0, 100.0)
    assert _prices(spark, "swap", "50", None, None) == (50.0, 50.0)
    assert _prices(spark, "swap", "1,299", "1500", None) == (0.0, 1500.0)


def test_from_label(spark):
    assert _prices(spark, "from_label", "90", None, "10 EGP") == (90.0, 100.0)
    assert _prices(spark, "from_label", "75", None, "25%") == (75.0, 100.0)
    assert _prices(spark, "from_label", "75", None, "25") == (75.0, 75.0)
    assert _prices(spark, "from_label", "75", None, "100%") == (75.0, 75.0)


def test_from_percent(spark):
    cur, old = _prices(spark, "from_percent", "91", None, "9.5%")
    assert cur == 91.0 and old == pytest.approx(100.0)
    assert _prices(spark, "from_percent", "75", None, "100%") == (75.0, 75.0)


def test_unknown_strategy_keeps_raw(spark):
    assert _prices(spark, "legacy", "75", None, "10%") == (75.0, None)


def test_discount(spark):
    df = spark.createDataFrame([(80.0, 100.0), (50.0, 50.0), (0.0, 1500.0)], "c double, o double")
    rows = df.select(*[v.alias(k) for k, v in prices.discount_columns(F.col("c"), F.col("o")).items()]).collect()
    assert [tuple(r) for r in rows] == [(20.0, 20.0, 1), (0.0, 0.0, 0), (1500.0, 100.0, 1)]


def test_availability_strategies(spark):
    rows = [("stock_string", "IN_STOCK", 0.0), ("stock_string", "out_of_stock", 0.0),
            ("stock_string", "unavailable", 0.0), ("stock_string", None, 0.0),
            ("price_fillna", "no", 10.0), ("price_fillna", "out_of_stock", 10.0),
            ("price_fillna", None, 10.0), ("price_positive", "yes", 0.0)]
    df = spark.createDataFrame(rows, "s string, r string, p double")
    got = [r.f for r in df.select(flags.availability_flag(F.col("s"), F.col("r"), F.col("p")).alias("f")).collect()]
    assert got == [1, 0, 1, 0, 0, 1, 1, 0]


@pytest.mark.parametrize("raw,expected", [
    (" YES ", 1), ("غير متوفر", 0), ("maybe", 0), ("7", 7), ("in_stock", 1), ("In Stock", 1), (None, 0),
])
def test_availability_words(spark, raw, expected):
    assert one(spark, flags.availability_word_flag, raw) == expected


def test_image_policy(spark):
    df = spark.createDataFrame([("placeholder", "x/PlaceHolder.png"), ("basic", "N/A"),
                                ("unknown", "unknown"), ("basic", "")], "p string, u string")
    cols = flags.image_columns(F.col("p"), F.col("u"))
    got = [tuple(r) for r in df.select(cols["product_image_url"], cols["product_has_image_url"]).collect()]
    assert got == [("missing_url", 0)] * 4


@pytest.mark.parametrize("weight,title,expected", [
    (None, "Rice 1.5kg", ("Kilogram", 1.5, 1.0)),
    (None, "Eggs 12 pcs", ("Piece", 0.0, 12.0)),
    (None, "Fan X440LB", ("Piece", 0.0, 1.0)),
    ("16 oz", "x", ("Oz", 16.0, 1.0)),
    ("500", "x", ("Piece", 0.0, 500.0)),
    ("N/A", "Juice 2 liters", ("Liter", 2.0, 1.0)),
])
def test_units(spark, weight, title, expected):
    df = spark.createDataFrame([(weight, title)], "w string, t string")
    cols = units.unit_columns(F.col("w"), F.col("t"))
    row = df.select(cols["product_measuring_unit"], cols["product_weight"], cols["product_count"]).first()
    assert tuple(row) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2026-06-13 13:40:38", dt.datetime(2026, 6, 13, 16, 40, 38)),
    ("2025-12-31 22:00:00", dt.datetime(2026, 1, 1, 0, 0, 0)),
    ("2025-06-04 01:56:46+02:00", dt.datetime(2025, 6, 4, 2, 56, 46)),
    ("2025-01-16T04:35:26.5Z", dt.datetime(2025, 1, 16, 6, 35, 26, 500000)),
    (None, dt.datetime(2026, 6, 30, 3, 0, 0)),
    ("13/06/2026 13:40", dt.datetime(2026, 6, 30, 3, 0, 0)),
    ("2025-02-30 10:00:00", dt.datetime(2026, 6, 30, 3, 0, 0)),
    ("2027-01-01 00:00:00", dt.datetime(2026, 6, 30, 3, 0, 0)),
])
def test_event_local(spark, raw, expected):
    assert one(spark, cal.event_local, raw) == expected


def test_calendar_and_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 13, 16, 40, 38),), (dt.datetime(2026, 1, 1, 0, 0, 0),)],
                               "ts timestamp_ntz")
    d = df.select(*[v.alias(k) for k, v in cal.calendar_columns(F.to_date("ts")).items()],
                  *[v.alias(k) for k, v in cal.clock_columns(F.col("ts")).items()]).collect()
    a, b = d
    assert (a.date_id, a.day_name, a.is_weekend, a.day_of_year, a.week_of_year, a.season) == \
        (20260613, "Saturday", True, 164, 24, "Summer")
    assert (a.time_id, a.part_of_day, a.hour_12, a.time_12, a.meridiem) == (164038, "afternoon", 4, "04:40:38", "PM")
    assert (b.date_id, b.day_name, b.is_year_start, b.time_id, b.hour_12, b.meridiem, b.part_of_day, b.is_midnight) == \
        (20260101, "Thursday", True, 0, 12, "AM", "night", True)
