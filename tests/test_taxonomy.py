"""Each level of the category and brand cascades, and the star's choice of rows, on rows worked out by hand."""

import datetime as dt
import random

import pytest

from pricelens.operators.taxonomy import Taxonomy, required_text
from pricelens.plans import warehouse as wh

ALIASES = [("category", "Tea", "Drinks"), ("subcategory", "GREEN &amp; tea", "Tea Bags")]
RULES = [("category", 1, "l.mp", "Other"), ("category", 0, "lamp", "Home"), ("subcategory", 0, "bulb", "Lights")]


@pytest.fixture(scope="module")
def taxonomy(spark):
    return Taxonomy.from_tables(spark.createDataFrame(ALIASES, "level string, alias string, label string"),
                                spark.createDataFrame(RULES, "level string, position int, pattern string, label string"),
                                spark.createDataFrame([(" Zenora ",)], "word string"))


@pytest.mark.parametrize("category, subcategory, title, expected", [
    ("Tea", "lamp", "x", ("Drinks", None)),
    ("Desk-lamp", "tea", "x", ("Home", None)),
    ("limp", "tea", "x", ("Other", None)),
    (None, "TEA", "lamp", ("Drinks", None)),
    ("N/A", "lamps", "x", ("Home", None)),
    ("green & tea", "bulb", "x", (None, "Lights")),
    ("green & tea", None, "bulb", (None, "Tea Bags")),
    ("bulb", None, "x", (None, "Lights")),
    ("zenora", None, "Bulb lamp", ("Home", "Lights")),
    (None, None, None, (None, None)),
])
def test_category_cascade(spark, taxonomy, category, subcategory, title, expected):
    row = spark.createDataFrame([(category, subcategory, title)], "product_category string, product_subcategory string, title string")
    assert taxonomy.with_categories(row).select("category_label", "subcategory_label").first() == expected


@pytest.mark.parametrize("brand, category, subcategory, strategy, expected", [
    ("ACME co", "zenora", "zenora", "title_only", ("Acme Co", "brand_column")),
    ("none", "ZENORA", None, "title_only", ("Zenora", "category_brand_noise")),
    (None, "tea", "Zenora", "title_only", ("Zenora", "subcategory_brand_noise")),
    (None, "tea", None, "first_token", ("Kettle", "product_name_first_token")),
    (None, "tea", None, "combine_first", (None, "llm_pending")),
])
def test_brand_cascade(spark, taxonomy, brand, category, subcategory, strategy, expected):
    row = spark.createDataFrame([(brand, category, subcategory, "Kettle X1", strategy)],
                                "product_brand string, product_category string, product_subcategory string, title string, brand_strategy string")
    assert taxonomy.with_brand(row).select("brand_label", "brand_source").first() == expected


@pytest.mark.parametrize("pattern, letters", [
    (r"\bair\s+fryers?\b", "fryer"), ("l.mp", None), ("lamps?", "lamp"), ("(tea|coffee) mug", "mug"), ("tea|coffee", None), ("(?i)tea", None),
    ("[abc]ottle", "ottle"), (r"\u0074ea", None), ("te*apot", "apot"), ("((a|b)c)+x", None), ("شاي", "شاي"), (r"\(tea\)", "tea"), ("tea{0,2}pot", "pot"),
])
def test_required_text(pattern, letters):
    assert required_text(pattern) == letters


def test_many_rules_give_the_same_labels(spark, monkeypatch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcde", k=rng.randint(2, 6))) for _ in range(80)]
    forms = ["{}", r"\b{}s?\b", "{}|{}", "({}|x){}", ".{}$", "^{}", r"{}\s+{}"]
    rules = [(level, place, rng.choice(forms).format(*rng.choices(words, k=2)), f"label {rng.randint(0, 30)}")
             for level in ("category", "subcategory") for place in range(60)]
    rules = spark.createDataFrame(rules, "level string, position int, pattern string, label string")
    taxonomy = Taxonomy.from_tables(spark.createDataFrame(ALIASES, "level string, alias string, label string"), rules, spark.createDataFrame([("ab",)], "word string"))
    text = lambda: rng.choice([None, "", "tea", " ".join(rng.choices(words, k=rng.randint(1, 4)))])
    listings = spark.createDataFrame([(i, text(), text(), text()) for i in range(400)], "id long, product_category string, product_subcategory string, title string")

    def labels():
        return taxonomy.with_categories(listings).select("id", "category_label", "subcategory_label").orderBy("id").collect()

    expected = labels()
    monkeypatch.setattr("pricelens.operators.taxonomy.MANY_RULES", 0)
    assert labels() == expected and len({row.category_label for row in expected}) > 10


def test_many_aliases_give_the_same_labels(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(60)]
    aliases = [(rng.choice(["category", "subcategory"]), rng.choice([w, w.upper(), f" {w} "]), f"label {i}") for i, w in enumerate(words * 3)]
    tables = [spark.createDataFrame([*aliases, ("category", "n/a", "Never"), ("category", None, "Never")], "level string, alias string, label string"),
              spark.createDataFrame(RULES, "level string, position int, pattern string, label string"),
              spark.createDataFrame([(w,) for w in [*words[:9], words[0].upper(), "zenora", None]], "word string")]
    text = lambda: rng.choice([None, "", "N/A", "lamp", "Zenora", *words[:40]])
    listings = spark.createDataFrame([(i, text(), text(), text(), None, "title_only") for i in range(500)],
                                     "id long, product_category string, product_subcategory string, title string, product_brand string, brand_strategy string")

    def labelled():
        taxonomy = Taxonomy.from_tables(*tables)
        df = taxonomy.with_labels(listings)
        return taxonomy, df.columns, df.orderBy("id").select("id", "category_label", "subcategory_label", "brand_label", "brand_source").collect()

    literal, columns, expected = labelled()
    monkeypatch.setattr("pricelens.operators.taxonomy.MANY_WORDS", 10)
    joined, joined_columns, found = labelled()
    assert literal.words is None and joined.words is not None and not joined.brand_words and not joined.aliases["category"]
    assert found == expected and sorted(joined_columns) == sorted(columns)
    assert len({r.category_label for r in expected}) > 10 and "category_brand_noise" in {r.brand_source for r in expected}


def staged(spark, rows):
    """Staged listings with the given fields; text fields not named are ``-`` and numbers are 0."""
    texts = {"product_name", "product_brand", "product_category", "product_subcategory", "product_url", "product_image_url",
             "product_ram", "product_storage", "product_measuring_unit", "product_seller", "timestamp_timezone"}
    fields = sorted({*wh.PRODUCT_ATTRIBUTES, *wh.FACT_VALUES, "product_seller", "product_is_marketplace_seller",
                     "timestamp_timezone", "date_id", "time_id"})
    schema = ", ".join(f"{f} {'string' if f in texts else 'long'}" for f in fields)
    return spark.createDataFrame([tuple(r.get(f, "-" if f in texts else 0) for f in fields) for r in rows], schema)


def test_star_keeps_the_latest_product_and_one_fact_per_grain(spark):
    rows = staged(spark, [
        dict(product_url="u", product_name="Old", product_seller="b", date_id=20260101, time_id=230000, product_current_price=9),
        dict(product_url="u", product_name="New", product_seller="b", date_id=20260102, time_id=90000, product_current_price=7),
        dict(product_url="u", product_name="Newer", product_seller="a", date_id=20260102, time_id=90000, product_current_price=8),
        dict(product_url="v", product_name="V", product_seller="a", date_id=None, time_id=90000),
    ])
    holidays = spark.createDataFrame([(dt.date(2026, 1, 1), "New Year")], "holiday_date date, name string")
    assert {(r.product_url, r.product_name) for r in wh.dim_product(rows).collect()} == {("u", "New"), ("v", "V")}
    assert {r.product_seller for r in wh.dim_seller(rows).collect()} == {"a", "b"}
    dates = wh.dim_date(rows, holidays)
    assert {(r.date_id, str(r.date), r.day_name, r.holyday_name) for r in dates.collect()} == {
        (20260101, "2026-01-01", "Thursday", "New Year"), (20260102, "2026-01-02", "Friday", "N/A")}
    times = wh.dim_time(rows)
    assert {(r.time_id, r.hour_24, r.meridiem) for r in times.collect()} == {(90000, 9, "AM"), (230000, 23, "PM")}
    facts = wh.fact_product(rows, dates, times)
    assert {(r.date_id, r.time_id, r.product_current_price) for r in facts.collect()} == {(20260101, 230000, 9), (20260102, 90000, 8)}
