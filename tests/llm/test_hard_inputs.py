"""Inputs that once had no end: formats with too few surrogates, tags that never close. All values are made up."""

import re
import time

from pricelens.llm.main_text import TAG, extract
from pricelens.llm.surrogates import replace_entities


def test_more_entities_than_a_format_has_values(spark):
    numbers = [f"+1 {n}" for n in range(200, 1000)]
    rows = [(n, f"Call {number} today.") for n, number in enumerate(numbers)]
    found = [re.search(r"\+1 \d+", row.text).group() for row in replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()]
    assert len(set(found)) == len(numbers) and set(found).isdisjoint(numbers)


def test_one_person_under_several_titles(spark):
    text = "Dr. Oren Tavish came. Mr. Oren Tavish spoke. Mr. Oren left, and Tavish slept."
    new = replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").first().text
    first, last = re.match(r"Dr\. (\w+) (\w+) came", new).groups()
    assert new == text.replace("Oren", first).replace("Tavish", last) and {first, last}.isdisjoint({"Oren", "Tavish"})


def test_unclosed_tag_with_many_attributes(spark):
    start = time.monotonic()
    assert TAG.match("<div " + 'a="1" ' * 20_000 + "<") is None
    assert time.monotonic() - start < 1
    assert TAG.match('<a title="x > y" b=\'>\'>').end() == 23
    assert TAG.match('<a title="5">').group(3) == ' title="5"' and TAG.match('<a title=5">text <b>').end() == 12
    page = "<article><p>" + "A long sentence of the article. " * 9 + "</p></article><div " + 'a="1" ' * 200 + "<p>x"
    rows = extract(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).collect()
    assert rows[0].text.startswith("A long sentence")
