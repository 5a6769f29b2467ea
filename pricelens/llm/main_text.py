"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped into one line per block element; lines of navigation,
adverts, forms and the like count as empty. Sums of text length over a sliding
window of lines rise steeply where the article begins and fall where it ends.
The text between that surge and dive is the main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5

INVISIBLE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|head|title|iframe|object|textarea|select|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>",
    re.S | re.I)
# Attributes end at the first > outside of quotes or, if the quotes don't add up, at the first one at all.
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>|\Z)|[^<>]*+)(?:>|\Z)")
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that never hold the article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
# Classes, ids and roles that mark a part as not the article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal newsletter subscribe signup "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar widget related recommended share sharing social comment comments replies respond "
    "discussion disqus footer masthead site-header contentinfo complementary search pagination login".split())
# Ids of sections and headings name their topic; only these mark a part.
ASIDE_SECTIONS = {"comments", "respond", "disqus"}
SECTIONS = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = set("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup "
                     "hr li main menu nav ol p pre search section summary table ul".split())
# Elements that end an open one of the same group, and where the search for it stops.
ENDS_ITEM = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
PARAGRAPH_SCOPE = {"table", "td", "th", "caption", "button", "object"}
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
             "time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


def _is_aside(name: str, attributes: str, inside: bool) -> bool:
    if name in ASIDE or (name == "header" and not inside):
        return True
    if name in ("html", "body", "article", "main"):
        return False
    for kind, *values in NAMES.findall(attributes):
        marks = ASIDE_SECTIONS if kind.lower() == "id" and name in SECTIONS else ASIDE_NAMES
        if not marks.isdisjoint("".join(values).lower().split()):
            return True
    return False


def lines_of(page: str, any_article: bool = False) -> list[tuple[str, bool, int]]:
    """Text blocks in page order, whether each may belong to the article, and the number of its article element or 0.

    A main element counts even within a part marked as not the article; an
    article element there, which may be a comment, only with ``any_article``.
    """
    page = INVISIBLE.sub(" ", page)
    has_article = re.search(r"<(?:article|main)\b", page, re.I) is not None
    lines, parts, open_tags = [], [], []
    # Whether the place is in an excluded part, by its element or only by its name, and in which article.
    outside, named, article, articles = False, False, 0, 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, not outside and (article > 0 or not has_article), article))
        parts.clear()

    def close(names: set[str], scope: set[str] = frozenset()) -> None:
        """End the innermost open element of ``names`` and all within it, unless one of ``scope`` lies between."""
        nonlocal outside, named, article
        at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] in names or open_tags[i][0] in scope), -1)
        if at >= 0 and open_tags[at][0] in names:
            if outside != open_tags[at][1]:
                end_line()
            outside, named, article = open_tags[at][1:]
            del open_tags[at:]

    at = 0
    for tag in TAG.finditer(page):
        parts.append(page[at:tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_line()
        if closing:
            close({name})
            continue
        if name in ENDS_ITEM:
            close(*ENDS_ITEM[name])
        if name in ENDS_PARAGRAPH:
            close({"p"}, PARAGRAPH_SCOPE)
        if name in VOID or attributes.endswith("/"):
            continue
        open_tags.append((name, outside, named, article))
        if name in ("article", "main") and not article:
            if not outside or (named and (name == "main" or any_article)):
                outside = named = False
                articles += 1
                article = articles
        elif not outside and _is_aside(name, attributes, article > 0):
            end_line()
            outside, named = True, name not in ASIDE and name != "header"
    parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The article of a page, blocks separated by an empty line; empty if there is none.

    Truncated pages, unclosed elements and unfinished character references are
    read as browsers read them.
    """
    lines = lines_of(page or "")
    if not any(usable for _, usable, _ in lines):
        lines = lines_of(page or "", any_article=True)
    # Boxes within an article do not interrupt it.
    lines = [(text, usable) for text, usable, article in lines if usable or not article]
    weight = [len(text) if usable else 0 for text, usable in lines]
    if not any(weight):
        return ""
    sums = [sum(weight[max(0, i - WINDOW // 2):i + WINDOW // 2 + 1]) for i in range(len(weight))]
    first = last = max(range(len(weight)), key=sums.__getitem__)
    # The surge and the dive lie where a whole window holds no text.
    while first > 0 and sums[first - 1] > 0:
        first -= 1
    while last + 1 < len(weight) and sums[last + 1] > 0:
        last += 1
    return "\n\n".join(text for text, usable in lines[first:last + 1] if usable)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of each page (page_id, url, html) as text, with its length n_chars."""
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    found = pages.select("page_id", "url", F.pandas_udf(texts, "string")(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
