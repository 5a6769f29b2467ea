"""Category, subcategory and brand resolution from aliases, ordered rules and brand words.

The taxonomy tables are usually small configuration data. Their rows then
turn into literal expressions: aliases into a map lookup, the ordered
rules into one flat ``CASE WHEN rlike`` chain per level, and brand words into an
``IN`` list. The listings resolve their labels with narrow projections and
no join or shuffle, however large they are. Large tables are joined instead:
each distinct text meets the rules whose letters it contains, and no others;
aliases and brand words stay one table that the category texts look up.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import leading_token, normalise_label, title_case

CATEGORY = "category"
SUBCATEGORY = "subcategory"

# Brand strategies under which the first word of the title may name the brand.
TITLE_TOKEN_STRATEGIES = ["title_only", "first_token", "name_first_token"]
LLM_PENDING = "llm_pending"


# Beyond so many rules, texts are joined to the rules that may fit them.
MANY_RULES = 500
GRAM = 3
# Beyond so many aliases and brand words, category texts are joined to them.
MANY_WORDS = 5_000


def required_text(pattern: str) -> str | None:
    """Letters that every text matching ``pattern`` contains; None if none can be told.

    Groups, classes and letters that may be absent are passed over.
    """
    if re.search(r"\(\?|\\[^bBsSdDwW\W]", pattern):
        return None
    plain = re.sub(r"\\.|\[[^\]]*\]", " ", pattern)
    while "(" in plain:
        plain, groups = re.subn(r"\([^()]*\)", " ", plain)
        if not groups:
            return None
    if "|" in plain:
        return None
    runs = re.findall(r"[^\W\d_]+", re.sub(r"\w[?*{]", " ", plain))
    longest = max(runs, key=len, default="")
    return longest if len(longest) >= GRAM else None


def known_words(aliases: DataFrame, brand_words: DataFrame) -> DataFrame:
    """Aliases and brand words by their normalised text: word, category, subcategory, is_brand."""
    none = F.lit(None).cast("string")
    words = (aliases.select(normalise_label(F.col("alias")).alias("word"), "level", "alias", "label", F.lit(False).alias("is_brand"))
             .unionByName(brand_words.select(normalise_label(F.col("word")).alias("word"), none.alias("level"), none.alias("alias"), none.alias("label"),
                                             F.lit(True).alias("is_brand"))))
    labels = [F.min(F.when(F.col("level") == level, F.struct("alias", "label")))["label"].alias(level) for level in (CATEGORY, SUBCATEGORY)]
    return words.where("word is not null").groupBy("word").agg(*labels, F.bool_or("is_brand").alias("is_brand"))


# What is known of a category text lies beside it, whether masked or not.
KNOWN = {"_n_cat": "_known_cat", "_m_cat": "_known_cat", "_n_sub": "_known_sub", "_m_sub": "_known_sub"}
MATCH_TEXTS = ["_n_cat", "_n_sub", "_n_title", "_known_cat", "_known_sub"]


@dataclass
class Taxonomy:
    """Lookups built from the taxonomy tables.

    ``words`` holds aliases and brand words when they are too many for literals:
    per normalised ``word`` its category, subcategory and whether it is a brand.
    """

    aliases: dict[str, dict[str, str]]
    rules: dict[str, list[tuple[str, str]]]
    brand_words: list[str]
    words: DataFrame | None = None

    @classmethod
    def from_tables(cls, aliases: DataFrame, rules: DataFrame, brand_words: DataFrame) -> "Taxonomy":
        """Reads the three tables once each; of aliases and brand words at most ``MANY_WORDS`` reach the driver.

        Normalisation runs in Spark, so aliases and brand words are matched by
        exactly the expression applied to the listings. Of aliases with the same
        normalised text, the smallest gives the label.
        """
        words = known_words(aliases, brand_words)
        entries = words.limit(MANY_WORDS + 1).collect()
        many = len(entries) > MANY_WORDS
        alias_map = {level: {} if many else {r.word: r[level] for r in entries if r[level] is not None} for level in (CATEGORY, SUBCATEGORY)}
        rule_map: dict[str, list[tuple[str, str]]] = {CATEGORY: [], SUBCATEGORY: []}
        seen = set()
        for r in sorted(rules.collect(), key=lambda r: (r.level, r.position)):
            if (r.level, r.position) not in seen:
                seen.add((r.level, r.position))
                rule_map.setdefault(r.level, []).append((r.pattern, r.label))
        return cls(alias_map, rule_map, [] if many else sorted(r.word for r in entries if r.is_brand), words if many else None)

    def alias_of(self, level: str, text: str) -> Column:
        """Label of the alias that the column ``text``, _m_cat or _m_sub, equals."""
        if self.words is not None:
            return F.when(F.col(text).isNotNull(), F.col(f"{KNOWN[text]}.{level}"))
        entries = self.aliases.get(level) or {}
        if not entries:
            return F.lit(None).cast("string")
        m = F.create_map(*[F.lit(x) for kv in sorted(entries.items()) for x in kv])
        return F.try_element_at(m, F.col(text))

    def rule_of(self, level: str, text: Column) -> Column:
        """Label of the first rule, in position order, matching anywhere in the text.

        A text without the letters that a rule needs isn't searched for its pattern.
        """
        out = None
        for pattern, label in self.rules.get(level) or []:
            letters = required_text(pattern)
            fits = text.rlike(pattern) if letters is None else text.contains(letters) & text.rlike(pattern)
            cond = F.coalesce(fits, F.lit(False))
            out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
        return F.lit(None).cast("string") if out is None else out

    def rule_labels(self, texts: DataFrame) -> DataFrame:
        """The labels that the rules give each distinct ``text``: one column per level, NULL where no rule fits.

        Texts that no rule fits are left out.
        """
        rows = [(level, place, pattern, label, required_text(pattern))
                for level, rules in self.rules.items() for place, (pattern, label) in enumerate(rules)]
        rules = texts.sparkSession.createDataFrame(rows, "level string, place int, pattern string, label string, letters string")
        grams = F.expr(f"explode(array_distinct(transform(sequence(1, length(text) - {GRAM - 1}), i -> substring(text, i, {GRAM}))))")
        fitting = (texts.where(F.length("text") >= GRAM).select("text", grams.alias("gram"))
                   .join(rules.withColumn("gram", F.substring("letters", 1, GRAM)), "gram").where("contains(text, letters)")
                   .select("text", "level", "place", "pattern", "label"))
        always = [F.struct(F.lit(level).alias("level"), F.lit(place).alias("place"), F.lit(pattern).alias("pattern"), F.lit(label).alias("label"))
                  for level, place, pattern, label, letters in rows if letters is None]
        if always:
            fitting = fitting.unionByName(texts.select("text", F.inline(F.array(*always))))
        first = [F.min(F.when(F.col("level") == level, F.struct("place", "label")))["label"].alias(level) for level in (CATEGORY, SUBCATEGORY)]
        return fitting.where("rlike(text, pattern)").groupBy("text").agg(*first)

    def _with_rule_labels(self, df: DataFrame, texts: list[str]) -> DataFrame:
        """Adds ``_<level><text>``, the label of the level's first fitting rule, for each of the ``texts`` columns."""
        distinct = df.select(F.explode(F.array(*texts)).alias("text")).where("text is not null").distinct()
        labels = self.rule_labels(distinct)
        for text in texts:
            found = labels.select(F.col("text").alias(text), *[F.col(level).alias(f"_{level}{text}") for level in (CATEGORY, SUBCATEGORY)])
            df = df.join(found, text, "left")
        return df

    def is_brand_word(self, text: str) -> Column:
        """Whether the column ``text``, _n_cat or _n_sub, is a brand word."""
        if self.words is not None:
            return F.coalesce(F.col(f"{KNOWN[text]}.is_brand"), F.lit(False))
        if not self.brand_words:
            return F.lit(False)
        return F.coalesce(F.col(text).isin(*self.brand_words), F.lit(False))

    def masked(self, text: str) -> Column:
        """Normalised category text, or NULL when it is really a brand name."""
        return F.when(~self.is_brand_word(text), F.col(text))

    def with_normalised_texts(self, df: DataFrame, category: str = "product_category",
                              subcategory: str = "product_subcategory",
                              title: str = "title") -> DataFrame:
        """Adds the match texts ``_n_cat``, ``_n_sub`` and ``_n_title``, computed once.

        With many aliases, ``_known_cat`` and ``_known_sub`` hold what is known of the category texts.
        """
        df = df.withColumns({
            "_n_cat": normalise_label(F.col(category)),
            "_n_sub": normalise_label(F.col(subcategory)),
            "_n_title": normalise_label(F.col(title)),
        })
        if self.words is not None:
            for text in ("_n_cat", "_n_sub"):
                entry = F.struct(CATEGORY, SUBCATEGORY, "is_brand").alias(KNOWN[text])
                df = df.join(self.words.select(F.col("word").alias(text), entry), text, "left")
        return df

    def with_categories(self, df: DataFrame, category: str = "product_category",
                        subcategory: str = "product_subcategory",
                        title: str = "title") -> DataFrame:
        """Adds ``category_label`` and ``subcategory_label`` by the five-level cascade.

        For each level the first non-NULL of: alias of its own field, rules on
        its own field, alias of the other field, rules on the other field, rules
        on the title. Category texts that are brand names count as NULL.
        """
        added = "_n_cat" not in df.columns
        if added:
            df = self.with_normalised_texts(df, category, subcategory, title)
        df = df.withColumns({"_m_cat": self.masked("_n_cat"), "_m_sub": self.masked("_n_sub")})
        many = sum(map(len, self.rules.values())) > MANY_RULES
        texts = ["_m_cat", "_m_sub", "_n_title"]
        if many:
            df = self._with_rule_labels(df, texts)

        def rule(level: str, text: str) -> Column:
            return F.col(f"_{level}{text}") if many else self.rule_of(level, F.col(text))

        df = df.withColumns({
            "category_label": F.coalesce(
                self.alias_of(CATEGORY, "_m_cat"), rule(CATEGORY, "_m_cat"),
                self.alias_of(CATEGORY, "_m_sub"), rule(CATEGORY, "_m_sub"),
                rule(CATEGORY, "_n_title")),
            "subcategory_label": F.coalesce(
                self.alias_of(SUBCATEGORY, "_m_sub"), rule(SUBCATEGORY, "_m_sub"),
                self.alias_of(SUBCATEGORY, "_m_cat"), rule(SUBCATEGORY, "_m_cat"),
                rule(SUBCATEGORY, "_n_title")),
        })
        df = df.drop("_m_cat", "_m_sub", *[f"_{level}{text}" for level in (CATEGORY, SUBCATEGORY) for text in texts])
        return df.drop(*MATCH_TEXTS) if added else df

    def with_brand(self, df: DataFrame, brand: str = "product_brand",
                   category: str = "product_category", subcategory: str = "product_subcategory",
                   title: str = "title", strategy: str = "brand_strategy") -> DataFrame:
        """Adds ``brand_label`` and ``brand_source`` from the four-level brand cascade.

        The categories are read raw, before the category cascade replaces them,
        so that a brand written in a category field is found.
        """
        added = "_n_cat" not in df.columns
        if added:
            df = self.with_normalised_texts(df, category, subcategory, title)
        n_cat, n_sub = F.col("_n_cat"), F.col("_n_sub")
        token = F.when(F.col(strategy).isin(*TITLE_TOKEN_STRATEGIES),
                       leading_token(F.col("_n_title")))
        df = df.withColumns({
            "_b0": normalise_label(F.col(brand)),
            "_b1": F.when(self.is_brand_word("_n_cat"), n_cat),
            "_b2": F.when(self.is_brand_word("_n_sub"), n_sub),
            "_b3": token,
        })
        b0, b1, b2, b3 = (F.col(x) for x in ("_b0", "_b1", "_b2", "_b3"))
        df = df.withColumns({
            "brand_label": title_case(F.coalesce(b0, b1, b2, b3)),
            "brand_source": (F.when(b0.isNotNull(), F.lit("brand_column"))
                             .when(b1.isNotNull(), F.lit("category_brand_noise"))
                             .when(b2.isNotNull(), F.lit("subcategory_brand_noise"))
                             .when(b3.isNotNull(), F.lit("product_name_first_token"))
                             .otherwise(F.lit(LLM_PENDING))),
        })
        df = df.drop("_b0", "_b1", "_b2", "_b3")
        return df.drop(*MATCH_TEXTS) if added else df

    def with_labels(self, df: DataFrame) -> DataFrame:
        """Brand, category and subcategory labels from shared match texts."""
        df = self.with_normalised_texts(df)
        df = self.with_brand(df)
        df = self.with_categories(df)
        return df.drop(*MATCH_TEXTS)
