"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where docs has the columns of the
``documents`` table, and returns what it keeps; the last one returns the packed
pieces. ``run`` writes every stage's result to the shared folder and reads it
back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontaminate, language, near_text, packing, surrogates
from pricelens.llm.shared import written
from pricelens.llm.tasks import surrogate_key, tokenizer_file
from pricelens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter or between two languages go."""
    judged = language.identify(docs, language.learn_dictionaries(docs))
    return judged.where("not rejected").select(*docs.columns)


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a column row_key that tells rows apart, since ids may repeat or be null."""
    return written(docs.withColumn("row_key", F.monotonically_increasing_id()), "rows")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row of each group of near-duplicates over runs of five words.

    Rows without words are alike only if they share an id.
    """
    rows = _with_row_keys(docs)
    groups = near_text.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"), words=5, threshold=80)
    grouped = groups.withColumnRenamed("doc_id", "row_key").join(rows.select("row_key", "doc_id"), "row_key")
    blank_id = F.expr("if(n_shingles = 0, doc_id, null)")
    kept = (grouped.groupBy(blank_id.alias("blank_id"), F.when(blank_id.isNull(), F.col("component_id")).alias("component"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")).select("first.row_key"))
    return rows.join(kept, "row_key", "left_semi").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _with_row_keys(docs)
    leaks = decontaminate.contaminated(rows.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(*docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by surrogates."""
    replaced = surrogates.replace_entities(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark items", without_benchmark_items),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
