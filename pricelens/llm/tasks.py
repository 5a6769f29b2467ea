"""Runnable corpus jobs: each takes a session and the folder that holds the tables.

Tables are read as ``<folder>/<table>.parquet``. Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontaminate, language, main_text, near_text, near_vectors, packing, shared_passages, suffix_tree, surrogates, token_counts, toxicity
from pricelens.llm.shared import written
from pricelens.sources.tables import read_table


def _fold(size: int) -> F.Column:
    """A document's share in cross-validation, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % size


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that fixes all surrogates: runs that must agree set the same one, others get one for the session."""
    if spark.conf.get("spark.pricelens.surrogateKey", None) is None:
        spark.conf.set("spark.pricelens.surrogateKey", secrets.token_hex(32))
    return spark.conf.get("spark.pricelens.surrogateKey")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with a cosine of at least 0.98, grouped by their links."""
    return near_vectors.near_duplicates(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    dictionaries = language.learn_dictionaries(documents.where(_fold(5) != 0))
    found = language.identify(documents.select("doc_id", "text", (_fold(5) == 0).alias("held_out")), dictionaries)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the fewest edits."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return surrogates.replace_entities(read_table(spark, folder, "documents"), surrogate_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token count of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    return token_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens", "n_chars")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(documents.join(labels, "doc_id").where(_fold(5) != 0))
    return toxicity.score(documents, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract(read_table(spark, folder, "pages"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    training = documents.where(_fold(7) != 2)
    words = written(suffix_tree.word_counts(training), "word-counts")
    scored = suffix_tree.score(documents, words, suffix_tree.grow(training, words))
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.8 over runs of four words."""
    return near_text.near_duplicates(read_table(spark, folder, "documents"), words=4, threshold=80)


def shared_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes and more that earlier documents have."""
    left = shared_passages.remove_shared_passages(read_table(spark, folder, "documents"), size=50)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
