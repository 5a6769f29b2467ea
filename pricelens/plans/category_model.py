"""A title-to-category classifier trained on the listings the cascade could label.

Labels come from the category cascade: for each distinct title, its most
frequent category (ties to the smallest label). Titles whose 32-bit hash is 0
modulo 5 are held out for evaluation. The model is a Spark ML pipeline (word
tokens, hashed term frequencies, IDF, multinomial logistic regression), so
training and scoring are distributed like any other Spark job.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def title_labels(labelled: DataFrame) -> DataFrame:
    """One row per distinct non-NULL title: its most frequent category, or NULL.

    ``labelled`` has ``title``, ``category_label`` and optionally ``rows``, the
    number of listing rows each input row stands for.
    """
    weight = F.col("rows") if "rows" in labelled.columns else F.lit(1)
    counts = (labelled.filter(F.col("title").isNotNull())
              .groupBy("title", "category_label").agg(F.sum(weight).alias("n")))
    best = (counts.filter(F.col("category_label").isNotNull())
            .groupBy("title")
            .agg(F.min(F.struct((-F.col("n")).alias("_n"), F.col("category_label"))).alias("_w"))
            .select("title", F.col("_w.category_label").alias("label_text")))
    titles = counts.select("title").distinct()
    return titles.join(best, "title", "left")


QUALITY = ["holdout_accuracy", "baseline_accuracy", "holdout_titles"]


def _pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                           toLowercase=True, minTokenLength=2)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    merged = SQLTransformer(statement="SELECT *, concat(words, pairs) AS tokens FROM __THIS__")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    lr = LogisticRegression(maxIter=30, regParam=0.001, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[words, pairs, merged, tf, idf, lr])


def train_and_predict(labelled: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Predicted categories for unlabelled titles, and held-out quality figures.

    ``labelled`` has ``title`` and ``category_label`` per listing row. Returns
    ``(predictions, {"holdout_accuracy", "baseline_accuracy", ...})``; without
    labelled titles to learn from there are no predictions.
    """
    titles = title_labels(labelled).withColumn(
        "_holdout", F.pmod(F.hash("title"), F.lit(HOLDOUT_MODULUS)) == 0).cache()
    known = titles.filter(F.col("label_text").isNotNull())
    train = known.filter(~F.col("_holdout"))
    test = known.filter(F.col("_holdout"))
    if train.isEmpty():
        return titles.select("title", F.col("label_text").alias("predicted_category")).limit(0), dict.fromkeys(QUALITY, 0.0)
    index = StringIndexer(inputCol="label_text", outputCol="label").fit(train)
    model: PipelineModel = _pipeline().fit(index.transform(train))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category",
                            labels=index.labels)
    scored = to_text.transform(model.transform(test))
    majority = (train.groupBy("label_text").count()
                .orderBy(F.desc("count"), F.asc("label_text")).first())
    quality = scored.agg(
        F.avg((F.col("predicted_category") == F.col("label_text")).cast("double")).alias("acc"),
        F.avg((F.col("label_text") == F.lit(majority.label_text if majority else None))
              .cast("double")).alias("base"),
        F.count(F.lit(1)).alias("n")).first()
    metrics = dict(zip(QUALITY, (float(quality.acc or 0.0), float(quality.base or 0.0), float(quality.n))))
    log.info("category model: %s", metrics)
    unknown = titles.filter(F.col("label_text").isNull()).select("title")
    predicted = to_text.transform(model.transform(unknown))
    return predicted.select("title", "predicted_category"), metrics
