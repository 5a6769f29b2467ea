"""Toxicity scores from averaged subword vectors and a linear softmax.

Every word stands for its own vector and those of its character n-grams, all
in one hashed table, so a misspelt or never seen word lies near the words it
resembles. A text is the mean of its vectors. Vectors and softmax are trained
together on a bounded sample of labelled texts. As the classifier is linear in
the mean, each word contributes a fixed amount; scoring looks words up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shared import WordMemo

BUCKETS = 1 << 18
BATCH = 32


def subwords(word: str) -> list[int]:
    """Buckets of the marked word and its n-grams of 4 to 6 characters."""
    marked = f"<{word}>"
    grams = {marked[i:i + n] for n in range(4, 7) for i in range(len(marked) - n + 1)}
    return [crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams | {marked}]


@dataclass
class ToxicityModel:
    """What one subword adds to the log-odds, and the log-odds of a text without any."""

    weights: np.ndarray
    bias: float
    met: WordMemo | None = None

    def values(self) -> WordMemo:
        """What each word adds and its number of vectors, as one complex number."""
        if self.met is None:
            def value(word: str) -> complex:
                ids = subwords(word)
                return complex(self.weights[ids].sum(), len(ids))
            self.met = WordMemo(value)
        return self.met


def train(labelled: DataFrame, sample_rows: int = 5000, dims: int = 8, updates: int = 600, seed: int = 3) -> ToxicityModel:
    """Fit on at most ``sample_rows`` rows of (doc_id, text, toxic), drawn by a hash of doc_id.

    Rows without a label are ignored; null texts count as empty. Without rows of
    both labels every text scores the share of label 1. Small samples are passed
    over more often, so that the model always gets about ``updates`` steps.
    """
    labelled = labelled.where("toxic in (0, 1)").select("doc_id", "text", "toxic")
    share = sample_rows / max(sample_rows, labelled.count())
    rows = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(sample_rows).collect()
    labels = np.array([r["toxic"] for r in rows], float)
    if not rows or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(rows) + 2)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    memo, texts = WordMemo(lambda w: np.array(subwords(w), np.int32)), []
    for row in rows:
        found = [memo[w] for w in (row["text"] or "").lower().split()] or [np.empty(0, np.int32)]
        ids, counts = np.unique(np.concatenate(found), return_counts=True)
        texts.append((ids.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    return _fit(texts, labels, dims, -(-updates * BATCH // len(texts)), np.random.default_rng(seed))


def _fit(texts, labels: np.ndarray, dims: int, epochs: int, rng: np.random.Generator) -> ToxicityModel:
    """Adagrad on the cross-entropy of the softmax over both labels."""
    vectors = rng.uniform(-0.5, 0.5, (BUCKETS, dims)).astype(np.float32) / dims
    layer, bias = rng.normal(0, 0.1, (dims, 2)), np.zeros(2)
    seen_v, seen_l, seen_b = np.full(BUCKETS, 1e-6, np.float32), np.full((dims, 2), 1e-6), np.full(2, 1e-6)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            means = np.stack([texts[i][1] @ vectors[texts[i][0]] for i in chosen])
            logits = means @ layer + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(chosen)), labels[chosen].astype(int)] -= 1
            chance *= weight[chosen, None] / len(chosen)
            back = (chance @ layer.T).astype(np.float32)
            for i, gradient in zip(chosen, back):
                ids, share = texts[i]
                seen_v[ids] += share**2 * (gradient @ gradient)
                vectors[ids] -= 0.3 * (share / np.sqrt(seen_v[ids]))[:, None] * gradient
            step = means.T @ chance
            seen_l += step**2
            layer -= 0.1 * step / np.sqrt(seen_l)
            step = chance.sum(0)
            seen_b += step**2
            bias -= 0.1 * step / np.sqrt(seen_b)
    return ToxicityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to ``documents`` (text, ...).

    The whole text counts. Null, empty and blank texts get the score of a text
    without words. Existing columns of both names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        values, bias = shared.value.values(), shared.value.bias
        for texts in batches:
            totals = [sum(map(values.__getitem__, text.lower().split()), 0j) if text else 0j for text in texts]
            yield pd.Series([1 / (1 + np.exp(-np.clip(t.real / max(1, t.imag) + bias, -30, 30))) for t in totals], dtype=float)

    return (documents.drop("score", "predicted").withColumn("score", F.pandas_udf(scores, "double")("text"))
            .withColumn("predicted", F.expr("int(score >= 0.5)")))
