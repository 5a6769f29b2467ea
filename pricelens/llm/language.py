"""Language identification by compression with per-language dictionaries.

A text is encoded with one Zstandard raw-content dictionary per language; the
language whose dictionary makes it smallest wins. Long texts are encoded in
pieces, each on its own, so that every part is judged by the dictionaries and
not by what the text has already said. Only lower-case letters and single
spaces are compared, which keeps capitals, digits and decoration from mattering.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 4000
HAS_LETTER = r"\p{L}"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> str:
    return NOT_LETTERS.sub(" ", text.lower())


def learn_dictionaries(labelled: DataFrame, dictionary_chars: int = 110_000) -> dict[str, bytes]:
    """One dictionary per value of lang, cut from a sample of (doc_id, text, lang).

    Texts are cut into pieces and about ``dictionary_chars`` characters of
    pieces per language are kept, evenly over all texts, so the sample stays
    bounded however large the table is. Null languages and texts are ignored.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    totals = labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("total"))
    share = F.lit(float(dictionary_chars)) / F.col("total")
    pieces = (labelled.join(F.broadcast(totals), "lang")
              .select("lang", "doc_id", "text", share.alias("share"), F.explode(F.expr(f"sequence(0, int(greatest(length(text) - 1, 0) / {PIECE}))")).alias("piece"))
              .withColumn("order", F.expr("xxhash64(doc_id, piece)"))
              .where("pmod(order, 1000000) < share * 1000000")
              .select("lang", "order", F.expr(f"substring(text, piece * {PIECE} + 1, {PIECE})").alias("part")))
    parts: dict[str, list[str]] = {}
    for row in pieces.orderBy("lang", "order").toLocalIterator():
        parts.setdefault(row["lang"], []).append(row["part"])
    return {lang: _letters(" ".join(p))[:dictionary_chars].encode() for lang, p in parts.items()}


def identify(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005, level: int = 6) -> DataFrame:
    """Add lang_pred, score and rejected to ``documents`` (doc_id, text, ...).

    score is 0.5 for a tie between the two best languages and nears 1 as they
    part. rejected marks texts whose margin, the saving over the second best as
    a share of its size, is below ``min_margin``. Texts that are null or hold no
    letter get lang_pred ``und``, score 0 and are rejected. Existing columns of
    the three names are replaced.
    """
    documents = documents.drop("lang_pred", "score", "rejected")
    languages = sorted(dictionaries)
    shared = documents.sparkSession.sparkContext.broadcast(dictionaries)

    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = [zstandard.ZstdCompressor(level=level, write_content_size=False, write_checksum=False, write_dict_id=False,
                                             dict_data=_prepared(shared.value[lang], level)) for lang in languages]
        for texts in batches:
            rows = []
            for text in texts:
                text = _letters(text)
                pieces = [text[i:i + PIECE].encode("utf-8", "replace") for i in range(0, len(text), PIECE)]
                sizes = np.array([sum(len(e.compress(p)) for p in pieces) for e in encoders], float)
                order = sizes.argsort(kind="stable")
                second = sizes[order[1]] if len(sizes) > 1 else 2 * sizes[order[0]]
                rows.append((languages[order[0]], 1 - sizes[order[0]] / second))
            yield pd.DataFrame(rows, columns=["best", "margin"])

    judge = F.pandas_udf(judged, "best string, margin double")
    known = F.coalesce(F.col("text").rlike(HAS_LETTER), F.lit(False)) & F.lit(bool(languages))
    return (documents.withColumn("_judged", judge(F.when(known, F.col("text")).otherwise("")))
            .withColumn("lang_pred", F.when(known, F.col("_judged.best")).otherwise("und"))
            .withColumn("score", F.when(known, 1 / (1 + F.exp(-F.col("_judged.margin") * 20))).otherwise(0.0))
            .withColumn("rejected", ~known | (F.col("_judged.margin") < min_margin))
            .drop("_judged"))


def _prepared(content: bytes, level: int) -> zstandard.ZstdCompressionDict:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=level)
    return dictionary
