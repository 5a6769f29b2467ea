"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import new_output_path, shared_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to the shared folder: computed once, safe from lost executors."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes, in which the high bytes take next to nothing."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


class WordMemo(dict):
    """Values of words, each computed once; emptied when it holds ``limit`` words.

    Word frequencies are steep, so a bounded table answers nearly every lookup
    and the work per text is one dictionary lookup per word. Words over
    ``longest`` characters are never kept, so the table's size in bytes is
    bounded too. Make one for each task: its memory is free when the task ends.
    """

    def __init__(self, compute: Callable, limit: int = 200_000, longest: int = 64):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.longest = longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; other letters stay as they are."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns a, b) can reach, as (node, component).

    Alternates the two star contractions until the edges are stars around the
    smallest node of their component. A node of any degree costs only
    aggregates and joins; no neighbour list is ever gathered. Nodes without an
    edge to another node have no row.
    """
    shared_folder(edges.sparkSession)

    def settled(df: DataFrame):
        df = df.distinct().checkpoint()
        return df, df.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()

    stars, before = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while before[0]:
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars, after = settled(small.union(lowest))
        if after == before:
            break
        before = after
    return stars.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
