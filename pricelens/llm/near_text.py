"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function maps each distinct shingle of a document to 64 bits; the
``SKETCH`` smallest values are its sketch. Documents are candidates when they
meet in an inverted list of retained values, pass an estimate from their joint
sketch, and are linked only after an exact comparison of their full sets.

Documents with equal sets are one class from the start, so any number of copies
costs one aggregate. Lists are kept for the rarest retained values of each
class only: two sets with the wanted similarity must share at least
``SHARED`` of their retained values (up to a chance of about 1 in 30,000 for a
pair right at the threshold), so they meet in the rarest ``1 - SHARED`` part,
and passages that many documents share hardly form lists. Lists that are long
all the same compare every member with the list's most typical one, the hub;
only members which that leaves unconnected are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest
from zstandard import compress, decompress

from pricelens.llm.shared import WordMemo, ascii_words, connected_components, written

SKETCH = 64
SHARED = 0.59
LONG_LIST = 48
BLOCK = 1024
COLUMNS = 4096


def shingle_set(tokens: list[bytes], words: int, hashes: WordMemo) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` of the ``tokens``.

    A text with fewer words counts as one shorter shingle, one without words has none.
    """
    if not tokens:
        return np.empty(0, np.int64)
    hashed = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    mixed = np.full(len(hashed) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[i:len(hashed) - size + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed ^ (mixed >> np.uint64(32))).view(np.int64))


def _sketches(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts leave their Arrow batch one by one, so that a worker never holds a batch twice."""
        hashes = WordMemo(xxh3_64_intdigest)
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch["text"]:
                values = shingle_set(ascii_words(text.as_py()), words, hashes)
                sizes.append(len(values))
                digests.append(_digest(values))
                sketches.append(values[:SKETCH].copy())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "sketch"])
    return rows


def _digest(values: np.ndarray) -> int:
    return xxh3_64_intdigest(values.tobytes()) - 2**63


def _full_sets(words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordMemo(xxh3_64_intdigest)
        for batch in batches:
            yield pd.DataFrame({"rep": batch["doc_id"],
                                "members": [shingle_set(ascii_words(text), words, hashes).tobytes() for text in batch["text"]]})
    return rows


def _packed_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of whole texts, compressed: a third of the size of their shingle sets."""
    for batch in batches:
        yield pd.DataFrame({"rep": batch["doc_id"], "packed": [compress(b" ".join(ascii_words(text))) for text in batch["text"]]})


def _exact(words: int, threshold: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordMemo(xxh3_64_intdigest)

        @lru_cache(4)
        def members(packed: bytes) -> np.ndarray:
            return shingle_set(decompress(packed).split(), words, hashes)

        def linked(left: bytes, right: bytes) -> bool:
            x, y = members(left), members(right)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= threshold * (len(x) + len(y) - both)

        for batch in batches:
            yield batch.loc[list(map(linked, batch["packed_a"], batch["packed_b"])), ["a", "b"]]
    return rows


def _probable(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs whose joint sketch makes the wanted similarity possible."""
    side = lambda c: sketches.select(F.col("rep").alias(c), F.col("sketch").alias(f"sketch_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_estimate("sketch_a", "sketch_b")).select("a", "b")


def _estimate(a: str, b: str) -> F.Column:
    """Whether enough of the smallest values of both sets together are in both."""
    return F.expr(f"""size(array_intersect({a}, {b})) >= {SHARED} * least(size({a}), size({b}))
        and size(array_intersect(array_intersect({a}, {b}), slice(array_sort(array_union({a}, {b})), 1, {SKETCH})))
            >= {SHARED} * least({SKETCH}, size(array_union({a}, {b})))""")


def near_duplicates(documents: DataFrame, words: int = 4, threshold: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of ``threshold`` percent.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (whether it is the document's own). Null, empty and blank
    texts have no shingles and link with nothing; equal texts always share a
    component; an empty table gives an empty result. Other columns are ignored.
    Rows that repeat an id count as one document in different versions. A row
    without an id gets the component of its copies and is never kept.
    """
    sketched = written(
        documents.select("doc_id", "text").mapInArrow(
            _sketches(words), "doc_id long, n_shingles long, digest long, sketch array<long>"), "sketches")
    full = sketched.where("n_shingles > 0")
    classes = written(full.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("rep"), F.any_value("sketch").alias("sketch")), "text-classes")
    links = _links(documents, classes.where("rep is not null"), words, threshold)
    components = connected_components(links)
    grouped = (full.select("doc_id", "digest", "n_shingles")
               .join(classes.select("digest", "n_shingles", "rep"), ["digest", "n_shingles"])
               .join(components, F.col("rep") == F.col("node"), "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id")))
    alone = sketched.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.expr("doc_id <=> component_id and doc_id is not null"))


def _links(documents: DataFrame, classes: DataFrame, words: int, threshold: int) -> DataFrame:
    """Exactly confirmed links (a, b) that connect every component of classes."""
    lists = written(_rarest_values(classes), "inverted-lists")
    left, right = lists.alias("x"), lists.alias("y")
    close = f"100 * least(x.n_shingles, y.n_shingles) >= {threshold} * greatest(x.n_shingles, y.n_shingles)"
    short = (left.where(f"x.df <= {LONG_LIST}").join(right.where(f"y.df <= {LONG_LIST}"), F.expr(f"x.value = y.value and x.rep < y.rep and {close}"))
             .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")))
    hubs = lists.where(f"df > {LONG_LIST}").groupBy("value").agg(
        F.expr("max_by(struct(rep, n_shingles), struct(weight, rep))").alias("hub")).select("value", "hub.*")
    to_hub = (left.where(f"x.df > {LONG_LIST}").join(hubs.alias("y"), F.expr(f"x.value = y.value and x.rep <> y.rep and {close}"))
              .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")))
    sketches = classes.select("rep", "sketch")
    first = written(_confirmed(_probable(short.union(to_hub).distinct(), sketches), documents, words, threshold), "links")

    long_lists = lists.where(f"df > {LONG_LIST}").select("value", "rep")
    return first if long_lists.isEmpty() else first.union(_links_beside_hubs(first, long_lists, hubs, documents, words, threshold))


def _links_beside_hubs(first: DataFrame, long_lists: DataFrame, hubs: DataFrame, documents: DataFrame, words: int, threshold: int) -> DataFrame:
    """Links of those members of long lists that are not connected with their list's hub.

    Lists with the same hub are one circle. Within it, the unconnected members
    are compared with all others exactly, in blocks of bounded size; only pairs
    that join two components leave a block.
    """
    known = connected_components(first)
    component = lambda c: F.coalesce("component", c).alias(f"{c}_component")
    circles = (long_lists.join(hubs.select("value", F.col("rep").alias("hub")), "value").select("hub", "rep").distinct()
               .join(known, F.col("rep") == F.col("node"), "left").select("hub", "rep", component("rep"))
               .join(known, F.col("hub") == F.col("node"), "left").select("hub", "rep", "rep_component", component("hub"))
               .withColumn("apart", F.expr("rep_component <> hub_component")))
    circles = written(circles, "circles")
    blocks = circles.groupBy("hub").agg(F.expr(f"int(ceil(count_if(apart) / {BLOCK}))").alias("asking"),
                                        F.expr(f"int(ceil(count(*) / {BLOCK}))").alias("answering")).where("asking > 0")
    members = circles.join(blocks, "hub")
    sets = written(documents.select("doc_id", "text").join(members.select(F.col("rep").alias("doc_id")).distinct(), "doc_id")
                   .mapInPandas(_full_sets(words), "rep long, members binary"), "circle-sets")
    asking = members.where("apart").select("hub", "rep", "rep_component", F.lit(True).alias("asks"),
                                           F.expr("int(pmod(xxhash64(rep), asking))").alias("x"), F.explode(F.expr("sequence(0, answering - 1)")).alias("y"))
    answering = members.select("hub", "rep", "rep_component", F.lit(False).alias("asks"),
                               F.explode(F.expr("sequence(0, asking - 1)")).alias("x"), F.expr("int(pmod(xxhash64(rep, 1), answering))").alias("y"))
    return asking.union(answering).join(sets, "rep").groupBy("hub", "x", "y").applyInPandas(_joining_pairs(threshold), "a long, b long")


def _joining_pairs(threshold: int):
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        """Per asking member, one exact link to each other component among those that answer."""
        sets = [np.frombuffer(m, np.int64) for m in rows["members"]]
        sizes = np.array([len(s) for s in sets], np.float32)
        owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
        values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = uses > 1
        column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
        asks = rows["asks"].to_numpy(bool)
        both = np.zeros((asks.sum(), (~asks).sum()), np.float32)
        for start in range(0, int(shared.sum()), COLUMNS):
            part = (column >= start) & (column < start + COLUMNS)
            held = np.zeros((len(sets), COLUMNS), np.float32)
            held[owner[part], column[part] - start] = 1
            both += held[asks] @ held[~asks].T
        union = sizes[asks][:, None] + sizes[~asks] - both
        reps, components = rows["rep"].to_numpy(), rows["rep_component"].to_numpy()
        linked = (100 * both >= threshold * union) & (components[asks][:, None] != components[~asks])
        x, y = np.nonzero(linked)
        found = pd.DataFrame({"a": reps[asks][x], "b": reps[~asks][y], "component": components[~asks][y]})
        return found.drop_duplicates(["a", "component"])[["a", "b"]]
    return pairs


def _rarest_values(classes: DataFrame) -> DataFrame:
    """Inverted lists: the rarest retained values of each class that another class retains too.

    ``df`` is the number of classes that retain the value, ``weight`` tells how
    common the values of the class are together.
    """
    values = classes.select("rep", "n_shingles", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    mine = Window.partitionBy("rep")
    return (values.join(common, "value")
            .withColumn("kept", F.least("n_shingles", F.lit(SKETCH)))
            .withColumn("rank", F.row_number().over(mine.orderBy("df", "value")))
            .withColumn("single", F.col("kept") - F.count("*").over(mine))
            .withColumn("weight", F.sum("df").over(mine) / F.col("kept"))
            .where(f"single + rank <= kept - ceil({SHARED} * kept) + 1")
            .select("value", "df", "rep", "n_shingles", "weight"))


def _confirmed(pairs: DataFrame, documents: DataFrame, words: int, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    pairs = written(pairs, "candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = written(documents.select("doc_id", "text").join(involved, "doc_id").mapInPandas(
        _packed_texts, "rep long, packed binary"), "packed-texts")
    side = lambda c: texts.select(F.col("rep").alias(c), F.col("packed").alias(f"packed_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_exact(words, threshold), "a long, b long")
