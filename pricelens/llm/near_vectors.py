"""Near-duplicate vectors by product quantisation with inverted lists.

Unit vectors are dealt to coarse lists; what remains after subtracting a list's
centre is coded per subspace. A vector probes its own list and every later one
that could hold a partner: for two vectors at distance r, the cell border between
their lists is no further than r from either, so each pair meets exactly once.
Within a list, asymmetric distances come from one lookup table per query, and
only codes within r plus their own coding error go on to the exact cosine. A task
returns, for each vector, the number of partners and only the links that connect
something new, so a dense group costs rows by its size, not by its pairs. Both
bounds are exact, so no link is lost; the
quantiser, fitted on a bounded sample, only decides how much work is saved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shared import connected_components, written

BLOCK = 4096
LINKS = "a long, b long, others long"


@dataclass
class Quantiser:
    """Coarse centres (lists x dims) and residual codebooks (subspaces x codes x dims per subspace)."""

    centres: np.ndarray
    books: np.ndarray

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest list, codes and the length of what the codes miss, for unit vectors."""
        lists = _distances(units, self.centres).argmin(1)
        rest = (units - self.centres[lists]).reshape(len(units), len(self.books), -1)
        codes = np.stack([_distances(rest[:, i], book).argmin(1) for i, book in enumerate(self.books)], 1)
        coded = np.stack([book[codes[:, i]] for i, book in enumerate(self.books)], 1)
        return lists, codes, np.sqrt(((rest - coded) ** 2).sum((1, 2)))

    def probes(self, units: np.ndarray, radius: float) -> np.ndarray:
        """Which lists may hold a vector within ``radius``, as a boolean matrix."""
        squared = _distances(units, self.centres)
        nearest = squared.argmin(1)
        between = np.sqrt(_distances(self.centres, self.centres))[nearest]
        return squared - squared[np.arange(len(units)), nearest][:, None] <= 2 * radius * between + 1e-9


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ y.T + (y**2).sum(1), 0)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def fit_quantiser(sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64, seed: int = 7) -> Quantiser:
    """Fit on unit vectors; the number of subspaces is lowered until it divides the dimensions."""
    rng = np.random.default_rng(seed)
    subspaces = next(s for s in range(min(subspaces, sample.shape[1]), 0, -1) if sample.shape[1] % s == 0)
    centres = _k_means(sample, lists, rng)
    rest = sample - centres[_distances(sample, centres).argmin(1)]
    parts = rest.reshape(len(sample), subspaces, -1)
    return Quantiser(centres, np.stack([_k_means(parts[:, i], codes, rng) for i in range(subspaces)]))


def _units(vectors) -> np.ndarray:
    matrix = np.stack(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(1)[:, None]
    return matrix / np.sqrt((matrix**2).sum(1))[:, None]


class _Forest:
    """Which of ``size`` vectors are connected already, so that a dense group needs few links."""

    def __init__(self, size: int):
        self.tree = np.arange(size)

    def join(self, partners: np.ndarray) -> np.ndarray:
        """Connect the partners of one query; returns one of them from each tree joined."""
        trees, first = np.unique(self.tree[partners], return_index=True)
        if len(trees) > 1:
            self.tree[np.isin(self.tree, trees)] = trees[0]
        return partners[first]


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.98, lists: int = 64, sample_rows: int = 16_384) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label with a cosine of at least ``min_cosine``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept. Vectors that are null, empty or zero,
    or hold null or non-finite components, and vectors without a label link
    with nothing, nor do vectors of different lengths. The quantiser is fitted
    on at most ``sample_rows`` distinct vectors; every vector is indexed.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = F.expr("""label is not null and size(embedding) > 0 and forall(embedding,
        x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)""")
    # Adding zero makes -0 equal 0; components keep their type, so that floats stay small.
    members = vectors.where(usable).withColumn("vector", F.expr("transform(embedding, x -> x + float(0))"))
    classes = written(members.groupBy("label", "vector").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vector-classes")
    links = _links(classes, min_cosine, lists, sample_rows)
    linked = links.groupBy("a").agg(F.sum("others").alias("others"))
    classes = (classes.join(linked, F.col("rep") == F.col("a"), "left")
               .join(connected_components(links), F.col("rep") == F.col("node"), "left")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    found = members.select("vec_id", "label", "vector").join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _links(classes: DataFrame, min_cosine: float, lists: int, sample_rows: int) -> DataFrame:
    """Links (a, b) that connect every component of distinct vectors.

    ``others`` sums, over the rows of ``a``, to the number of vectors linked with it;
    a row may carry a count alone, with ``b`` the same as ``a``.
    """
    spark = classes.sparkSession
    found = []
    for size in [r[0] for r in classes.select(F.size("vector")).distinct().collect()]:
        same = classes.where(F.size("vector") == size)
        sample = [r[0] for r in same.orderBy(F.xxhash64("rep")).limit(sample_rows).select("vector").collect()]
        model = spark.sparkContext.broadcast(fit_quantiser(_units(sample), lists))
        found.append(_links_of_size(same, model, min_cosine))
    empty = spark.createDataFrame([], LINKS)
    links = empty
    for part in found:
        links = links.union(part)
    return written(links, "vector-links")


def _links_of_size(classes: DataFrame, model, min_cosine: float) -> DataFrame:
    radius = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start:start + BLOCK].reset_index(drop=True)
                units = _units(part["vector"])
                lists, codes, missed = model.value.encode(units)
                later = np.arange(len(model.value.centres)) >= lists[:, None]
                rows, probed = np.nonzero(model.value.probes(units, radius) & later)
                yield part.assign(list=lists, codes=list(codes.astype(np.int16)), missed=missed, query=False, home=True)
                yield part.iloc[rows].assign(list=probed, codes=None, missed=0.0, query=True, home=probed == lists[rows])

    members = classes.select("label", "rep", "copies", "vector")
    columns = ", ".join(f"{name} {kind}" for name, kind in members.dtypes)
    entries = written(members.mapInPandas(
        indexed, f"{columns}, list int, codes array<short>, missed double, query boolean, home boolean"), "vector-index")
    # Long lists are cut into blocks on both sides, so that no task holds more than two blocks.
    blocks = entries.groupBy("label", "list").agg(F.expr(f"int(ceil(count_if(not query) / {BLOCK}))").alias("base_blocks"),
                                                  F.expr(f"int(ceil(count_if(query) / {BLOCK}))").alias("query_blocks")).where("base_blocks > 0")
    own = lambda n: F.array(F.expr(f"int(pmod(xxhash64(rep), {n}))"))
    every = lambda n: F.expr(f"sequence(0, {n} - 1)")
    dealt = (entries.join(blocks, ["label", "list"])
             .withColumn("base_block", F.explode(F.when(F.col("query"), every("base_blocks")).otherwise(own("base_blocks"))))
             .withColumn("query_block", F.explode(F.when(F.col("query"), own("query_blocks")).otherwise(every("query_blocks")))))

    def compared(key, rows: pd.DataFrame) -> pd.DataFrame:
        base, asked = rows[~rows["query"]], rows[rows["query"]]
        if base.empty or asked.empty:
            return pd.DataFrame({"a": [], "b": [], "others": []}, dtype="int64")
        quantiser, units, queries = model.value, _units(base["vector"]), _units(asked["vector"])
        codes, limit = np.stack(base["codes"]), (radius + base["missed"].to_numpy()) ** 2
        rest = (queries - quantiser.centres[key[1]]).reshape(len(queries), len(quantiser.books), -1)
        reps, copies = base["rep"].to_numpy(), base["copies"].to_numpy()
        asking, asking_copies, home = asked["rep"].to_numpy(), asked["copies"].to_numpy(), asked["home"].to_numpy(bool)
        answered = np.zeros(len(base), np.int64)
        forest = _Forest(len(base))
        found = []
        for start in range(0, len(queries), 256):
            tables = [_distances(rest[start:start + 256, i], book) for i, book in enumerate(quantiser.books)]
            far = sum(table[:, codes[:, i]] for i, table in enumerate(tables))
            q, b = np.nonzero(far <= limit + 1e-9)
            once = ~home[start + q] | (asking[start + q] < reps[b])
            q, b = q[once], b[once]
            near = np.einsum("ij,ij->i", queries[start + q], units[b]) >= min_cosine
            q, b = q[near], b[near]
            np.add.at(answered, b, asking_copies[start + q])
            for row, partners in zip(np.unique(q), np.split(b, np.flatnonzero(np.diff(q)) + 1)):
                joined = forest.join(partners)
                found += [(asking[start + row], reps[b], 0) for b in joined[1:]]
                found.append((asking[start + row], reps[joined[0]], copies[partners].sum()))
        found += [(reps[b], reps[b], answered[b]) for b in np.flatnonzero(answered)]
        return pd.DataFrame(found, columns=["a", "b", "others"], dtype="int64")

    return dealt.groupBy("label", "list", "base_block", "query_block").applyInPandas(compared, LINKS)
