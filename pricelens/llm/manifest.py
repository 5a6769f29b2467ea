"""Merkle manifest of a dataset: one digest that vouches for every row.

Each row's digest is a leaf. The leaves of a source form a tree with up to
``FANOUT`` children a node, and the sources' roots form one more tree, whose
root stands for the whole dataset. A row can be proven to belong to it from the
row itself and the digests beside its path, its siblings.

Nodes are labelled with the interval of leaf ranks that they cover. The
ancestor of a leaf is the node of a level whose interval contains its rank:
levels are cut into buckets of equal width, so this containment is a join on
equal buckets. A leaf's siblings below an ancestor are the children whose
intervals don't contain it. Leaves travel in groups of one bottom node, so
that a proof of several kilobytes never crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.shared import written

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 over all fields: each its UTF-8 length, a colon and its text, or a dash if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _ranked(rows: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their rank within their tree (from 0) and the tree's size.

    Rows are sorted over all partitions; only the counts per partition and
    tree are added up to ranks, so a tree may hold any share of the rows.
    """
    ordered = written(rows.repartitionByRange(*[F.col(c).asc_nulls_first() for c in [tree, *order]])
                      .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in [tree, *order]])
                      .withColumn("place", F.monotonically_increasing_id()), name)
    ordered = ordered.withColumn("part", F.shiftright("place", 33))
    mine = Window.partitionBy("tree")
    parts = (ordered.groupBy(F.col(tree).alias("tree"), F.col("part").alias("tree_part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .withColumn("size", F.sum("n").over(mine))
             .withColumn("before", F.sum("n").over(mine.orderBy("tree_part")) - F.col("n")))
    return (ordered.join(parts, F.col(tree).eqNullSafe(F.col("tree")) & (F.col("part") == F.col("tree_part")))
            .withColumn("rank", F.col("before") + F.col("place") - F.col("first"))
            .drop("place", "part", "tree", "tree_part", "first", "n", "before"))


def _parents(nodes: DataFrame, tree: str, level: int) -> DataFrame:
    """The nodes of ``level`` with their children in order: groups of FANOUT nodes of the level below.

    A tree that is down to one node keeps it unchanged.
    """
    width = FANOUT ** level
    return (nodes.groupBy(tree, "size", F.expr(f"low div {width}").alias("bucket"))
            .agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
            .select(tree, "size", "bucket", F.expr("children[0].low").alias("low"), F.expr("element_at(children, -1).high").alias("high"), "children",
                    F.expr(f"if(size > {width // FANOUT}, sha2(array_join(children.digest, ''), 256), children[0].digest)").alias("digest")))


def _beside(children: str, low: str, nodes_each: int) -> str:
    """SQL for a step of a proof: the digests left and right of the child whose interval holds ``low``.

    ``nodes_each`` is how many leaves a full child covers; a tree no larger than that is done below this step.
    """
    part = lambda condition: f"array_join(transform(filter({children}, c -> {condition}), c -> c.digest), '')"
    return f"struct({part(f'c.high < {low}')} as left, {part(f'c.low > {low}')} as right, size <= {nodes_each} as alone)"


def _tree(leaves: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """Groups of leaves (``members``) with their tree's root and the steps from the group's node up to it.

    ``leaves`` has ``digest`` beside the columns named; all its columns return in ``members``.
    """
    ranked = _ranked(leaves, tree, order, name).withColumns({"low": F.col("rank"), "high": F.col("rank")})
    carried = [c for c in leaves.columns if c != tree]
    groups = written(ranked.groupBy(tree, "size", F.expr(f"low div {FANOUT}").alias("bucket"))
                     .agg(F.array_sort(F.collect_list(F.struct("low", "high", *carried))).alias("members"))
                     .withColumns({"low": F.expr("members[0].low"), "high": F.expr("element_at(members, -1).high")})
                     .withColumn("digest", F.expr("if(size > 1, sha2(array_join(members.digest, ''), 256), members[0].digest)")), f"{name}-groups")
    largest = groups.agg(F.max("size")).first()[0] or 0
    nodes, level = groups.select(tree, "size", "low", "high", "digest"), 1
    climbing = groups.select(tree, "size", "low", "members", F.array().cast("array<struct<left: string, right: string, alone: boolean>>").alias("steps"))
    while FANOUT ** level < largest:
        level += 1
        parents = written(_parents(nodes, tree, level), f"{name}-level")
        above = parents.select(F.col(tree).alias("tree"), "bucket", "children")
        climbing = (climbing.join(above, F.col(tree).eqNullSafe(F.col("tree")) & (F.expr(f"low div {FANOUT ** level}") == F.col("bucket")))
                    .select(tree, "size", "low", "members", F.expr(f"array_append(steps, {_beside('children', 'low', FANOUT ** (level - 1))})").alias("steps")))
        nodes = parents.select(tree, "size", "low", "high", "digest")
    roots = nodes.select(F.col(tree).alias("tree"), F.col("digest").alias("root"))
    return climbing.join(roots, F.col(tree).eqNullSafe(F.col("tree"))).select(tree, "size", "members", "steps", "root")


def _members(groups: DataFrame) -> DataFrame:
    """One row per leaf, with all its steps from the leaf itself to the root."""
    return (groups.withColumn("member", F.explode("members"))
            .withColumn("steps", F.expr(f"concat(array({_beside('members', 'member.low', 1)}), steps)")).drop("members"))


def _folded(digest: str, steps: str) -> str:
    """SQL for the root that follows from a leaf and its steps; a lone leaf's step changes nothing."""
    return f"aggregate({steps}, {digest}, (d, s) -> if(s.alone, d, sha2(s.left || d || s.right, 256)))"


def verify(documents: DataFrame, received: str = "text") -> DataFrame:
    """Build the manifest of ``documents`` and check each row, as received, against it.

    ``documents`` has doc_id, source, lang, n_chars and text; the column named
    ``received`` holds the text as it arrived. Returns doc_id, leaf, subroot
    (root of the row's source), root, siblings (the digests of the proof, level
    by level from the leaf up, left to right), folded_root (what the row as
    received and its siblings give) and verified (whether that is the root).

    Within a source, rows ascend by doc_id, null first; rows of equal id by
    their leaf. Null fields count as such, differing from empty ones, and null
    is a source of its own, the first. An empty table gives an empty result.
    Other columns are ignored.
    """
    fields = [F.col(c) for c in FIELDS]
    as_received = F.when(F.col(received).eqNullSafe(F.col("text")), F.lit(None)).otherwise(row_digest([*fields[:-1], F.col(received)]))
    leaves = documents.select("doc_id", "source", row_digest(fields).alias("digest"), as_received.alias("received"))
    sources = written(_tree(leaves, "source", ["doc_id", "digest"], "leaves"), "source-trees")
    subroots = sources.select("source", F.col("root").alias("digest")).distinct().withColumn("dataset", F.lit(0))
    dataset = _members(_tree(subroots, "dataset", ["source"], "subroots")).select(
        F.col("member.source").alias("of"), F.col("steps").alias("upper"), F.col("root").alias("dataset_root"))
    return _proven(sources, dataset)


def _proven(sources: DataFrame, dataset: DataFrame) -> DataFrame:
    """Every leaf with its proof through its source's tree and that of the sources."""
    joined = _members(sources.join(dataset, F.col("source").eqNullSafe(F.col("of"))))
    return (joined.withColumn("path", F.concat("steps", "upper"))
            .select(F.col("member.doc_id").alias("doc_id"), F.col("member.digest").alias("leaf"), F.col("root").alias("subroot"),
                    F.col("dataset_root").alias("root"), F.expr("array_join(transform(path, s -> s.left || s.right), '')").alias("siblings"),
                    F.expr(_folded("coalesce(member.received, member.digest)", "path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
