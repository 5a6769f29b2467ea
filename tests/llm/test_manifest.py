"""The Merkle manifest against a plain recursive one, on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pricelens.llm.manifest import verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, root string, now string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(digests):
    """The root of ``digests`` and for each of them its siblings, level by level."""
    nodes, siblings = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for at, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += [d for other, (d, _) in enumerate(run) if other != at]
            above.append((sha("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], ["".join(s) for s in siblings]


def expected(rows):
    """(leaf, subroot, root, siblings) per doc_id."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        trees.append((mine, *climb([leaf(r) for r in mine])))
    root, upper = climb([subroot for _, subroot, _ in trees])
    return {r[0]: (leaf(r), subroot, root, below + above)
            for (mine, subroot, siblings), above in zip(trees, upper) for r, below in zip(mine, siblings)}


@pytest.mark.parametrize("sizes", [[1], [5], [17], [300, 1, 16, 17, 256, 2], [1] * 18])
def test_manifest_matches_recursive_one(spark, sizes):
    rng = random.Random(len(sizes))
    names = [None, "", "é", "z", "Z", "web"] + [f"site{i}" for i in range(20)]
    rows = [(name, rng.choice([None, "en", "de"]), rng.choice([None, 5]), rng.choice([None, "", "Größe", "Text A"]))
            for name, size in zip(names, sizes) for _ in range(size)]
    rng.shuffle(rows)
    rows = [(i * 3, *r, "clashing", None, r[3] if i % 4 else "changed") for i, r in enumerate(rows)]
    want = expected(rows)
    found = verify(spark.createDataFrame(rows, SCHEMA).repartition(5), "now").collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.leaf, row.subroot, row.root, row.siblings) == want[row.doc_id]
        assert row.verified == (row.doc_id // 3 % 4 != 0) == (row.folded_root == row.root)


def test_repeated_null_and_no_rows(spark):
    rows = [(None, "a", None, None, None), (None, "a", None, None, None), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y")]
    table = spark.createDataFrame(rows, ", ".join(SCHEMA.split(", ")[:5]))
    found = verify(table).collect()
    assert len(found) == 4 and all(row.verified for row in found)
    assert {row.root for row in verify(table.orderBy(F.desc("text"))).collect()} == {found[0].root}
    assert verify(table.limit(0)).count() == 0
