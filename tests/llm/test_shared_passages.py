"""Removal of shared passages against a brute-force search, on made-up texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import shared_passages
from pricelens.llm.shared_passages import merge_runs, remove_shared_passages

SIZE = 50


def brute_force(rows):
    """Sorted (doc_id, n_bytes, spans, kept) of rows (doc_id, text); no id comes last."""
    order = lambda i: (i is None, i or 0)
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - SIZE + 1):
            key = text[at:at + SIZE]
            first[key] = min(first.get(key, order(i)), order(i))
    result = []
    for i, text in texts:
        removed = [False] * len(text)
        for at in range(len(text) - SIZE + 1):
            if first[text[at:at + SIZE]] < order(i):
                removed[at:at + SIZE] = [True] * SIZE
        spans = [at for at in range(len(text)) if removed[at] and not (at and removed[at - 1])]
        result.append((i, len(text), len(spans), bytes(b for b, gone in zip(text, removed) if not gone)))
    return sorted(result, key=repr)


def prose(rng, length):
    return "".join(rng.choice("abcdefgh é\n") for _ in range(length))


@pytest.mark.parametrize("block_bytes", [2_000, 8 << 20])
def test_removal_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(shared_passages, "BLOCK_BYTES", block_bytes)
    rng = random.Random(7)
    passages = [prose(rng, n) for n in (49, 50, 51, 60, 75, 120, 400)] + ["x" * 70, "line of a licence\n" * 6]
    texts = ["".join(rng.choice([prose(rng, rng.randint(0, 90)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 9):]]) for _ in range(rng.randint(0, 9)))
             for _ in range(150)]
    rows = list(enumerate(texts)) + [(i + 500, texts[i]) for i in range(40)] + [(500, texts[3]), (7, texts[8]), (None, texts[5]), (None, texts[5]), (None, passages[6]), (900, None), (901, "")]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, t, "clashing", None) for i, t in rows], "doc_id long, text string, spans string, block int").repartition(4)
    found = sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_shared_passages(table).collect()), key=repr)
    assert found == brute_force(rows)


def test_common_pieces(spark, monkeypatch):
    monkeypatch.setattr(shared_passages, "COMMON", 5)
    monkeypatch.setattr(shared_passages, "BLOCK_BYTES", 4_000)
    rng = random.Random(3)
    line = "All rights to this made-up line are reserved by nobody."
    rows = [(i, "".join(rng.choice([line, line[:30], prose(rng, 3), "ab" * 40, prose(rng, 60)]) for _ in range(8))) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_shared_passages(table).collect()), key=repr)
    assert found == brute_force(rows)


def test_shared_text_is_sent_in_few_bytes(spark):
    text = prose(random.Random(5), 100_000)
    table = spark.createDataFrame([(1, text.encode()), (2, text.encode())], "doc_id long, text binary").coalesce(1)
    sent = []
    runs = shared_passages._sorted_runs(SIZE, 4, np.empty(0, np.uint64))
    blocks = table.mapInArrow(shared_passages._in_blocks, "block long, ids array<long>, sizes array<long>, text binary, common array<long>")
    for row in blocks.collect():
        batch = pa.RecordBatch.from_pylist([{**row.asDict(), "met": None}])
        sent += [value for run in runs([batch]) for record in run.to_pylist() for value in record.values() if isinstance(value, bytes)]
    assert 0 < sum(map(len, sent)) < 5 * len(text.encode())


def test_tables_without_repeats(spark):
    table = spark.createDataFrame([(1, "short"), (2, "short"), (3, "z" * 200)], "doc_id long, text string")
    assert {(r.doc_id, bytes(r.kept)) for r in remove_shared_passages(table).collect()} == {(1, b"short"), (2, b"short"), (3, b"z" * 200)}
    assert remove_shared_passages(table.limit(0)).count() == 0


def test_merge_keeps_order_and_shared_lengths():
    rng = random.Random(2)
    common = lambda pairs: [len(os.path.commonprefix(pair)) for pair in pairs]
    for _ in range(200):
        runs = [sorted(bytes(rng.choices(b"ab", k=6)) for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 9))]
        known = [[0, *common(zip(run, run[1:]))] for run in runs]
        coded = [(k, b"".join(s[n:] for s, n in zip(run, k))) for run, k in zip(runs, known)]
        rest = [iter(run) for run in runs]
        merged = [(next(rest[run]), shared) for run, shared in merge_runs(coded, 6)]
        strings = [s for s, _ in merged]
        assert strings == sorted(s for run in runs for s in run)
        assert [shared for _, shared in merged][1:] == common(zip(strings, strings[1:]))
