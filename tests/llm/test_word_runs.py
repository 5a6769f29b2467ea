"""Periodic word runs against a brute-force search, on made-up words."""

import hashlib
import random

from pricelens.llm.word_runs import find_runs, periodic_runs, run_digests


def brute_force(words, min_words=6, min_repeats=4):
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - start
            smaller = any(all(words[i] == words[i - q] for i in range(start + q, at)) for q in range(1, period))
            if length >= max(min_words, min_repeats * period) and not smaller:
                runs.append((start, length, period))
            at += 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(3000):
        words, letters = [], rng.choice([1, 2, 3])
        while len(words) < rng.randint(0, 60):
            phrase = [b"%d" % rng.randint(0, letters) for _ in range(rng.randint(1, 6))]
            words += phrase * rng.choice([1, 1, 2, 4, 5, 7])
        assert find_runs(words) == brute_force(words)


def test_rows_and_digests(spark):
    loop = "so " + "buy it now\n" * 5 + "end"
    texts = [(1, loop), (1, loop), (None, "a a a a a a"), (2, None), (3, ""), (4, " \n\t"), (5, "a a a a a"), (6, "x y " * 6), (7, "word " * 30_000)]
    table = spark.createDataFrame([(i, t, "made up", None) for i, t in texts], "doc_id long, text string, runs string, collapsed int")
    found = periodic_runs(table)
    rows = {row.doc_id: row for row in found.collect()}
    assert found.count() == len(texts)
    assert [tuple(run) for run in rows[1].runs] == [(1, 15, 3)] and rows[1].collapsed == "so buy it now end"
    assert [tuple(run) for run in rows[None].runs] == [(0, 6, 1)] and rows[None].collapsed == "a"
    assert all(not rows[i].runs and rows[i].collapsed == "" for i in (2, 3, 4))
    assert not rows[5].runs and rows[6].collapsed == "x y" and rows[7].collapsed == "word"

    digests = {row.doc_id: row for row in run_digests(found).collect()}
    assert tuple(digests[1])[1:6] == (1, 1, 15, 3, 5000)
    assert digests[1].runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert digests[1].collapsed_sha256 == hashlib.sha256(b"so buy it now end").hexdigest()
    assert tuple(digests[2])[1:] == (0, None, None, None, None) + (hashlib.sha256(b"").hexdigest(),) * 2
    assert run_digests(periodic_runs(table.limit(0))).count() == 0
