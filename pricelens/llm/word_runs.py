"""Periodic runs of words: phrases that a text repeats several times without a break.

Texts stuck in a loop ("buy now buy now buy now ...") teach a model to loop.
This finds every maximal stretch that repeats with some period.

Each text gets a suffix automaton over its words. Its suffix links form a tree
in which the path from the root to a prefix holds all suffixes of that prefix.
Appending a word accesses this path as in a link-cut tree: the path is
recoloured with the present position, and the pieces of one colour met on the
way tell where the suffixes of those lengths ended before. If that end lies a
distance d back and d is among the piece's lengths, the last 2d words are a
square of period d, which is then extended to its run. The tree is complete
before the first access, so the paths are stacks along heavy paths, and an
access costs logarithmic time on average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 4
RUNS = "array<struct<start: long, length: long, period: long>>"
_ROOT = 0


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and greatest length of every state, and the state of every prefix."""
    follow, link, length, prefixes = [{}], [-1], [0], []
    last = _ROOT
    for word in words:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at < 0:
            link.append(_ROOT)
        else:
            target = follow[at][word]
            if length[target] == length[at] + 1:
                link.append(target)
            else:
                split = state + 1
                link.append(split)
                follow.append(follow[target].copy())
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = split
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = split
                    at = link[at]
        prefixes.append(state)
        last = state
    return link, length, prefixes


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top state of the heavy path that each state lies on."""
    deepest_first = np.argsort(-np.array(length), kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for state in deepest_first[:-1]:
        parent = link[state]
        size[parent] += size[state]
        if heavy[parent] < 0 or size[heavy[parent]] < size[state]:
            heavy[parent] = state
    top = list(range(len(link)))
    for state in reversed(deepest_first):
        if heavy[state] >= 0:
            top[heavy[state]] = top[state]
    return top


def squares(words: list) -> Iterator[tuple[int, int]]:
    """Every (end, period) where the last two periods are equal and not themselves repetitions."""
    link, length, prefixes = suffix_automaton(words)
    top = _heavy_paths(link, length)
    coloured = {}
    for end, state in enumerate(prefixes):
        while state > _ROOT:
            path = top[state]
            deepest, shorter = length[state], length[link[path]] if path else 0
            pieces = coloured.setdefault(path, [])
            while pieces:
                longest, before = pieces[-1]
                if shorter < end - before <= min(longest, deepest):
                    yield end, end - before
                if longest > deepest:
                    break
                shorter = longest
                pieces.pop()
            pieces.append((deepest, end))
            state = link[path]


def _repeating_parts(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Stretches outside of which no run can lie: all their short word sequences occur twice in the text."""
    if len(words) < GRAM + 2:
        return
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = hashed[:len(words) - GRAM + 1].copy()
    for i in range(1, GRAM):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[i:len(grams) + i]
    ordered = np.sort(grams)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(repeated):
        edges = np.flatnonzero(np.diff(np.isin(grams, repeated), prepend=False, append=False))
        for first, beyond in edges.reshape(-1, 2).tolist():
            yield first, beyond + GRAM - 1


def find_runs(words: list[bytes], min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``min_words`` words and ``min_repeats`` periods, in order."""
    found = []
    for first, beyond in _repeating_parts(words):
        if beyond - first < min_words:
            continue
        part = words[first:beyond]
        reached = {}
        for end, period in squares(part):
            if end < reached.get(period, 0):
                continue
            start, stop = end - 2 * period + 1, end + 1
            while start and part[start - 1] == part[start - 1 + period]:
                start -= 1
            while stop < len(part) and part[stop] == part[stop - period]:
                stop += 1
            reached[period] = stop
            if stop - start >= max(min_words, min_repeats * period):
                found.append((first + start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without the repeats: of each run its first period stays."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def periodic_runs(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """The periodic runs of every row of ``documents`` (doc_id, text).

    Returns doc_id, runs (start and length in words, period; by start, then
    period) and collapsed, the words left when each run keeps its first period
    only, joined by one space. Words are what stands between ASCII white space.
    ``min_repeats`` is at least 4, which the search relies on.

    Null, empty and blank texts have no runs and collapse to an empty text.
    Rows are independent: repeated and null ids give a row each, an empty table
    gives none, and other columns are ignored. Memory grows with the longest
    stretch of one text that repeats, by about half a kilobyte a word.
    """
    if min_repeats < 4:
        raise ValueError("min_repeats must be at least 4")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()
                found = find_runs(words, min_words, min_repeats)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(_collapse(words, found).decode("utf-8", "replace"))
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    named = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return named.mapInArrow(rows, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per document of ``periodic_runs``: number of runs, the longest one, and digests of runs and text."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as l, r.start as start, r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.l")).alias("length"), "longest.period",
        F.expr("1000 * -longest.l div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
