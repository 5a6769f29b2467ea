"""Packing tokenised documents into training sequences as a cutting-stock problem.

Documents are cut into full sequences and one rest. The lengths of all pieces
make a histogram of at most ``length / UNIT`` classes, whatever the number of
documents. Column generation solves the linear program over ways to fill a
sequence: each round, a knapsack prices the best new pattern under the current
duals. Rounded down, the patterns cover nearly all pieces; best fit places the
few left over. Pieces are then ranked within their class and each rank looks up
its sequence, so only the histogram ever reaches the driver.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from pricelens.llm.shared import WordMemo, written

UNIT = 8
RANKED_TOGETHER = 50_000
# Letters followed by up to eight ASCII marks.
MARKED = re.compile(r"([^\W\d_]+)([!-/:-@\[-^`{-~]{1,8})")

# The tokenizer's white space leaves out the separators U+001C to U+001F, which have ids.
WORDS = re.compile(r"[\S\x1c-\x1f]+")


@cache
def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a word to its ids, as the tokenizer at ``path`` gives them.

    The tokenizer lower-cases, splits letters from marks and spells bytes as
    printable characters before it looks for pieces. For plain words, which are
    nearly all, these steps are trivial and the pieces are asked for directly.
    """
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = dict(zip((b for b in range(256) if b not in printable), range(256, 512)))

    @lru_cache(100_000)
    def marks(run: str) -> list[int]:
        return tokenizer.encode(run, add_special_tokens=False).ids

    def ids(word: str) -> list[int]:
        letters, run = MARKED.fullmatch(word).groups() if MARKED.fullmatch(word) else (word, "")
        lower = letters.lower()
        if lower.isalpha() and "Σ" not in letters and is_normalized("NFC", word):
            found = [t.id for t in model.tokenize(lower.encode().decode("latin-1").translate(spelled))]
            return found + marks(run) if run else found
        return tokenizer.encode(word, add_special_tokens=False).ids

    return lambda word: np.array(ids(word), "<u4").tobytes()


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Cut every document (doc_id, text) into pieces of at most ``length`` ids.

    Ids are those of the word-based tokenizer at ``tokenizer_path``, which every
    executor must be able to read, then ``end_id``. A null text counts as empty.
    Returns doc_id, start, length, ids_crc32 and doc_tokens per piece.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = WordMemo(word_encoder(tokenizer_path)).__getitem__, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = b"".join(map(encode, WORDS.findall(text or ""))) + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInPandas(
        pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(documents: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Pieces of ``tokenised_pieces`` with the sequence_id they go to and their offset there.

    Every id of every document lies in exactly one piece, no sequence is longer
    than ``length``, and offsets are gapless from 0. An empty table gives an
    empty result; other columns are ignored.
    """
    pieces = written(tokenised_pieces(documents, tokenizer_path, end_id, length)
                     .withColumn("units", F.expr(f"int(ceil(length / {UNIT}))")), "pieces")
    demand = {r["units"]: r["count"] for r in pieces.groupBy("units").count().collect()}
    slots = documents.sparkSession.createDataFrame(
        _slots(fill_patterns(demand, -(-length // UNIT))), "units int, first long, last long, each long, sequence long")
    buckets = max(1, sum(demand.values()) // RANKED_TOGETHER)
    dealt = pieces.withColumn("bucket", F.expr(f"pmod(xxhash64(doc_id, start), {buckets})"))
    before = (dealt.groupBy("units", "bucket").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("units").orderBy("bucket")) - F.col("count"))
              .drop("count"))
    in_bucket = Window.partitionBy("units", "bucket").orderBy("doc_id", "start")
    ranked = (dealt.withColumn("place", F.row_number().over(in_bucket) - 1)
              .join(before, ["units", "bucket"]).withColumn("rank", F.col("before") + F.col("place")))
    placed = (ranked.alias("p").join(F.broadcast(slots).alias("s"), F.expr("p.units = s.units and rank between first and last"))
              .select("p.doc_id", "start", "length", "ids_crc32", "doc_tokens",
                      F.expr("sequence + (rank - first) div each").alias("sequence_id")))
    earlier = Window.partitionBy("sequence_id").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0).cast("long")))


def _slots(patterns: list[tuple[dict[int, int], int]]) -> list[tuple]:
    """For each class and pattern: which ranks of the class go there, from which sequence on."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, copies in patterns:
        for units, each in pattern.items():
            first = used.get(units, 0)
            used[units] = first + each * copies
            rows.append((units, first, used[units] - 1, each, sequence))
        sequence += copies
    return rows


def fill_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (items per size, number of copies) that hold exactly ``demand`` in few bins."""
    sizes = np.array(sorted(demand), int)
    left = np.array([demand[s] for s in sizes], float)
    if not len(sizes):
        return []
    patterns, amounts = _relaxed(sizes, left, capacity)
    result = []
    for pattern, amount in zip(patterns.T, amounts):
        held = pattern > 0
        copies = int(min([np.floor(amount + 1e-9), *(left[held] // pattern[held])])) if held.any() else 0
        if copies > 0:
            left -= copies * pattern
            result.append(({int(s): int(n) for s, n in zip(sizes[held], pattern[held])}, copies))
    return result + _best_fit([int(s) for s, n in zip(sizes, left) for _ in range(round(n))][::-1], capacity)


def _relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Basis patterns (columns) and amounts of the linear program, by column generation."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    amounts = inverse @ demand
    for _ in range(40 * len(sizes)):
        column = _knapsack(sizes, inverse.sum(0), capacity)
        if column is None:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        if not np.isfinite(ratio[out]):
            break
        amounts -= ratio[out] * change
        amounts[out] = ratio[out]
        patterns[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns, np.maximum(amounts, 0)


def _knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray | None:
    """The filling of greatest value, or none if it is worth no more than one bin."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fits[room]:
            worth = best[room - sizes[:n]] + values[:n]
            i = int(worth.argmax())
            if worth[i] > best[room] + 1e-12:
                best[room], choice[room] = worth[i], i
    if best[capacity] <= 1 + 1e-7:
        return None
    column, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            column[choice[room]] += 1
            room -= sizes[choice[room]]
    return column


def _best_fit(items: list[int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """One bin after the other: the largest items first, each in the fullest bin that has room."""
    bins: list[dict[int, int]] = []
    with_room: dict[int, list[int]] = {}
    for item in items:
        room = next((r for r in range(item, capacity + 1) if with_room.get(r)), None)
        if room is None:
            bins.append({})
            at, room = len(bins) - 1, capacity
        else:
            at = with_room[room].pop()
        bins[at][item] = bins[at].get(item, 0) + 1
        with_room.setdefault(room - item, []).append(at)
    return [(b, 1) for b in bins]
