"""Language-model scores from a probabilistic suffix tree over words.

The tree predicts each word from the words before it. Contexts grow one word at
a time, for as long as any passes the test: a context becomes a state only if
the one without its first word is a state, and if what follows it diverges
enough from what follows that one. The longest state that fits predicts.

A state predicts a follower x seen n times as (n - 1 + kinds * shorter(x)) / total,
where kinds is its number of different followers and ``shorter`` the prediction of
the state without the first word. The logarithm of a prediction is therefore a sum
of one weight per sequence of words that ends there, and a text's score the sum
of the weights of all sequences in it. Sequences, contexts and weights are tables
that grow with the training texts; only those of frequent sequences are sent to
the executors.

Statistics cover every training text. A baseline that counts single words with
add-one smoothing is scored beside the tree; both treat all words that training
never saw as one unknown word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pricelens.llm.shared import WordMemo, ascii_words, packed, unpacked, written

# The end of a text counts as a token, its start only as context; no word can hold these bytes.
END = b"\n"
START = b"\n\n"
COUNTED_TOGETHER = 300_000
READ_TOGETHER = 1_500_000
UNSEEN_DISCOUNT = 0.75
MERGED_TOGETHER = 12_000_000
MOST_AHEAD = 8
# Multiplier of the hashes of sequences.
BASE = np.int64(0x2545F4914F6CDD1D)
FILTER_WORDS = 2**21


def _hash(word: bytes) -> int:
    return xxh3_64_intdigest(word) - 2**63


@dataclass
class SuffixTree:
    """``weights`` has (hash, count, weight) for states and the sequences they predict, of up to ``longest`` words."""

    weights: DataFrame | None
    longest: int
    unseen: float


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs in all texts, ends of texts included, as (hash, count)."""
    def rows(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"hash": map(_hash, counts), "count": counts.values()}, dtype="int64")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(ascii_words(text))
            counts[END] += len(batch)
            if len(counts) > COUNTED_TOGETHER:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return (documents.select("text").mapInPandas(counted, "hash long, count long")
            .groupBy("hash").agg(F.sum("count").alias("count")))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids of several texts, the hashes of all their words in turn, and each word's place in its text."""
    hashes = WordMemo(_hash)
    ids, texts, size = [], [], 0

    def joined() -> tuple[list, np.ndarray, np.ndarray]:
        return ids, np.concatenate(texts), np.concatenate([np.arange(len(t)) for t in texts])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            tokens = [START, *ascii_words(text), END]
            ids.append(doc_id)
            texts.append(np.fromiter(map(hashes.__getitem__, tokens), np.int64, len(tokens)))
            size += len(tokens)
            if size > READ_TOGETHER:
                yield joined()
                ids, texts, size = [], [], 0
    if ids:
        yield joined()


def _joined(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hashes of sequences from those of the same without their last and without their first word."""
    return (contexts ^ (contexts >> 29)) * BASE + suffixes


def _longer(sequences: np.ndarray) -> np.ndarray:
    """Hashes of the sequences that end at each word, one word longer than ``sequences``."""
    return np.concatenate([sequences[:1], _joined(sequences[:-1], sequences[1:])])


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that tells most hashes outside ``hashes`` (column hash) apart."""
    rows = (hashes.groupBy(F.expr(f"shiftright(hash, 6) & {FILTER_WORDS - 1}").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits")).toArrow())
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def _may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bits[(hashes >> 6) & (FILTER_WORDS - 1)] >> (hashes & 63)) & 1 == 1


def grow(documents: DataFrame, words: DataFrame, min_gain: float = 20.0) -> SuffixTree:
    """Build the tree from the texts of ``documents`` and their ``word_counts``.

    A context is a state if predicting with it instead of the context without
    its first word gains at least ``min_gain`` nats over all training texts.
    """
    totals = words.agg(F.sum("count").alias("tokens"), F.count("*").alias("kinds")).first()
    unseen = min(UNSEEN_DISCOUNT * totals["kinds"] / totals["tokens"], 0.5) if totals["tokens"] else 0.5
    shorter = words.where("count > 1").select("hash", (F.col("count") * (1 - unseen) / F.lit(totals["tokens"] or 1)).alias("chance"))
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), (totals["tokens"] or 0) // MERGED_TOGETHER)
    states, weights, pairs, length, counted = None, None, None, 0, 0
    while True:
        if length == counted:
            # Late contexts are rare: one pass over the texts then counts several lengths.
            places = states.agg(F.sum("count")).first()[0] if length else totals["tokens"] or 1
            ahead = max(1, min(MOST_AHEAD, (totals["tokens"] or 0) // (MOST_AHEAD * places)))
            followers = _followers(documents, length + 1, ahead, states, shorter, pairs, parts)
            counted += ahead
            if pairs is None:
                pairs = _filter(followers.where("hash <> 0"))
        sizes = followers.groupBy("context").agg(
            F.sum(F.expr("if(hash = 0, n, 0)")).alias("total"), F.sum(F.expr("if(hash = 0, n, 1 - n)")).alias("kinds"), F.max(F.expr("hash <> 0")).alias("repeats")).where("repeats")
        predicted = written(
            followers.where("hash <> 0").join(sizes, "context").join(shorter.select(F.col("hash").alias("suffix"), F.col("chance").alias("before")), "suffix")
            .select("context", "hash", "n", "total", "kinds", "before", F.expr("(n - 1 + kinds * before) / total").alias("chance")), "predicted")
        # Followers seen once are predicted as the shorter context does, times kinds / total.
        gain = F.expr("sum(n * ln(chance / before)) + (first(total) - sum(n)) * ln(first(kinds) / first(total))")
        states = written(predicted.groupBy("context").agg(gain.alias("gain"), F.first("total").alias("count"), F.first("kinds").alias("kinds"))
                         .where(F.col("gain") >= min_gain)
                         .select(F.col("context").alias("hash"), "count", F.expr("log10(kinds / count)").alias("weight")), "states")
        if states.isEmpty():
            return SuffixTree(weights, length + 1, unseen)
        length += 1
        kept = written(predicted.join(states.select(F.col("hash").alias("context")), "context", "left_semi")
                       .select("hash", F.col("n").alias("count"), "chance", F.expr("log10(chance * total / (kinds * before))").alias("weight")), "kept")
        shorter = kept.select("hash", "chance")
        added = states.unionByName(kept.drop("chance"))
        weights = added if weights is None else weights.unionByName(added)


def _followers(documents: DataFrame, length: int, ahead: int, states: DataFrame | None, shorter: DataFrame,
               pairs: np.ndarray | None, parts: int) -> DataFrame:
    """What follows each context that extends one of ``states``, if it does so more than once.

    Contexts have ``length`` words and, for ``ahead`` lengths in all, more.
    Returns context, hash (of the context and its follower), suffix (the same
    without the first word) and n. A row with hash 0 has all occurrences of its
    context. Contexts that extend no state may be among them; no suffix of
    theirs is in ``shorter``, which holds the sequences that occur more than once.

    Most sequences occur once. Those that the filters of repeated words and
    ``pairs`` show to do so are left out; tasks send all other counts packed, in
    ``parts`` ranges of the hash, and only what proves to be repeated becomes rows.
    """
    filters = documents.sparkSession.sparkContext.broadcast((None if states is None else _filter(states), _filter(shorter), pairs))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extended, repeated, pairs = filters.value
        for _, words, place in _read(batches):
            sequences, inner = words, None
            for _ in range(length - 1):
                sequences, inner = _longer(sequences), sequences
            at = np.flatnonzero(place >= length)
            if extended is None:
                at = at[(place[at] == 1) | _may_hold(repeated, words[at - 1])]
            else:
                at = at[_may_hold(extended, inner[at - 1])]
                at = at[_may_hold(pairs, _joined(words[at - length], words[at - length + 1]))]
            # A sequence is no more frequent than its suffix.
            often = _may_hold(repeated, sequences[at])
            for reach in range(length, length + ahead):
                fits = place[at] >= reach
                at, often = at[fits], often[fits]
                totals, n = np.unique(sequences[at - 1], return_counts=True)
                contexts, suffixes = sequences[at[often] - 1], sequences[at[often]]
                _, first, times = np.unique(_joined(contexts, suffixes), return_index=True, return_counts=True)
                yield _packed_counts(np.concatenate([totals, contexts[first]]), np.concatenate([np.zeros_like(totals), suffixes[first]]),
                                     np.concatenate([n, times]), parts)
                sequences = _longer(sequences)

    return written(documents.select(F.lit(0).alias("doc_id"), "text").mapInPandas(counted, "part int, contexts binary, suffixes binary, places binary, n binary")
                   .repartition(parts, "part").groupBy("part").applyInPandas(_repeated, "context long, hash long, suffix long, n long"), "followers")


def _packed_counts(contexts: np.ndarray, suffixes: np.ndarray, n: np.ndarray, parts: int) -> pd.DataFrame:
    """Counts of sequences by ranges of their hash, each ordered by context, with every suffix spelt out once."""
    part = (_joined(contexts, suffixes).view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    order = np.lexsort((contexts, part.astype(np.int32)))
    contexts, suffixes, n = contexts[order], suffixes[order], n[order]
    ends = np.cumsum(np.bincount(part.astype(np.int64), minlength=parts))
    rows = []
    for number, (start, end) in enumerate(zip([0, *ends], ends)):
        if start < end:
            distinct, places = np.unique(suffixes[start:end], return_inverse=True)
            rows.append((number, packed(np.diff(contexts[start:end], prepend=0)), packed(np.diff(distinct, prepend=0)),
                         packed(places.astype(np.uint32)), packed(n[start:end].astype(np.uint32))))
    return pd.DataFrame(rows, columns=["part", "contexts", "suffixes", "places", "n"])


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """The sequences of one range that occur more than once in all."""
    contexts = np.concatenate([np.cumsum(unpacked(data, np.int64)) for data in rows["contexts"]])
    suffixes = np.concatenate([np.cumsum(unpacked(data, np.int64))[unpacked(places, np.uint32)] for data, places in zip(rows["suffixes"], rows["places"])])
    n = np.concatenate([unpacked(data, np.uint32) for data in rows["n"]]).astype(np.int64)
    hashes = _joined(contexts, suffixes)
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    n = np.add.reduceat(n[order], first)
    first, n = first[n > 1], n[n > 1]
    contexts, suffixes = contexts[order[first]], suffixes[order[first]]
    return pd.DataFrame({"context": contexts, "hash": np.where(suffixes == 0, 0, hashes[first]), "suffix": suffixes, "n": n})


def score(documents: DataFrame, words: DataFrame, tree: SuffixTree, frequent_words: int = 500_000) -> DataFrame:
    """Score every whole text of (doc_id, text) with the tree and with the baseline.

    Returns doc_id, n_tokens (words and the end), n_known (those that ``words``
    holds), train_tokens, base_score and score, both log10 probabilities. A null
    or blank text is just its end. The weights of at most ``frequent_words``
    words and sequences are sent to the executors; all others are joined.
    """
    totals = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first()
    table = words.select("hash", "count", (F.log10("count") + float(np.log10((1 - tree.unseen) / max(totals["tokens"], 1)))).alias("weight"),
                         F.log10(F.col("count") + 1.0).alias("base"), F.lit(1).alias("known"))
    if tree.weights is not None:
        table = table.unionByName(tree.weights.withColumns({"base": F.lit(0.0), "known": F.lit(0)}))
    table = written(table.groupBy("hash").agg(F.max("count").alias("count"), *[F.sum(c).alias(c) for c in ("weight", "base", "known")]), "weights")
    cutoff = _cutoff(table, frequent_words)
    frequent = table.where(F.col("count") >= cutoff).toArrow().sort_by("hash")
    shared = documents.sparkSession.sparkContext.broadcast(
        (_filter(table), frequent["hash"].to_numpy(), [frequent[c].to_numpy() for c in ("weight", "base", "known")]))
    longest = tree.longest

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        present, keys, values = shared.value
        for ids, words, place in _read(batches):
            ids, text = np.array(ids), np.cumsum(place == 0) - 1
            sums = np.zeros((3, len(ids)))
            sequences, at = words, np.arange(len(words))
            for length in range(1, longest + 1):
                # A sequence has a weight only if its suffix has one.
                at = at[place[at] >= length - 1]
                at = at[_may_hold(present, sequences[at])]
                hashes = sequences[at]
                row = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                found = keys[row] == hashes if len(keys) else np.zeros(len(at), bool)
                for total, value in zip(sums, values):
                    total += np.bincount(text[at[found]], value[row[found]], len(ids))
                yield pd.DataFrame({"doc_id": ids[text[at[~found]]], "hash": hashes[~found], "n_tokens": 0, "weight": 0.0, "base": 0.0, "known": 0})
                sequences = _longer(sequences)
            yield pd.DataFrame({"doc_id": ids, "hash": 0, "n_tokens": np.bincount(text) - 1, "weight": sums[0], "base": sums[1], "known": sums[2].astype(int)})

    parts = written(documents.select("doc_id", "text").mapInPandas(
        scored, "doc_id long, hash long, n_tokens long, weight double, base double, known long"), "scored")
    joined = (parts.where("hash <> 0").select("doc_id", "hash").join(table.where(F.col("count") < cutoff), "hash")
              .groupBy("doc_id").agg(*[F.sum(c).alias("more_" + c) for c in ("weight", "base", "known")]))
    scale, unseen = float(np.log10(totals["tokens"] + totals["kinds"] + 1)), float(np.log10(tree.unseen))
    both = lambda column: F.col(column) + F.coalesce("more_" + column, F.lit(0))
    return (parts.where("hash = 0").join(joined, "doc_id", "left").withColumn("n_known", both("known")).select(
        "doc_id", "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * scale).alias("base_score"),
        (both("weight") + (F.col("n_tokens") - F.col("n_known")) * unseen).alias("score")))


def _cutoff(words: DataFrame, most: int) -> float:
    """The lowest count that at most ``most`` words reach, found over narrow classes of counts."""
    classes = words.groupBy(F.expr("int(8 * log2(count))").alias("size")).agg(F.count("*").alias("kinds"), F.min("count").alias("least")).collect()
    cutoff = float("inf")
    for row in sorted(classes, key=lambda r: -r["size"]):
        most -= row["kinds"]
        if most < 0:
            break
        cutoff = float(row["least"])
    return cutoff
