"""Passages that occur in several documents, removed from all but the first.

Every string of ``size`` bytes that already starts in a document with a smaller
doc_id is found by a distributed merge sort over the whole corpus:

1. Texts are written once as compressed blocks of bounded size.
2. Each string is known by the smallest hash among its short pieces, so equal
   strings share it and neighbours mostly do. Neighbours with one hash form a
   stretch, whose text holds them all in little more room than one of them.
3. Blocks exchange their few hashes; strings whose hash no other document has
   can't occur elsewhere and take no part in the sort.
4. Each block sorts its remaining stretches and sends them, by ranges of their
   hash, as front-coded runs: per stretch only what differs from the one before.
   A stretch goes out once per block, for its first document there.
5. Each range merges its runs with a loser tree. Front coding tells how much a
   stretch shares with the last one output; players compare these lengths and
   only on a tie read on, beyond the prefix that both are known to share.
6. Where different stretches have one hash, as at the ends of passages, the
   range compares their strings one by one.

A passage in any number of documents costs each range one entry per block.
Pieces that are very common, such as a line of a licence, count as the largest
hashes: a string is known by them only if it has no other piece, so what
surrounds a common line is spread over all ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shared import packed, unpacked, written

BLOCK_BYTES = 8 << 20
RANGE_BYTES = 32 << 20
PIECE = 24
STRIDE = 1 << 20
ROWS = 1 << 14
# A piece is common if a block's first STRIDE bytes have it so often; the most frequent ones of the corpus are set apart.
COMMON = 16
COMMON_KEPT = 10_000
LARGEST = np.uint64(0xFFFF << 48)
# So few bits take little room; strings that share a hash by chance are told apart by their text.
HASH_BITS = 40
NO_ID = np.iinfo(np.int64).max
SPANS = "array<struct<start: long, length: long>>"


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents gathered into blocks, in the order of their ids, with the hashes of common pieces."""
    names = ["block", "ids", "sizes", "text", "common"]
    number, held, held_bytes = TaskContext.get().partitionId() << 32, [], 0

    def block():
        held.sort(key=lambda row: NO_ID if row[0] is None else row[0])
        text = b"".join(t for _, t in held)
        pieces, counts = np.unique(_piece_hashes(np.frombuffer(text[:STRIDE], np.uint8)), return_counts=True)
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([[i for i, _ in held]], pa.list_(pa.int64())), pa.array([[len(t) for _, t in held]], pa.list_(pa.int64())),
            pa.array([zstandard.compress(text, 3)], pa.binary()), pa.array([pieces[counts >= COMMON].view(np.int64)], pa.list_(pa.int64()))], names)

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            held.append((doc_id.as_py(), text.as_py() or b""))
            held_bytes += len(held[-1][1])
            if held_bytes >= BLOCK_BYTES:
                yield block()
                number, held, held_bytes = number + 1, [], 0
    if held:
        yield block()


class Block:
    """The texts of one block, end to end, and the strings of ``size`` bytes within them."""

    def __init__(self, row: dict, size: int, common: np.ndarray | None = None):
        self.size = size
        self.common = common
        self.ids = np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)
        self.ends = np.cumsum(row["sizes"]).astype(np.int64)
        self.starts = self.ends - row["sizes"]
        self.text = np.frombuffer(zstandard.decompress(row["text"]), np.uint8)

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First string, number of strings and hash of each stretch: neighbours with one hash, within documents."""
        inside = np.zeros(len(self.text) + 1, np.int8)
        long = self.ends - self.starts >= self.size
        inside[self.starts[long]] += 1
        inside[self.ends[long] - self.size + 1] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
        found = []
        for first in range(0, len(self.text) - self.size + 1, STRIDE):
            hashes = _smallest_hashes(self.text[first:first + STRIDE + self.size - 1], self.size, self.common)
            valid = inside[first:first + len(hashes)]
            cuts = np.flatnonzero((hashes[1:] != hashes[:-1]) | (valid[1:] != valid[:-1])) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(hashes)]])
            kept = valid[starts]
            found.append((starts[kept] + first, ends[kept] + first, hashes[starts[kept]]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        starts, ends, hashes = (np.concatenate(column) for column in zip(*found))
        most = self.size - PIECE + 1
        parts = -(-(ends - starts) // most)
        starts, ends, hashes = np.repeat(starts, parts), np.repeat(ends, parts), np.repeat(hashes, parts)
        starts += most * (np.arange(len(starts)) - np.repeat(np.cumsum(parts) - parts, parts))
        return starts, np.minimum(ends - starts, most), hashes

    def texts(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """One row for each stretch: its text, zeros up to the greatest length, and its number of strings."""
        width = 2 * self.size - PIECE + 1
        padded = np.append(self.text, np.zeros(width, np.uint8))
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        rows[np.arange(width) >= (counts + self.size - 1)[:, None]] = 0
        rows[:, -1] = counts
        return rows


def _piece_hashes(text: np.ndarray) -> np.ndarray:
    """The hash of each piece of PIECE bytes."""
    def joined(left, right, offset):
        left, right = left[:max(len(right) - offset, 0)], right[offset:]
        return (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right

    eighth = text.astype(np.uint64) + np.uint64(1)
    for length in (1, 2, 4):
        eighth = joined(eighth, eighth, length)
    hashes = joined(joined(eighth, eighth, 8), eighth, 16)
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _smallest_hashes(text: np.ndarray, size: int, common: np.ndarray | None = None) -> np.ndarray:
    """For each string of ``size`` bytes the smallest hash of its pieces; those of ``common`` pieces count as the largest."""
    hashes = _piece_hashes(text)
    if common is not None and len(common):
        maybe = np.zeros(1 << 16, bool)
        maybe[common >> np.uint64(48)] = True
        at = np.flatnonzero(maybe[hashes >> np.uint64(48)])
        hashes[at[np.isin(hashes[at], common)]] |= LARGEST
    pieces, reach = size - PIECE + 1, 1
    while reach < pieces:
        step = min(reach, pieces - reach)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        reach += step
    # Smallest hashes are mostly small; mixed again, they spread evenly over all ranges.
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)


def _hash_slices(hashes: np.ndarray, buckets: int) -> list[int]:
    """Where each of ``buckets`` equal parts of the hash space begins in sorted ``hashes``."""
    borders = [(i << HASH_BITS) // buckets for i in range(1, buckets)]
    return [0, *np.searchsorted(hashes, np.array(borders, np.uint64)).tolist(), len(hashes)]


def _sent_hashes(size: int, buckets: int, common: np.ndarray):
    """Each block's distinct hashes by bucket."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row, size, common)
                hashes = np.unique(block.stretches()[2])
                cuts = _hash_slices(hashes, buckets)
                used = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
                data = [packed(np.diff(hashes[cuts[b]:cuts[b + 1]], prepend=np.uint64(0))) for b in used]
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([row["block"]] * len(data)), pa.array(data, pa.binary())],
                                                 ["bucket", "block", "hashes"])
    return rows


def _met_hashes(rows: pd.DataFrame) -> pd.DataFrame:
    """Per block one bit for each hash of a bucket: whether another block has it too."""
    sent = [np.cumsum(unpacked(data, np.uint64), dtype=np.uint64) for data in rows["hashes"]]
    ordered = np.sort(np.concatenate(sent))
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"],
                         "met": [np.packbits(np.isin(hashes, repeated, assume_unique=True)).tobytes() for hashes in sent]})


def _shared_lengths(ordered: np.ndarray) -> np.ndarray:
    """How many leading bytes each row has in common with the one before."""
    shared = np.zeros(len(ordered), np.uint16)
    for start in range(1, len(ordered), ROWS):
        rows = ordered[start - 1:start + ROWS]
        differs = rows[1:] != rows[:-1]
        shared[start:start + ROWS] = np.where(differs.any(1), differs.argmax(1), ordered.shape[1])
    return shared


def _sorted_runs(size: int, buckets: int, common: np.ndarray):
    """Front-coded sorted stretches of each block by range; a range below 0 has what the block itself shows to be repeated."""
    def runs(row: dict) -> Iterator[tuple]:
        block = Block(row, size, common)
        starts, counts, hashes = block.stretches()
        if not len(hashes):
            return
        order = np.argsort(hashes, kind="stable")
        starts, counts, hashes = starts[order], counts[order], hashes[order]
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        owners = block.document(starts)
        met = owners[first] != owners[np.append(first[1:], len(order)) - 1]
        cuts = _hash_slices(distinct, buckets)
        for bucket in row["met"] or []:
            low, high = cuts[bucket["bucket"]], cuts[bucket["bucket"] + 1]
            met[low:high] |= np.unpackbits(np.frombuffer(bucket["met"], np.uint8), count=high - low).view(bool)
        asked = met[inverse]
        starts, counts, hashes, ids = starts[asked], counts[asked], hashes[asked], block.ids[owners[asked]]
        cuts, repeated = _hash_slices(hashes, buckets), []
        for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if low == high:
                continue
            texts = block.texts(starts[low:high], counts[low:high])
            order = np.argsort(texts.view(f"S{texts.shape[1]}").ravel(), kind="stable")
            texts, order = texts[order], order + low
            groups = np.flatnonzero(_shared_lengths(texts) < texts.shape[1])
            later = ids[order] > np.repeat(ids[order[groups]], np.diff(groups, append=len(order)))
            repeated.append(order[later])
            texts, order = texts[~later], order[~later]
            known = _shared_lengths(texts)
            rest = texts[np.arange(texts.shape[1]) >= known[:, None]]
            yield (row["block"], number, packed(known), zstandard.compress(rest.tobytes(), 3), packed(hashes[order].astype(np.uint32)),
                   packed(ids[order]), packed(starts[order].astype(np.uint32)), None)
        at = np.concatenate([np.empty(0, np.int64), *repeated])
        at = at[np.argsort(starts[at])]
        if len(at):
            yield row["block"], -1 - row["block"] % buckets, None, None, None, None, packed(starts[at].astype(np.uint32)), packed(counts[at].astype(np.uint8))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int32(), *[pa.binary()] * 6]
        for batch in batches:
            for i in range(batch.num_rows):
                found = list(runs(batch.slice(i, 1).to_pylist()[0]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], ["block", "range", "known", "rest", "hashes", "ids", "at", "counts"])
    return rows


def merge_runs(runs: list[tuple[list[int], bytes]], size: int) -> Iterator[tuple[int, int]]:
    """Merge front-coded sorted runs of strings of ``size`` bytes with a loser tree.

    A run has for each string the length of the prefix it shares with the one
    before, and all remaining bytes end to end. Yields, in sorted order, the run
    of each string and the length it shares with the string yielded before.
    """
    count = len(runs)
    text = [b""] * count
    shared = [0] * count
    nexts = []

    def strings(run, known, rest):
        at = 0
        for length in known:
            end = at + size - length
            text[run] = text[run][:length] + rest[at:end]
            at = end
            yield length
        while True:
            yield -1

    def duel(a, b):
        """The smaller string's run, then the other, whose shared length then refers to the smaller."""
        known, other = shared[a], shared[b]
        if known > other:
            return a, b
        if other > known:
            return b, a
        if known < 0 or known == size:
            return a, b
        x, y = text[a][known:], text[b][known:]
        if x == y:
            shared[b] = size
            return a, b
        differs = int.from_bytes(x) ^ int.from_bytes(y)
        known = size - (differs.bit_length() + 7) // 8
        if x < y:
            shared[b] = known
            return a, b
        shared[a] = known
        return b, a

    for run, (known, rest) in enumerate(runs):
        nexts.append(strings(run, known, rest).__next__)
        shared[run] = nexts[run]()
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = duel(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while shared[best] >= 0:
        yield best, shared[best]
        shared[best] = nexts[best]()
        node = (best + count) >> 1
        while node:
            rival = losers[node]
            if shared[rival] > shared[best]:
                best, losers[node] = rival, best
            elif shared[rival] == shared[best]:
                best, losers[node] = duel(best, rival)
            node >>= 1


def _decoded(known: np.ndarray, rest: bytes, width: int) -> np.ndarray:
    """The rows of a front-coded run."""
    own = np.arange(width) >= known[:, None]
    rows = np.zeros(own.shape, np.uint8)
    rows[own] = np.frombuffer(rest, np.uint8)
    source = np.maximum.accumulate(np.where(own, np.arange(len(known), dtype=np.int32)[:, None], 0), axis=0)
    return np.take_along_axis(rows, source, axis=0)


def _earlier_elsewhere(texts: np.ndarray, hashes: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """For each string of different stretches whether another stretch of the same hash has it with a smaller id."""
    strings = np.lib.stride_tricks.sliding_window_view(texts[:, :-1], size, axis=1)
    found = np.zeros(strings.shape[:2], bool)
    order = np.argsort(hashes, kind="stable")
    groups = np.flatnonzero(np.diff(hashes[order], prepend=-1))
    sizes = np.diff(groups, append=len(order))
    order, groups = order[np.repeat(sizes > 1, sizes)], np.cumsum(sizes[sizes > 1])
    low = 0
    while low < len(order):
        # Whole groups, few enough at a time to hold their strings side by side.
        high = groups[max(np.searchsorted(groups, low + ROWS, "right") - 1, np.searchsorted(groups, low, "right"))]
        rows = order[low:high]
        row, place = np.nonzero(np.arange(found.shape[1]) < texts[rows, -1:])
        row = rows[row]
        some = strings[row, place]
        by_text = np.argsort(some.view(f"S{size}").ravel(), kind="stable")
        starts = np.flatnonzero(_shared_lengths(some[by_text]) < size)
        owners = ids[row[by_text]]
        later = owners > np.repeat(np.minimum.reduceat(owners, starts), np.diff(starts, append=len(owners)))
        found[row[by_text], place[by_text]] = later
        low = high
    return found


def _repeated(size: int):
    width = 2 * size - PIECE + 1

    def positions(rows: pd.DataFrame) -> pd.DataFrame:
        """Where each block has strings that start in an earlier document of any block: first strings and their numbers."""
        if rows["range"][0] < 0:
            return rows[["block", "at", "counts"]]
        known = [unpacked(data, np.uint16) for data in rows["known"]]
        rests = [zstandard.decompress(rest) for rest in rows["rest"]]
        merged = merge_runs([(k.tolist(), rest) for k, rest in zip(known, rests)], width)
        merged = np.fromiter(merged, np.dtype([("run", np.int32), ("shared", np.int16)]), sum(map(len, known)))
        order = np.argsort(merged["run"], kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        groups = np.flatnonzero(merged["shared"] < width)
        groups[0] = 0
        group = np.repeat(np.arange(len(groups)), np.diff(groups, append=len(place)))[order]
        ids = np.concatenate([unpacked(data, np.int64) for data in rows["ids"]])
        first = np.minimum.reduceat(ids[place], groups)
        texts, by_run = np.empty((len(groups), width), np.uint8), np.argsort(place[groups])
        ends = np.cumsum([len(k) for k in known])
        cuts = [0, *np.searchsorted(place[groups][by_run], ends).tolist()]
        for run, (k, rest) in enumerate(zip(known, rests)):
            mine = by_run[cuts[run]:cuts[run + 1]]
            texts[mine] = _decoded(k, rest, width)[place[groups[mine]] - ends[run] + len(k)]
        del rests
        hashes = np.concatenate([unpacked(data, np.uint32) for data in rows["hashes"]])[place[groups]].astype(np.int64)
        earlier = _earlier_elsewhere(texts, hashes, first, size)

        found, end = [], 0
        for block, data in zip(rows["block"], rows["at"]):
            at = unpacked(data, np.uint32)
            mine = slice(end, end + len(at))
            end += len(at)
            later = earlier[group[mine]]
            whole = ids[mine] > first[group[mine]]
            later[whole] = np.arange(later.shape[1]) < texts[group[mine][whole], -1:]
            edges = np.diff(later.view(np.int8), axis=1, prepend=0, append=0)
            (run, start), (_, stop) = np.nonzero(edges > 0), np.nonzero(edges < 0)
            if len(run):
                start, count = at[run] + start.astype(np.uint32), (stop - start).astype(np.uint8)
                by_start = np.argsort(start)
                found.append((block, packed(start[by_start]), packed(count[by_start])))
        return pd.DataFrame(found, columns=["block", "at", "counts"])
    return positions


def _cut(size: int):
    """Every document of a block with its removed spans and the bytes that stay."""
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row, size)
                covered = np.zeros(len(block.text) + 1, np.int32)
                for run in row["found"] or []:
                    at = unpacked(run["at"], np.uint32).astype(np.int64)
                    covered[at] += 1
                    covered[at + unpacked(run["counts"], np.uint8).astype(np.int64) + size - 1] -= 1
                covered = np.cumsum(covered[:-1]) > 0
                spans, kept = [], []
                for start, end in zip(block.starts.tolist(), block.ends.tolist()):
                    removed = covered[start:end]
                    edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(-1, 2).tolist() if removed.any() else []
                    spans.append([{"start": a, "length": b - a} for a, b in edges])
                    kept.append(block.text[start:end][~removed].tobytes() if edges else block.text[start:end].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(row["sizes"], pa.int64()),
                                                  pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])
    return rows


def remove_shared_passages(documents: DataFrame, size: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that also starts in a document with a smaller doc_id.

    Returns for every row of ``documents`` (doc_id, text) its doc_id, n_bytes
    (of the text in UTF-8), spans (the removed stretches: start and length in
    bytes) and kept (the remaining bytes, which may end within a character).
    Strings are judged on the texts as they came, not on what is left of them.

    Null texts count as empty; texts shorter than ``size`` bytes stay whole.
    Rows of equal doc_id never remove each other's text. Rows without a doc_id
    come after all others and keep what they share among themselves. An empty
    table gives an empty result. Other columns are ignored.
    """
    if not PIECE < size < 256:
        raise ValueError(f"size must be between {PIECE + 1} and 255")
    blocks = written(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
                     .mapInArrow(_in_blocks, "block long, ids array<long>, sizes array<long>, text binary, common array<long>"), "blocks")
    total = blocks.agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)"))).first()[0] or 0
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // RANGE_BYTES)
    common = blocks.select(F.explode("common").alias("piece")).groupBy("piece").count().orderBy(F.desc("count"), "piece").limit(COMMON_KEPT)
    common = np.array([row.piece for row in common.collect()], np.int64).view(np.uint64)
    blocks = blocks.drop("common")

    met = written(blocks.mapInArrow(_sent_hashes(size, parts, common), "bucket int, block long, hashes binary")
                  .repartition(parts, "bucket").groupBy("bucket").applyInPandas(_met_hashes, "block long, bucket int, met binary"), "met-hashes")
    met = met.groupBy("block").agg(F.collect_list(F.struct("bucket", "met")).alias("met"))
    runs = blocks.join(met, "block", "left").mapInArrow(
        _sorted_runs(size, parts, common), "block long, range int, known binary, rest binary, hashes binary, ids binary, at binary, counts binary")
    found = written(runs.repartition(parts, "range").groupBy("range").applyInPandas(_repeated(size), "block long, at binary, counts binary"), "repeated")
    found = found.groupBy("block").agg(F.collect_list(F.struct("at", "counts")).alias("found"))
    return blocks.join(found, "block", "left").mapInArrow(_cut(size), f"doc_id long, n_bytes long, spans {SPANS}, kept binary")
