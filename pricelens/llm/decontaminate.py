"""Benchmark passages in documents, found with a bounded number of edits.

A passage within k edits of a test item contains at least one of any k + 1
pieces of the item unchanged. One Aho-Corasick automaton looks for the pieces of
all items at once; around each hit, Myers' bit-parallel algorithm computes the
smallest edit distance between the item and any passage there.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_PER_PASS = 20_000


def folded(text: str | None) -> str:
    """Lower case, with any white space as one space."""
    return " ".join(text.lower().split()) if text else ""


def passage_distance(item: str, passage: str, masks: dict[str, int] | None = None) -> int:
    """Smallest number of edits that turn ``item`` into some part of ``passage``."""
    masks = item_masks(item) if masks is None else masks
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for character in passage:
        equal = masks.get(character, 0)
        vertical = equal | down
        equal |= (((equal & up) + up) ^ up)
        plus = down | (~(equal | up) & full)
        minus = up & equal
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
            best = min(best, score)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up = minus | (~(vertical | plus) & full)
        down = plus & vertical
    return best


def item_masks(item: str) -> dict[str, int]:
    """For each character, the positions where the item has it, as bits."""
    masks: dict[str, int] = {}
    for i, character in enumerate(item):
        masks[character] = masks.get(character, 0) | 1 << i
    return masks


class ItemFinder:
    """Finds test items, given as (item_id, text), in documents."""

    def __init__(self, items: list[tuple], error_rate: float):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            if text := folded(text):
                edits = int(len(text) * error_rate)
                self.items.append((item_id, text, edits, item_masks(text)))
                cuts = [i * len(text) // (edits + 1) for i in range(edits + 2)]
                for start, end in zip(cuts, cuts[1:]):
                    pieces.setdefault(text[start:end], []).append((len(self.items) - 1, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict:
        """The fewest edits for each item that the text holds."""
        text, found, checked = folded(text), {}, {}
        if not self.items:
            return found
        for at, places in self.automaton.iter(text):
            for number, end in places:
                item_id, item, edits, masks = self.items[number]
                start = at + 1 - end - edits
                # Pieces of one passage hit one after the other; one comparison serves them all.
                if found.get(item_id) == 0 or abs(checked.get(number, -1 << 40) - start) <= edits:
                    continue
                checked[number] = start
                distance = passage_distance(item, text[max(0, start - edits):start + len(item) + 3 * edits], masks)
                if distance <= edits:
                    found[item_id] = min(distance, found.get(item_id, distance))
        return found


def find_items(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Test items (item_id, text) that occur in documents (doc_id, text), as (doc_id, item_id, edits).

    An item may differ by ``error_rate`` times its length in edits; case and
    white space don't count. Items without text are ignored, null texts hold
    none. Items are searched in passes of bounded size, whatever their number.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for number in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        part = _find(documents, [tuple(r) for r in chosen.collect()], error_rate, benchmark.schema["item_id"].dataType.simpleString())
        found = part if found is None else found.union(part)
    return found


def _find(documents: DataFrame, items: list[tuple], error_rate: float, id_type: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = ItemFinder(shared.value, error_rate)
        for batch in batches:
            hits = [(doc_id, item, edits) for doc_id, text in zip(batch["doc_id"], batch["text"]) for item, edits in finder.find(text).items()]
            yield pd.DataFrame(hits, columns=["doc_id", "item_id", "edits"])

    return documents.select("doc_id", "text").mapInPandas(rows, f"doc_id long, item_id {id_type}, edits int")


def contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """One row per document that holds test items: doc_id, item_ids (sorted) and the fewest edits."""
    return find_items(documents, benchmark, error_rate).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.min("edits").alias("edits"))
