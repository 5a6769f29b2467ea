"""Token counts of unigram tokenizers, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each
character of a word. The Viterbi pass over them carries two numbers per
position: the best score and how many pieces reach it. No piece goes on after a
word into white space, or holds a line break or tab. A text's count is therefore the sum
over its words, each with the spaces before it, and its runs of breaks and tabs.
Each distinct one is segmented once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shared import WordMemo

SPACE = "▁"
PARTS = re.compile(r"▁+[^▁\n\t]*|[^▁\n\t]+|[\n\t]+")

_counters: dict[str, WordMemo] = {}


def read_vocabulary(path: str) -> dict[str, float]:
    """Ordinary pieces and their scores from a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


def piece_counter(vocabulary: dict[str, float]) -> Callable[[str], int]:
    """A function that counts the pieces of the best segmentation of one word.

    Ties go to the piece that starts first, and a path is replaced only by a
    strictly better one. A character without a piece of its own scores 10 less
    than the worst piece and counts one token per UTF-8 byte.
    """
    automaton = ahocorasick.Automaton()
    for piece, value in vocabulary.items():
        automaton.add_word(piece, (len(piece), value))
    automaton.make_automaton()
    unknown = min(vocabulary.values()) - 10.0

    def count(word: str) -> int:
        scores, counts = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        matches = automaton.iter(word)
        end, found = next(matches, (len(word), None))
        for i, character in enumerate(word):
            best, pieces, single = float("-inf"), 0, False
            while end == i:  # longest piece first
                length, value = found
                candidate = scores[i + 1 - length] + value
                if candidate > best:
                    best, pieces = candidate, counts[i + 1 - length] + 1
                single |= length == 1
                end, found = next(matches, (len(word), None))
            if not single and scores[i] + unknown > best:
                best, pieces = scores[i] + unknown, counts[i] + len(character.encode("utf-8", "replace"))
            scores[i + 1], counts[i + 1] = best, pieces
        return counts[-1]

    return count


def _counter(path: str) -> WordMemo:
    if path not in _counters:
        count = piece_counter(read_vocabulary(path))
        _counters[path] = WordMemo(count)
    return _counters[path]


def count_tokens(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add n_tokens to ``documents`` (text, ...), counted over the whole text.

    Every executor must be able to read ``vocabulary_path``. A space is put
    before each text, as the tokenizer does. Null and empty texts have no tokens. An existing column n_tokens is replaced.
    """
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = _counter(vocabulary_path).__getitem__
        for texts in batches:
            yield pd.Series([sum(map(pieces, PARTS.findall(SPACE + text.replace(" ", SPACE)))) if text else 0 for text in texts], dtype="int64")

    return documents.withColumn("n_tokens", F.pandas_udf(counts, "long")("text"))
