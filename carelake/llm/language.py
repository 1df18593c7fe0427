"""Language identification by cross-parsing.

For each language a suffix automaton of labelled sample text knows every
substring of that text. A document is cut greedily into the longest phrases
each automaton knows; a language whose text explains the document needs few
phrases. The phrase count, in bits per letter, is compared across languages
and the smallest wins.

The automata are laid out as one transition table, and documents are cut
into strips that advance through it side by side, one letter at a time.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.words import by_size

# Language of a text without any letter.
UNDETERMINED = "und"

# The labelled sample: this many pieces of text for each language, each from
# another document, and the characters of a piece.
PIECES, PIECE_CHARS = 100, 200

# Letters told apart; rarer ones share classes with others of their script.
LETTERS, SHARED = 72, 8

# Letters of a strip, and strips that advance together.
STRIP, STRIPS = 256, 4096

_ALL_CHARS = 0x110000
_PAD = LETTERS + SHARED + 1


def sample_pieces(labelled: DataFrame) -> dict[str, list[str]]:
    """Pieces of text by language from ``labelled`` (doc_id, text, lang).

    Takes the documents whose ids have the smallest hashes, and of each a
    piece at a place the hash chooses; at most ``PIECES`` rows a language
    reach the driver. Rows without text or language are left out.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece"))
    start = F.expr(f"cast(1 + pmod(order, greatest(length(text) - {PIECE_CHARS}, 1)) as int)")
    rows = (labelled.where("text is not null and lang is not null")
            .select("lang", "text", F.xxhash64("doc_id").alias("order"))
            .select("lang", "order", F.substr("text", start, F.lit(PIECE_CHARS)).alias("piece"))
            .withColumn("rank", rank).where(F.col("rank") <= PIECES)
            .select("lang", "piece").collect())
    pieces: dict[str, list[str]] = {}
    for lang, piece in sorted(map(tuple, rows)):
        pieces.setdefault(lang, []).append(piece)
    return pieces


def letter_classes(pieces: dict[str, list[str]]) -> np.ndarray:
    """The class of every code point: 0 for anything but letters, then the sample's letters by frequency."""
    seen = Counter(c for own in pieces.values() for piece in own for c in piece.lower() if c.isalpha())
    known = {c: i for i, (c, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:LETTERS], 1)}
    classes = np.zeros(_ALL_CHARS, np.uint8)
    for point in range(_ALL_CHARS):
        char = chr(point)
        if char.isalpha():
            classes[point] = known.get(char.lower()[0]) or LETTERS + 1 + (point >> 7) % SHARED
    return classes


def squeeze(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which characters to keep so that each gap between words counts once."""
    keep = classes > 0
    keep[1:] |= classes[:-1] > 0
    keep[starts[starts < len(keep)]] = True
    return keep


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    return moves


def phrase_table(automaton: list[dict[int, int]], first_row: int) -> np.ndarray:
    """Moves as ``2 * offset of the next row + (1 if a phrase ends)``.

    Where no longer phrase is known, the next one starts with the letter at
    hand. The padding behind a document's end stays where it is.
    """
    width = _PAD + 1
    start = np.full(width, first_row * width * 2, np.int32)
    for symbol, state in automaton[0].items():
        start[symbol] = (first_row + state) * width * 2
    table = np.tile(start + 1, (len(automaton), 1))
    for state, moves in enumerate(automaton):
        table[state, list(moves)] = [(first_row + target) * width * 2 for target in moves.values()]
    table[:, _PAD] = (first_row + np.arange(len(automaton))) * width * 2
    return table


class LanguageModel:
    """Learned from labelled text; ``predict`` works on lists of texts."""

    def __init__(self, pieces: dict[str, list[str]]):
        self.languages = sorted(pieces)
        self.classes = letter_classes(pieces)
        self.roots, self.bits, tables, rows = [], [], [], 0
        for lang in self.languages:
            text = " ".join(pieces[lang])
            classes = self.classes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
            letters = classes[squeeze(classes, np.array([0]))].tolist()
            automaton = suffix_automaton(letters)
            tables.append(phrase_table(automaton, rows))
            self.roots.append(rows * (_PAD + 1))
            self.bits.append(np.log2(len(letters) + 2))
            rows += len(automaton)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def phrases(self, strips: np.ndarray) -> np.ndarray:
        """Phrases that each language (row) needs for each strip (column)."""
        out = np.zeros((len(self.languages), len(strips)), np.int32)
        for a in range(0, len(strips), STRIPS):
            letters = np.ascontiguousarray(strips[a:a + STRIPS].T)
            at = np.repeat(np.array(self.roots, np.int32)[:, None], letters.shape[1], 1)
            ended = np.zeros_like(at)
            for row in letters:
                move = self.table.take(at + row)
                ended += move & 1
                at = move >> 1
            out[:, a:a + STRIPS] = ended
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its share of belief for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        langs, scores = [], []
        for group in by_size([text or "" for text in texts]):
            own = self._predict(group)
            langs += own[0]
            scores += own[1]
        return langs, scores

    def _predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        ends = np.cumsum([0, *map(len, texts)])
        classes = self.classes[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        letters = np.diff(np.concatenate([[0], np.cumsum(classes > 0)])[ends])
        keep = squeeze(classes, ends[:-1])
        kept = np.concatenate([[0], np.cumsum(keep)])[ends]
        classes = classes[keep]
        first = np.cumsum([0, *-(-np.diff(kept) // STRIP)])
        strips = np.full(int(first[-1]) * STRIP, _PAD, np.uint8)
        for a, b, to in zip(kept[:-1].tolist(), kept[1:].tolist(), (first[:-1] * STRIP).tolist(), strict=True):
            strips[to:to + b - a] = classes[a:b]
        phrases = np.concatenate([np.zeros((len(self.languages), 1), np.int64),
                                  np.cumsum(self.phrases(strips.reshape(-1, STRIP)), 1)], 1)
        bits = (phrases[:, first[1:]] - phrases[:, first[:-1]]) * np.array(self.bits)[:, None]
        best = bits.argmin(0)
        belief = 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)
        known = letters > 0
        return ([self.languages[i] if k else UNDETERMINED for i, k in zip(best.tolist(), known.tolist(), strict=True)],
                np.where(known, belief, 0.0).tolist())


class LanguageId:
    """Column function that names the language of a text.

    ``labelled`` (doc_id, text, lang) is what it learns from. ``predict``
    gives a struct of ``lang`` and ``score`` (0 to 1, the belief that the
    language is right); texts that are NULL, empty or without letters are
    ``und`` with score 0, and so is everything when nothing is labelled.
    Equally good languages: the first in alphabetical order.
    """

    def __init__(self, spark: SparkSession, labelled: DataFrame):
        model = spark.sparkContext.broadcast(vars(LanguageModel(sample_pieces(labelled))))

        def predict(texts: pa.Array) -> pa.Array:
            own = LanguageModel.__new__(LanguageModel)
            vars(own).update(model.value)
            langs, scores = own.predict(texts.to_pylist())
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                              ["lang", "score"])

        self._predict = F.arrow_udf(predict, "lang string, score double").asNondeterministic()

    def predict(self, text: Column | str) -> Column:
        return self._predict(text)
