"""Scoring texts with a probabilistic suffix tree.

The model predicts a text byte by byte. It looks at as many of the bytes
before as a context of the tree has, up to ``DEPTH``. A context is kept if it
is frequent enough and what follows it differs enough from what follows the
same context without its first byte. Texts are read as words that each end in
a gap; every text ends with a symbol of its own. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import by_size
from carelake.session import stored

# Longest context, in bytes.
DEPTH = 7

# The least share of all positions that a context precedes. It bounds the
# tree to DEPTH / FREQUENT contexts, whatever the size of the corpus.
FREQUENT = 2e-5

# Evidence (in nats, over all its occurrences) that a context must bring.
EVIDENCE = 3.0

# Share of a batch's positions below which a context is not reported by that batch.
LOST = FREQUENT / 10

# Symbols that no UTF-8 text has: its end, and the space between texts.
GAP, END, PAD = 0x20, 0xFE, 0xFF

# Positions that advance through the tree side by side.
STRIP, STRIPS = 500, 2048

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SYMBOL = np.where(_BLANK, GAP, np.arange(256)).astype(np.uint8)
_SYMBOL[65:91] += 32
_BETWEEN = bytes([GAP, END, *[PAD] * DEPTH])


def symbols(texts: list[bytes]) -> np.ndarray:
    """All texts as one row of symbols, each behind ``DEPTH`` pads."""
    row = _SYMBOL[np.frombuffer(_BETWEEN[2:] + b"".join(text + _BETWEEN for text in texts), np.uint8)]
    keep = np.ones(len(row), bool)
    keep[1:] = (row[1:] != GAP) | (row[:-1] != GAP) & (row[:-1] != PAD)
    return row[keep]


def _grams(texts: list[bytes]) -> np.ndarray:
    """Every position of the texts as a gram, sorted: its symbol, then the ``DEPTH`` symbols before it, backwards.

    One sorting puts the grams of every depth in order.
    """
    grams, filled = np.empty(sum(len(text) + 2 for text in texts), np.uint64), 0
    for group in by_size(texts):
        row = symbols(group)
        packed = row[DEPTH:].astype(np.uint64)
        for i in range(1, DEPTH + 1):
            packed <<= np.uint64(8)
            packed |= row[DEPTH - i:len(row) - i]
        packed = packed[row[DEPTH:] != PAD]
        grams[filled:filled + len(packed)] = packed
        filled += len(packed)
    grams = grams[:filled]
    grams.sort()
    return grams


def _repeats(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs, or the sum of its ``counts``."""
    first = np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])
    if counts is None:
        return values[first], np.diff(first, append=len(values))
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def _likely_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts of each batch and how many positions they precede: (depth, context, n).

    Those that precede less than ``LOST`` of the batch are left out, so the
    sums over all batches are too low by less than ``LOST`` of all positions.
    """
    for batch in batches:
        # Without its symbol, a gram is the context backwards.
        contexts = _grams([text or b"" for text in batch.column(0).to_pylist()]) & np.uint64((1 << 8 * DEPTH) - 1)
        contexts.sort()
        least, counts = LOST * len(contexts), None
        for depth in range(DEPTH, -1, -1):
            contexts, counts = _repeats(contexts, counts)
            keep = counts >= least
            yield pa.RecordBatch.from_arrays([pa.array(np.full(keep.sum(), depth, np.int32)),
                                              pa.array(contexts[keep].view(np.int64)), pa.array(counts[keep])],
                                             ["depth", "context", "n"])
            contexts = contexts >> np.uint64(8)


def _followers(contexts: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts every symbol behind the given contexts, sorted arrays by depth: (depth, gram, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, counts = _grams([text or b"" for text in batch.column(0).to_pylist()]), None
            for depth in range(DEPTH, -1, -1):
                grams, counts = _repeats(grams, counts)
                known = contexts.value[depth]
                own = grams & np.uint64((1 << 8 * depth) - 1)
                at = np.searchsorted(known, own)
                keep = np.r_[known, ~np.uint64(0)][at] == own
                yield pa.RecordBatch.from_arrays([pa.array(np.full(keep.sum(), depth, np.int32)),
                                                  pa.array(grams[keep].view(np.int64)), pa.array(counts[keep])],
                                                 ["depth", "gram", "n"])
                grams = grams >> np.uint64(8)
    return count


def context_counts(docs: DataFrame) -> dict[bytes, np.ndarray]:
    """What follows each frequent context, counted over all ``docs``: 256 counts by context.

    The texts are read twice: first for the contexts that can be frequent, then
    to count every symbol behind them. So the counts are exact, however the
    texts are dealt to tasks.
    """
    texts = docs.select(F.col("text").cast("binary"))
    likely = stored(texts.mapInArrow(_likely_contexts, "depth int, context long, n long")
                    .groupBy("depth", "context").agg(F.sum("n").alias("n")), "contexts")
    total = likely.where("depth = 0").agg(F.sum("n")).first()[0] or 0
    found = likely.where(F.col("n") >= total * (FREQUENT - LOST) - 1).select("depth", "context").toPandas()
    by_depth = [np.sort(found.context[found.depth == depth].to_numpy(np.int64).view(np.uint64))
                for depth in range(DEPTH + 1)]
    grams = texts.mapInArrow(_followers(docs.sparkSession.sparkContext.broadcast(by_depth)), "depth int, gram long, n long")
    rows = (grams.groupBy("depth", "gram").agg(F.sum("n").alias("n"))
            .groupBy("depth", F.expr("gram & (shiftleft(1L, 8 * depth) - 1)").alias("context"))
            .agg(F.sum("n").alias("total"),
                 F.collect_list(F.struct(F.expr("shiftrightunsigned(gram, 8 * depth) & 255"), "n")).alias("own"))
            .where(F.col("total") >= total * FREQUENT).select("depth", "context", "own").collect())
    out = {}
    for depth, context, own in rows:
        counts = out[context.to_bytes(depth, "little")] = np.zeros(256)
        for symbol, n in own:
            counts[symbol] = n
    return out


def grow(counts: dict[bytes, np.ndarray]) -> dict[bytes, np.ndarray]:
    """The contexts kept, with the smoothed log10 probability of every next symbol.

    Counts are interpolated with the probabilities of the next shorter
    context, by how many different symbols follow. A kept context keeps its
    beginnings and ends, so that one symbol always leads from the longest
    known context to the next.
    """
    chances = {b"": (counts.get(b"", np.zeros(256)) + 0.5) / (counts.get(b"", np.zeros(256)).sum() + 128)}
    kept = {b""}
    for context in sorted(counts, key=len):
        if not context or context[1:] not in chances:
            continue
        own, shorter = counts[context], chances[context[1:]]
        total, kinds = own.sum(), np.count_nonzero(own)
        chances[context] = (own + kinds * shorter) / (total + kinds)
        seen = own > 0
        if (own[seen] * np.log(own[seen] / total / shorter[seen])).sum() >= EVIDENCE:
            kept |= {context[a:b] for a in range(len(context)) for b in range(a, len(context) + 1)}
    return {context: np.log10(chances[context]) for context in sorted(kept) if context in chances}


class SuffixTree:
    """Contexts as rows of two tables: the row that each next symbol leads to, and its log10 probability."""

    def __init__(self, contexts: dict[bytes, np.ndarray]):
        row = {context: i for i, context in enumerate(contexts)}
        self.chance = np.array(list(contexts.values()), np.float32).ravel()
        self.move = np.zeros((len(row), 256), np.int32)
        for context, i in sorted(row.items(), key=lambda x: len(x[0])):
            if context:
                self.move[i] = self.move[row[context[1:]]]
            for symbol in range(256):
                if (longer := row.get(context + bytes([symbol]))) is not None:
                    self.move[i, symbol] = longer * 256
        self.move = self.move.ravel()

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Log10 probability of each text."""
        row = symbols(texts)
        width = STRIP + DEPTH
        strips = -(-(len(row) - DEPTH) // STRIP)
        row = np.r_[row, np.full(strips * STRIP + DEPTH - len(row), PAD, np.uint8)]
        side_by_side = np.lib.stride_tricks.as_strided(row, (strips, width), (STRIP, 1))
        out = np.empty((strips, STRIP), np.float32)
        for a in range(0, strips, STRIPS):
            at = np.zeros(min(STRIPS, strips - a), np.int32)
            own = np.empty((STRIP, len(at)), np.float32)
            for i, symbol in enumerate(np.ascontiguousarray(side_by_side[a:a + STRIPS].T)):
                at += symbol
                if i >= DEPTH:
                    own[i - DEPTH] = self.chance.take(at)
                at = self.move.take(at)
            out[a:a + STRIPS] = own.T
        chances = np.where(row[DEPTH:] == PAD, 0, out.ravel().astype(np.float64))
        return np.diff(np.cumsum(chances)[np.flatnonzero(row[DEPTH:] == END)], prepend=0.0)


class TextModel:
    """Column function with the log10 probability of a text under a model of ``docs`` (text).

    All texts are counted. The model gives every text a probability above 0;
    NULL and empty texts are scored by their end alone.
    """

    def __init__(self, spark: SparkSession, docs: DataFrame):
        model = spark.sparkContext.broadcast(vars(SuffixTree(grow(context_counts(docs)))))

        def score(texts: pa.Array) -> pa.Array:
            own = SuffixTree.__new__(SuffixTree)
            vars(own).update(model.value)
            groups = by_size([text or b"" for text in texts.to_pylist()])
            return pa.array(np.concatenate([own.score(group) for group in groups]), pa.float64())

        self._score = F.arrow_udf(score, "double")

    def score(self, text: str) -> Column:
        return self._score(F.col(text).cast("binary"))
