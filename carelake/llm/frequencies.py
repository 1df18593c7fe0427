"""Unigram scores of texts, by the word frequencies of a whole corpus.

The counts of all words stay distributed. The most frequent words, the same
number for every corpus, are broadcast; only a text's other words travel to
meet their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.words import by_size, word_numbers
from carelake.session import stored

# Most words that are broadcast with their counts (16 bytes each).
BROADCAST_WORDS = 200_000

# Added to every count, so that words never seen have a probability.
ADDED = 0.1

# Words end at blanks only; A-Z equal a-z. Byte 0 counts as a letter.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[9, 10, 11, 12, 13, 32]] = 0
_LETTERS[0] = 255


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *(
            word_numbers(group, _LETTERS)[0] for group in by_size([t or b"" for t in batch.column(0).to_pylist()]))]),
            return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times.astype(np.int64))],
                                         ["word", "n"])


class WordFrequencies:
    """Counts of all words in the texts of ``docs``; every text's end counts as a word too."""

    def __init__(self, docs: DataFrame):
        self.counts = stored(docs.select(F.col("text").cast("binary")).mapInArrow(_count, "word long, n long")
                             .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
        self.ends = docs.count()
        size = F.floor(F.log2("n") * 4)
        sizes = sorted(self.counts.groupBy(size.alias("size")).agg(F.count("*"), F.sum("n"), F.min("n")).collect(),
                       reverse=True)
        self.total = self.ends + sum(n for _, _, n, _ in sizes)
        self.distinct = (self.ends > 0) + sum(words for _, words, _, _ in sizes)
        words, self.frequent = 0, None
        for _, more, _, least in sizes:
            words += more
            if words > BROADCAST_WORDS:
                break
            self.frequent = least

    def score(self, docs: DataFrame) -> DataFrame:
        """Add n_tokens, n_known and base_score to ``docs`` (text and any other columns but these).

        The score is the sum over a text's words, and its end, of log10 of
        (count + 0.1) / (all + 0.1 * (distinct + 1)). NULL is an empty text.
        """
        # At most BROADCAST_WORDS rows.
        rows = (self.counts.where(F.col("n") >= (self.frequent or math.inf)).toArrow()
                if self.frequent else pa.table({"word": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}))
        words = rows["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        table = docs.sparkSession.sparkContext.broadcast(
            (np.r_[words[order], np.uint64(2**64 - 1)], np.r_[np.log10(rows["n"].to_numpy()[order] + ADDED), 0.0]))

        def look_up(texts: pa.Array) -> pa.Array:
            known, logs = table.value
            counts, found, sums, others = [], [], [], []
            for group in by_size([text or b"" for text in texts.to_pylist()]):
                numbers, ends = word_numbers(group, _LETTERS)
                place = np.searchsorted(known[:-1], numbers)
                hit = known[place] == numbers
                counts.append(np.diff(ends, prepend=0))
                for values, out in ((hit, found), (np.where(hit, logs[place], 0), sums)):
                    out.append(np.diff(np.r_[0, np.cumsum(values)][ends], prepend=0))
                others += np.split(numbers[~hit].view(np.int64), np.r_[0, np.cumsum(~hit)][ends][:-1])
            return pa.StructArray.from_arrays(
                [pa.array(np.concatenate(counts)), pa.array(np.concatenate(found).astype(np.int64)),
                 pa.array(np.concatenate(sums).astype(np.float64)), pa.array(others, pa.list_(pa.int64()))],
                ["words", "known", "logs", "others"])

        looked_up = F.arrow_udf(look_up, "words long, known long, logs double, others array<long>").asNondeterministic()
        rows = stored(docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("doc"),
                                  F.monotonically_increasing_id().alias("row"),
                                  looked_up(F.col("text").cast("binary")).alias("own")), "looked-up-texts")
        rest = (rows.select("row", F.explode("own.others").alias("word"))
                .join(self.counts.where(F.col("n") < self.frequent) if self.frequent else self.counts, "word", "left")
                .groupBy(F.col("row").alias("of"))
                .agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("logs")))
        scale = math.log10(self.total + ADDED * (self.distinct + 1))
        return (rows.join(rest, F.col("row") == F.col("of"), "left")
                .select("doc.*", (F.col("own.words") + 1).alias("n_tokens"),
                        (F.col("own.known") + F.coalesce("known", F.lit(0)) + int(self.ends > 0)).alias("n_known"),
                        (F.col("own.logs") + F.coalesce("logs", F.lit(0.0)) + math.log10(self.ends + ADDED)
                         - (F.col("own.words") + 1) * scale).alias("base_score")))
