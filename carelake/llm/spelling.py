"""Grouping rare spellings of a word with its common one.

Words that differ by one letter share one of their halves. They are found with
FM-indexes over the vocabulary, each word set between delimiters: one reads the
words from their end, the other, over the mirrored words, from their start. A
search matches one half exactly as a range of suffix ranks, then goes on across
the other half and allows one error.

The vocabulary is dealt by halves, so every index is of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import stored

LETTERS = "[a-zÀ-ÿ]+"  # a word, once A-Z are in lower case

# Words that are compared, by length and by how often they occur.
SHORTEST, RAREST = 5, 3

# How many times as frequent as a word its usual form must be.
USUAL = 2

# Words in an index, about: of one length and side together, and at most of one half.
AT_ONCE = 200_000


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: (word, n), short and rare words left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(LETTERS).findall
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                counts.update(find(text.as_py().lower().decode()))
            words = [word for word in counts if len(word) >= SHORTEST]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()),
                                              pa.array([counts[word] for word in words], pa.int64())], ["word", "n"])

    return (docs.where("text is not null").select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST))


class WordIndex:
    """FM-index of distinct words, given as rows of letter numbers that end at the right.

    Number 0 is the delimiter. The suffixes that start with it have the first
    ranks, in the order of the words that follow, so the rank of a whole
    match is the number of its word.
    """

    def __init__(self, letters: np.ndarray):
        held = letters > 0
        text = np.c_[letters, np.zeros(len(letters), letters.dtype)][np.c_[held, np.ones(len(held), bool)]].astype(np.int64)
        ends = text == 0
        # A delimiter ranks by the word behind it; the last one is followed by the first word.
        ranks = text + len(letters)
        ranks[ends] = np.r_[np.arange(1, len(letters)), 0]
        reach = 1
        while reach <= letters.shape[1]:
            both = ranks * (ranks.max() + 1) + np.roll(ranks, -reach)
            ranks = np.unique(both, return_inverse=True)[1]
            reach *= 2
        self.before = np.empty_like(text)  # the letter before each suffix, by rank
        self.before[ranks] = np.roll(text, 1)
        self.size = len(text)
        self._steps = np.sort(self.before * self.size + np.arange(self.size))

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ranks once a letter is put before what they match."""
        return (np.searchsorted(self._steps, letter * self.size + low),
                np.searchsorted(self._steps, letter * self.size + high))

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters found before each range: (number of the range, letter). Equal ranges are read once."""
        starts, first, own = np.unique(low, return_index=True, return_inverse=True)
        counts = high[first] - starts
        ranks = _runs(starts, counts)
        found = np.unique(np.repeat(np.arange(len(starts)), counts) << 32 | self.before[ranks])
        of, letter = found >> 32, found & 0xFFFFFFFF
        of, letter = of[letter > 0], letter[letter > 0]
        edges = np.searchsorted(of, np.arange(len(starts) + 1))
        counts = np.diff(edges)[own]
        return np.repeat(np.arange(len(low)), counts), letter[_runs(edges[own], counts)]


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def one_error(asked: np.ndarray, index: WordIndex, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``asked``, word of the index) one letter apart that share their last ``shared`` letters.

    ``asked`` has letter numbers that end at the right, for words of two
    lengths; at least one 0 stands before the longer ones, two before the
    others. Words of the greater length are only compared with shorter ones.
    """
    width = asked.shape[1]
    shorter = asked[:, 1] == 0
    rows = np.arange(len(asked))
    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), int((index.before == 0).sum()))
    # Searches after their error: row, letters of it that are used, range of ranks.
    open_ = [np.zeros(0, np.int64)] * 4
    pairs = []
    for used in range(2 * width):
        if used < width:
            letter = asked[rows, width - 1 - used]
            if used >= shared:
                of, other = index.letters_before(low, high)
                new = shorter[rows[of]] & (other != letter[of])
                of, other = of[new], other[new]
                changed = letter[of] > 0
                after = index.extend(low[of], high[of], other)
                further = asked[rows, max(width - 2 - used, 0)]
                less = ~shorter[rows] & (letter > 0) & (letter != further)  # of equal letters, the first is left out
                starts = [
                    (rows[of], np.full(len(of), used), *after),
                    (rows[of][changed], np.full(changed.sum(), used + 1), after[0][changed], after[1][changed]),
                    (rows[less], np.full(less.sum(), used + 1), low[less], high[less])]
                open_ = [np.concatenate(parts) for parts in zip(open_, *starts, strict=True)]
            low, high = index.extend(low, high, letter)
            going = (high > low) & (letter > 0)
            rows, low, high = rows[going], low[going], high[going]
        elif not len(open_[0]):
            break
        row, taken, start, end = open_
        letter = asked[row, width - 1 - taken]
        start, end = index.extend(start, end, letter)
        found, going = (end > start) & (letter == 0), (end > start) & (letter > 0)
        pairs.append((row[found], start[found]))
        open_ = [row[going], taken[going] + 1, start[going], end[going]]
    return tuple(np.concatenate(parts) for parts in zip(*pairs, strict=True))


def _numbered_letters(words: list[str], width: int) -> np.ndarray:
    """Letter numbers of words, ending at the right, after zeros."""
    sizes = np.array([len(word) for word in words])
    out = np.zeros((len(words), width), np.int64)
    out[np.arange(width) >= width - sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return out


def _near(key: tuple, group: pa.Table) -> pa.Table:
    """Near words within a group: for each word, how many it has and the most frequent of them."""
    from_start, length = key[0].as_py(), key[1].as_py()
    words = group["word"].to_pylist()
    turned = [word[::-1] for word in words] if from_start else words
    order = sorted(range(len(words)), key=turned.__getitem__)
    words, turned = [words[i] for i in order], [turned[i] for i in order]
    asked = _numbered_letters(turned, length + 2)
    held = np.flatnonzero(group["indexed"].to_numpy()[order])
    half = length // 2
    pairs = np.zeros((2, 0), np.int64)
    if len(held):
        row, found = one_error(asked, WordIndex(asked[held]), half if from_start else length - half)
        found = held[found]
        if not from_start:  # pairs that share their first half as well are found from the start
            heads = np.unique([word[:half] for word in words], return_inverse=True)[1]
            new = heads[row] != heads[found]
            row, found = row[new], found[new]
        pairs = np.stack([row, found])
    counts = group["n"].to_numpy()[order]
    names = np.empty(len(words), np.int64)
    names[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    row, found = pairs[:, np.lexsort((names[pairs[1]], -counts[pairs[1]], pairs[0]))]
    rows, first, near = np.unique(row, return_index=True, return_counts=True)
    best = found[first]
    return pa.table({"word": pa.array([words[i] for i in rows], pa.string()), "n_near": near.astype(np.int64),
                     "best": pa.array([words[i] for i in best], pa.string()), "best_n": counts[best].astype(np.int64)})


def near_words(words: DataFrame) -> DataFrame:
    """Words (word, n) that have near words: how many, and the most frequent of them (the first in a tie).

    A word meets the others of its length and one letter more, and those one
    letter less, that share its first or its last half. Halves with very many
    words are indexed in pieces, each asked for all words of the half.
    """
    parts = words.count() // AT_ONCE + 1
    entries = stored(
        words.select("word", "n", F.explode(F.expr(f"filter(array(length(word), length(word) - 1), l -> l >= {SHORTEST})"))
                     .alias("length"))
        .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("from_start"))
        .withColumn("half", F.expr("if(from_start, left(word, int(length / 2)), right(word, length - int(length / 2)))")),
        "halves")
    # At most one row for every AT_ONCE entries.
    large = (entries.groupBy("from_start", "length", "half").count().where(F.col("count") > AT_ONCE)
             .withColumn("pieces", F.expr(f"int(count div {AT_ONCE}) + 1")).drop("count"))
    dealt = (entries.join(F.broadcast(large), ["from_start", "length", "half"], "left")
             .withColumn("piece", F.explode(F.expr("sequence(0, coalesce(pieces, 1) - 1)")))
             .withColumn("indexed", F.expr("piece = pmod(hash(word), coalesce(pieces, 1))"))
             .withColumn("part", F.expr(f"if(pieces is null, string(pmod(hash(half), {parts})), concat(half, ' ', piece))")))
    found = dealt.groupBy("from_start", "length", "part").applyInArrow(
        _near, "word string, n_near long, best string, best_n long")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                      F.min(F.struct((-F.col("best_n")).alias("order"), "best")).alias("first"))
            .select("word", "n_near", F.col("first.best").alias("best"), (-F.col("first.order")).alias("best_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word (word, form) leads to; every round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of all texts with their usual form: (word, n, n_near, form, form_n, root).

    ``form`` is the most frequent word one letter away (inserted, deleted or
    replaced), if it is at least ``USUAL`` times as frequent, and ``root``
    where forms lead in the end, the word itself if it has none. A-Z are
    compared in lower case, other letters as they are. NULL and empty texts
    have no words; rows that share an id count as often as they occur.
    """
    words = stored(word_counts(docs), "vocabulary")
    near = (words.join(near_words(words), "word", "left")
            .withColumn("usual", F.coalesce(F.col("best_n") >= USUAL * F.col("n"), F.lit(False)))
            .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.expr("if(usual, best, null)").alias("form"), F.expr("if(usual, best_n, null)").alias("form_n")))
    near = stored(near, "near-words")
    return (near.join(_roots(near.where("form is not null")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
