"""Toxicity of texts from class-conditional letter models.

Two Kneser-Ney models spell out words letter by letter, one learned from
toxic and one from ordinary documents. What a class has not seen is left to
counts that both share, so rare words speak for neither class, while the
stem of an insult is known in any of its forms. A document is judged by both
log likelihoods of its whole text, per letter, and by its three words whose
likelihoods differ most, so that a long document hides no insult.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from heapq import nlargest
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.columns import once_per_process

# Most labelled documents that are learned from: of each class for the letter
# models, and of both together for turning likelihoods into probabilities.
LEARNED, CALIBRATED = 2000, 2000

# Letters of a context, what each count gives up to the shared counts, and the
# weight that these have besides.
CONTEXT, DISCOUNT, SHARED = 7, 2.0, 10.0

# Words that tell, and words whose scores a worker remembers.
TELLING, REMEMBERED_WORDS = 3, 300_000

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _grams(word: str) -> list[tuple[str, str]]:
    """Every letter of a word, and its end, with the letters before."""
    spelled = f"^{word}$"
    return [(spelled[max(0, i - CONTEXT):i], spelled[i]) for i in range(1, len(spelled))]


class SharedModel:
    """Interpolated Kneser-Ney over both classes: shorter contexts count what they follow, not how often."""

    def __init__(self, counts: dict[str, Counter]):
        self.levels = counts
        followed = {context[i:] + letter for context, own in counts.items() for letter in own
                    for i in range(len(context))}
        shorter: dict[str, Counter] = {}
        for gram in followed:
            shorter.setdefault(gram[1:-1], Counter())[gram[-1]] += 1
        self.shorter = {context: (own, sum(own.values())) for context, own in shorter.items()}

    def chance(self, context: str, letter: str) -> float:
        own = self.levels[context]
        return self._mixed(own, sum(own.values()), letter, context[1:])

    def _mixed(self, own: dict[str, int], total: int, letter: str, rest: str) -> float:
        return (max(own.get(letter, 0) - 0.75, 0) + 0.75 * len(own) * self._shorter(rest, letter)) / total

    def _shorter(self, context: str, letter: str) -> float:
        if context not in self.shorter:
            return self._shorter(context[1:], letter) if context else 1e-3
        own, total = self.shorter[context]
        if not context:
            return (max(own.get(letter, 0) - 0.75, 0) + 0.75 * len(own) * 1e-3) / total
        return self._mixed(own, total, letter, context[1:])


def likelihood_ratios(toxic: Counter, ordinary: Counter) -> dict[str, float]:
    """Log likelihood ratio of letters, from the number of documents of each class that hold a word.

    Keys are a context with a letter, or a context alone for all letters not
    listed with it. Contexts that neither class has say nothing.
    """
    classes: list[dict[str, Counter]] = [{}, {}]
    both: dict[str, Counter] = {}
    for own, words in zip(classes, (toxic, ordinary), strict=True):
        for word, n in words.items():
            for context, letter in _grams(word):
                own.setdefault(context, Counter())[letter] += n
                both.setdefault(context, Counter())[letter] += n
    shared, out = SharedModel(both), {}
    for context, letters in both.items():
        seen = [own.get(context, {}) for own in classes]
        totals = [sum(own.values()) + SHARED for own in seen]
        given = [(sum(min(n, DISCOUNT) for n in own.values()) + SHARED) / total
                 for own, total in zip(seen, totals, strict=True)]
        other = log(given[0] / given[1])
        if abs(other) > 0.01:
            out[" " + context] = other
        for letter in letters:
            extra = [max(own.get(letter, 0) - DISCOUNT, 0) / total for own, total in zip(seen, totals, strict=True)]
            if any(extra):
                chance = shared.chance(context, letter)
                out[context + letter] = log((extra[0] + given[0] * chance) / (extra[1] + given[1] * chance))
    return out


class _Scores(dict):
    """The log likelihood ratio of each word met."""

    def __init__(self, ratios: dict[str, float]):
        super().__init__()
        self.ratios = ratios

    def __missing__(self, word: str) -> float:
        ratio, out = self.ratios.get, 0.0
        for context, letter in _grams(word):
            own = ratio(context + letter)
            out += ratio(" " + context, 0.0) if own is None else own
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = out
        return out


def evidence(text: str | None, scores: dict[str, float]) -> tuple[float, float]:
    """Mean log likelihood ratio of the most telling words, and that of the whole text per letter."""
    words = words_of(text)
    ratios = [scores[word] for word in words]
    return sum(nlargest(TELLING, ratios)) / TELLING, sum(ratios) / max(1, sum(map(len, words)) + len(words))


def calibrate(values: list[tuple[float, float]], labels: list[int]) -> np.ndarray:
    """Weights and offset of the logistic curve that turns evidence into a probability."""
    x = np.column_stack([np.array(values, float).reshape(-1, 2), np.ones(len(values))]).T
    y, weights = np.array(labels, float), np.array([1.0, 0.0, -4.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(weights @ x, -30, 30)))
        gradient = x @ (y - p) - 0.01 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.01 * np.eye(3), gradient)
    return weights


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(set(words_of(text))) for text in texts.to_pylist()], pa.list_(pa.string()))


def _document_counts(chosen: DataFrame, docs: DataFrame) -> Counter:
    """In how many of the chosen documents each word occurs; their number is bounded by the caller."""
    words = F.arrow_udf(_distinct_words, "array<string>")
    return Counter({word: n for word, n in docs.join(F.broadcast(chosen), "doc_id")
                    .select(F.explode(words("text")).alias("word")).groupBy("word").count().collect()})


class ToxicityModel:
    """Column function with the probability that a text is toxic.

    Learns from ``docs`` (doc_id, text) whose ``labels`` (doc_id, toxic) are 0
    or 1; a document labelled twice counts as toxic if any label says so. The
    bounded sample it learns from is chosen by the hash of doc_id. NULL and
    empty texts hold no evidence and get the probability of such documents.
    Without labels everything gets 0.
    """

    def __init__(self, spark: SparkSession, docs: DataFrame, labels: DataFrame):
        order = F.xxhash64("doc_id")
        labels = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
                  .agg(F.max("toxic").cast("int").alias("toxic"))
                  .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"))
        spelled, judged = (labels.where((F.pmod(order, F.lit(3)) == 0) == flag) for flag in (False, True))
        counts = [_document_counts(spelled.where(F.col("toxic") == toxic).orderBy(order, "doc_id").limit(LEARNED), docs)
                  for toxic in (1, 0)]
        model = spark.sparkContext.broadcast({"ratios": likelihood_ratios(*counts)})

        def weighed(use: Callable[[tuple[float, float]], object], kind: pa.DataType) -> Callable[[pa.Array], pa.Array]:
            def of(texts: pa.Array) -> pa.Array:
                scores = once_per_process(model, lambda state: _Scores(state["ratios"]))
                return pa.array([use(evidence(text, scores)) for text in texts.to_pylist()], kind)
            return of

        found = F.arrow_udf(weighed(list, pa.list_(pa.float64())), "array<double>")
        judged = (docs.join(F.broadcast(judged.orderBy(order, "doc_id").limit(CALIBRATED)), "doc_id")
                  .select(found("text").alias("evidence"), "toxic").collect())
        telling, whole, offset = calibrate([row.evidence for row in judged], [row.toxic for row in judged]).tolist()
        known = bool(judged) and all(counts)

        def probability(own: tuple[float, float]) -> float:
            return 1 / (1 + exp(-max(-30.0, min(30.0, telling * own[0] + whole * own[1] + offset)))) if known else 0.0

        self._score = F.arrow_udf(weighed(probability, pa.float64()), "double").asNondeterministic()

    def score(self, text: Column | str) -> Column:
        return self._score(text)
