"""Spelling variants, against a comparison of all words with all others."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from made_documents import documents, odd_texts

from carelake.llm import spelling
from carelake.llm.spelling import spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> set[tuple]:
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, counts[word], len(near[word]), form[word], counts.get(form[word]), root))
    return out


def made_words(seed: int) -> list[str]:
    """Words of few letters, so that many are one letter apart, and runs of equal letters."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("aabé") for _ in range(draw.randint(3, 9))) for _ in range(400)]
    return words + ["aaaaa", "aaaaaa", "aaaaaaa", "Straßen", "STRAßEN", "strasen", "Étage", "étage", "z" * 300, "z" * 301]


@pytest.mark.parametrize("at_once", [200_000, 40])
def test_equals_comparing_all_words(spark, monkeypatch, at_once):
    monkeypatch.setattr(spelling, "AT_ONCE", at_once)
    draw = random.Random(2)
    words = made_words(3)
    texts = [" ".join(draw.choice(words[:draw.choice((30, len(words)))]) for _ in range(200)) for _ in range(30)]
    texts += odd_texts() + [" ".join(words[-10:])] * 4
    got = spelling_variants(documents(spark, list(enumerate(texts))).repartition(5))
    assert {tuple(row[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for row in got.collect()} == expected(texts)
    assert got.count() == len(expected(texts))


def test_chains_of_forms_lead_to_the_last(spark):
    chain = ["abcde", "abcdf", "abcgf", "abhgf", "aihgf", "jihgf"]
    text = " ".join(word for power, word in enumerate(chain) for _ in range(3 * 2 ** power))
    got = spelling_variants(documents(spark, [(1, text)])).select("word", "root").collect()
    assert {tuple(row) for row in got} == {(word, "jihgf") for word in chain}


def test_no_words(spark):
    assert spelling_variants(documents(spark, [])).collect() == []
    assert spelling_variants(documents(spark, [(1, None), (None, "once only")])).collect() == []
