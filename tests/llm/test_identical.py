"""Exact deduplication, against groups formed in a dictionary."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from made_documents import documents, odd_texts

from carelake.llm import identical
from carelake.llm.identical import PerfectHash, identical_texts


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


@pytest.mark.parametrize("size", [0, 1, 2, 1000])
def test_every_digest_has_its_own_number(size):
    digests = np.random.default_rng(size).integers(0, 1 << 63, (size, 4), np.uint64)
    digests[:, 0] //= np.uint64(1 << 61)  # many share their first word
    assert sorted(PerfectHash.of(digests)(digests)) == list(range(size))


@pytest.mark.parametrize("at_once", [100_000, 60])
def test_groups_equal_those_of_a_dictionary(spark, monkeypatch, at_once):
    monkeypatch.setattr(identical, "AT_ONCE", at_once)
    draw = random.Random(1)
    texts = odd_texts() * 2 + ["Hot text"] * 300 + [f"{draw.choice('aAbBéÉ')} {draw.randrange(90)}" for _ in range(500)]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    groups = defaultdict(list)
    for number, text in rows:
        groups[lowered(text)].append(number)
    got = identical_texts(documents(spark, rows).repartition(7)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = lowered(texts[row["doc_id"]])
        assert (row["keep_id"], row["group_size"]) == (max(groups[text]), len(groups[text]))
        assert row["kept"] == (row["doc_id"] == row["keep_id"])
        assert bytes(row["digest"]) == sha256(text).digest()


def test_missing_and_repeated_ids(spark):
    got = identical_texts(documents(spark, [(None, "a"), (None, "A"), (None, "b"), (3, "b"), (5, "c"), (5, "c"), (None, "d")]))
    assert sorted(map(tuple, got.drop("digest").collect()), key=repr) == sorted([
        (None, None, 2, True), (None, None, 2, True), (None, 3, 2, False), (3, 3, 2, True),
        (5, 5, 2, True), (5, 5, 2, True), (None, None, 1, True)], key=repr)


def test_no_documents(spark):
    assert identical_texts(documents(spark, [])).collect() == []
