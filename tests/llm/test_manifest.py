"""The Merkle manifest, against trees built by hand."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carelake.llm.manifest import completed, folded_root, levels_above, manifest, position, record_digest


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [joined(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def leaf_of(*fields) -> str:
    return joined(*("-" if field is None else f"{len(str(field).encode())}:{field}" for field in fields))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 9, 10, 26, 81, 82, 243])
def test_positions_in_the_log(size):
    level = [str(i) for i in range(size)]
    log = completed(level, levels_above(size))
    for height in range(levels_above(size) + 1):
        assert [log[position(height, number, size)] for number in range(len(level))] == level
        level = [joined(*level[i:i + 3]) for i in range(0, len(level), 3)]
    assert log[-1] == root_of([str(i) for i in range(size)])


def test_every_document_is_tied_to_the_root(spark):
    draw = random.Random(4)
    # One source of several segments, small ones, a lone document, and documents without a source.
    sizes = {"hot": 730, "b": 243, "é": 5, "lone": 1, None: 4, "": 2}
    rows = [(i, source, f"text {i}\n{draw.random()}" if i % 7 else None)
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'own' as tree")
    leaves = docs.select("doc_id", "source", "tree", record_digest("doc_id", "source", "text").alias("leaf"))
    got = manifest(leaves, keep=("tree",)).withColumn("folded", folded_root("leaf")).collect()

    want = {}
    for source in sizes:
        want[source] = [leaf_of(*row) for row in sorted((r for r in rows if r[1] == source), key=lambda r: r[0])]
    order = [None] + sorted((s for s in sizes if s is not None), key=str.encode)
    root = root_of([root_of(want[source]) for source in order])
    assert len(got) == len(rows) and {row["tree"] for row in got} == {"own"}
    by_id = {row[0]: row for row in rows}
    for row in got:
        assert row["leaf"] == leaf_of(*by_id[row["doc_id"]])
        assert row["subroot"] == root_of(want[by_id[row["doc_id"]][1]])
        assert row["folded"] == row["root"] == root


def test_a_changed_document_leads_elsewhere(spark):
    docs = spark.createDataFrame([(i, "s", f"text {i}") for i in range(10)], "doc_id long, source string, text string")
    leaves = docs.select("doc_id", "source", record_digest("text").alias("leaf"),
                         record_digest(F.expr("if(doc_id = 4, 'other', text)")).alias("received"))
    got = manifest(leaves, keep=("received",)).withColumn("folded", folded_root("received")).collect()
    assert [row["doc_id"] for row in got if row["folded"] != row["root"]] == [4]


def test_repeated_missing_and_no_ids(spark):
    leaves = spark.createDataFrame([(None, "s", "a"), (None, "s", "b"), (1, "s", "c"), (1, "s", "c"), (1, "s", "d")],
                                   "doc_id long, source string, leaf string")
    got = manifest(leaves).withColumn("folded", folded_root("leaf")).collect()
    assert {row["root"] for row in got} == {root_of(list("abccd"))} == {row["folded"] for row in got}
    assert manifest(leaves.limit(0)).collect() == []
