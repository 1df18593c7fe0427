"""A Merkle manifest of documents: one root digest, and a proof that ties each document to it.

The documents of a source are the leaves of a tree, in the order of their ids,
and the roots of the sources those of one more tree. Each tree is built in
aligned segments: a task appends the nodes of its segment to a log in the order
in which they are complete, children before their parents. Where a node stands
in that order follows from the sizes of the subtrees before it, so proofs read
the siblings they need by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.columns import hex_digest
from carelake.session import stored

# Nodes that share a parent, and levels and leaves of a segment.
FAN, LEVELS = 3, 5
SEGMENT = FAN ** LEVELS

PROOF = "array<struct<before string, after string>>"


def record_digest(*fields: str | Column) -> Column:
    """Digest of a document's fields, each with its length in bytes; NULL differs from every value."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return hex_digest(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                                 for text in texts)))


def levels_above(size: int) -> int:
    """Levels above the leaves in each segment of a tree; all of them in a tree of several segments."""
    return sum(FAN ** level < size for level in range(LEVELS))


def completed(leaves: list[str], levels: int) -> list[str]:
    """The nodes over the leaves of a segment, in the order in which an append-only builder completes them."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(hashlib.sha256("".join(run).encode()).hexdigest(), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def position(level: int, number: int, leaves: int) -> int:
    """Where the log has the node with this number on its level.

    It is complete with its last leaf. Before that one stand all earlier leaves
    and every node whose subtree they fill, after it its ancestors from below.
    """
    last = min((number + 1) * FAN ** level, leaves) - 1
    return sum(last // FAN ** above for above in range(LEVELS + 1)) + level


def siblings(log: list[str], leaves: int, levels: int) -> list[list[dict[str, str]]]:
    """For each leaf, the digests before and after its ancestor in every run up to the segment's root."""
    steps = []
    for level in range(levels):
        nodes = [log[position(level, number, leaves)] for number in range(-(-leaves // FAN ** level))]
        runs = [nodes[i - i % FAN:i - i % FAN + FAN] for i in range(len(nodes))]
        steps.append([{"before": "".join(run[:i % FAN]), "after": "".join(run[i % FAN + 1:])}
                      for i, run in enumerate(runs)])
    return [[steps[level][leaf // FAN ** level] for level in range(levels)] for leaf in range(leaves)]


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds the number of each leaf within its tree, by ``place`` and then digest, and the size of the tree.

    Leaves are sorted in ranges, so a tree may spread over many tasks.
    """
    order = ["tree", "place", "leaf"]
    ranged = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    in_range = F.shiftright("row", 33).alias("range")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("tree", in_range).agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .select(F.col("tree").alias("of"), F.col("range"), "first",
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                     F.sum("n").over(Window.partitionBy("tree")).alias("size")))
    return (ranged.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.shiftright("row", 33) == F.col("range")))
            .select("tree", (F.col("earlier") + F.col("row") - F.col("first")).alias("number"), "size", "leaf", "own"))


def _proved(leaves: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Proofs of leaves (tree, number, size, leaf, own): (tree, leaf, own, subroot, root, proof).

    ``above`` gives the roots of the trees (tree, leaf) their subroot, root and proof.
    """
    def log(leaves: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([completed(own, levels_above(size)) for own, size in
                         zip(leaves.to_pylist(), sizes.to_pylist(), strict=True)], pa.list_(pa.string()))

    segments = stored(
        leaves.groupBy("tree", F.expr(f"number div {SEGMENT}").alias("segment"), "size")
        .agg(F.sort_array(F.collect_list(F.struct("number", "leaf", "own"))).alias("leaves"))
        .withColumn("log", F.arrow_udf(log, "array<string>")(F.col("leaves.leaf"), "size")), "manifest")
    tops = segments.select("tree", F.col("segment").alias("number"), F.expr(f"(size - 1) div {SEGMENT} + 1").alias("size"),
                           F.element_at("log", -1).alias("leaf"), F.col("segment").alias("own"))
    if tops.where("size > 1").isEmpty():
        higher = above(tops.select("tree", "leaf")).withColumn("own", F.lit(0))
    else:
        higher = _proved(tops, above)
    known = higher.select(F.col("tree").alias("of"), F.col("own").alias("at"), "subroot", "root", F.col("proof").alias("rest"))
    joined = segments.join(known, F.col("tree").eqNullSafe(F.col("of")) & (F.col("segment") == F.col("at")))

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                tree, size, held, log, subroot, root, rest = (batch.column(i).slice(row, 1) for i in range(7))
                held, up = held.flatten(), rest[0].as_py()
                steps = siblings(log[0].as_py(), len(held), levels_above(size[0].as_py()))
                same = pa.array([0] * len(held), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [tree.take(same), held.field("leaf"), held.field("own"), subroot.take(same), root.take(same),
                     pa.array([own + up for own in steps], rest.type)], ["tree", "leaf", "own", "subroot", "root", "proof"])

    own = segments.schema["leaves"].dataType.elementType["own"].dataType.simpleString()
    tree = segments.schema["tree"].dataType.simpleString()
    return joined.select("tree", "size", "leaves", "log", "subroot", "root", "rest").mapInArrow(
        proofs, f"tree {tree}, leaf string, own {own}, subroot string, root string, proof {PROOF}")


def _over_sources(roots: DataFrame) -> DataFrame:
    """The tree over the roots of all sources, ordered by source (NULL first)."""
    leaves = _numbered(roots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "leaf",
                                    F.struct(F.col("tree").alias("source")).alias("own")))
    top = _proved(leaves, lambda root: root.select("tree", F.lit(None).cast("string").alias("subroot"),
                                                   F.col("leaf").alias("root"),
                                                   F.expr(f"cast(array() as {PROOF})").alias("proof")))
    return top.select(F.col("own.source").alias("tree"), F.col("leaf").alias("subroot"), "root", "proof")


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document's digest and proof: (doc_id, kept columns, leaf, subroot, root, proof).

    ``docs`` has doc_id, source and ``leaf``, the digest of each document (see
    ``record_digest``), and the small columns named in ``keep``. Leaves ascend
    by doc_id within their source (NULLs first, then by digest, so rows that
    share an id are leaves of their own). ``proof`` has a step for each level:
    the siblings before and after, as joined digests, up to the root of the
    source and on to that of the whole table.
    """
    leaves = stored(docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("place"), "leaf",
                                F.struct("doc_id", *keep).alias("own")), "leaves")
    return _proved(_numbered(leaves), _over_sources).select("own.*", "leaf", "subroot", "root", "proof")


def folded_root(leaf: str, proof: str = "proof") -> Column:
    """The root that a document's digest leads to along a proof; the manifest's own if the document is unchanged."""
    return F.expr(f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))")


def proof_digest(proof: str = "proof") -> Column:
    """Digest of all siblings of a proof, level by level and from left to right."""
    return F.expr(f"sha2(array_join(transform({proof}, step -> concat(step.before, step.after)), ''), 256)")
