"""Exact deduplication: documents with the same text, but for the case of A-Z.

The history of a table is every text that it has held more than once. Their
digests get a minimal perfect hash: each has a slot of its own, with the full
digest, the document that stays and the number of copies. A document is looked
up by its digest and counts as a copy only if all bytes agree with the slot's.
Documents without a slot have no copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.words import mixed
from carelake.session import stored

# Documents, on average, that are looked up in one part of the hash.
AT_ONCE = 100_000


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; NULL counts as empty."""
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256((text.as_py() or b"").lower()).digest() for text in texts], pa.binary())

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(digest, "binary")(text.cast("binary"))


class PerfectHash:
    """Numbers distinct digests (rows of four 64-bit words) from 0 without gaps.

    On every level a digest falls on one bit. Those alone on theirs are placed
    there, the others go on to the next level, where another of their words
    decides. The number of a digest is that of its bit among all that are set.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._ranks = np.cumsum(np.concatenate([*levels, [False]])) - 1

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        levels = []
        while len(digests):
            bits = cls._bits(digests, len(levels), len(digests))
            alone = np.bincount(bits, minlength=len(digests)) == 1
            levels.append(alone)
            digests = digests[~alone[bits]]
        return cls(levels)

    @staticmethod
    def _bits(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(digests[:, level % 4] + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def __call__(self, digests: np.ndarray) -> np.ndarray:
        """The number of each digest; any number, or -1, for digests that were not hashed."""
        out, left, passed = np.full(len(digests), -1), np.arange(len(digests)), 0
        for level, alone in enumerate(self.levels):
            bits = self._bits(digests[left], level, len(alone))
            placed = alone[bits]
            out[left[placed]] = self._ranks[passed + bits[placed]]
            left, passed = left[~placed], passed + len(alone)
        return out


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _build(part: pa.Table) -> pa.Table:
    """The slots of one part of the hash, in order, and the bits that lead to them."""
    digests = _words(part["digest"])
    hashed = PerfectHash.of(digests)
    slots = part.take(np.argsort(hashed(digests)))
    return pa.table({
        "part": slots["part"][:1],
        "levels": pa.array([[np.packbits(level).tobytes() for level in hashed.levels]], pa.list_(pa.binary())),
        "sizes": pa.array([[len(level) for level in hashed.levels]], pa.list_(pa.int64())),
        **{name: pa.array([slots[name].to_pylist()], pa.list_(slots.schema.field(name).type))
           for name in ("digest", "keep_id", "group_size")}})


def _look_up(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Adds the document that stays and the number of copies; NULL for digests without a slot."""
    slots = np.full(len(docs), -1)
    held = {name: known[name].combine_chunks().flatten() for name in ("digest", "keep_id", "group_size")}
    if len(known) and len(docs):
        levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool) for bits, size in
                  zip(known["levels"][0].as_py(), known["sizes"][0].as_py(), strict=True)]
        digests = _words(docs["digest"])
        slots = PerfectHash(levels)(digests)
        slots[(_words(held["digest"])[slots] != digests).any(1)] = -1
    rows = pa.array(slots, pa.int64(), mask=slots < 0)
    return pa.table({"doc_id": docs["doc_id"], "digest": docs["digest"],
                     "keep_id": held["keep_id"].take(rows), "group_size": held["group_size"].take(rows)})


def identical_texts(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every document: (doc_id, keep_id, group_size, kept, digest).

    Of equal texts, the row with the largest doc_id stays. NULL counts as an
    empty text. Rows that share an id and a text are counted one by one and
    stay together; a row without an id stays only if all of its group have none.
    """
    rows = stored(docs.select("doc_id", text_digest("text").alias("digest")), "digests")
    parts = rows.count() // AT_ONCE + 1
    part = F.expr(f"pmod(xxhash64(digest), {parts})")
    history = (rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .where("group_size > 1").withColumn("part", part))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    slots = stored(history.groupBy("part").applyInArrow(
        _build, f"part long, levels array<binary>, sizes array<long>, digest array<binary>, "
                f"keep_id array<{id_type}>, group_size array<long>"), "slots")
    # A text with very many copies makes its part large: its documents are dealt to several tasks.
    # One row for every AT_ONCE documents, so a broadcast stays small.
    shares = (rows.groupBy(part.alias("part")).count()
              .select("part", F.expr(f"int(count div {2 * AT_ONCE}) + 1").alias("shares")))
    dealt = (rows.withColumn("part", part).join(F.broadcast(shares), "part")
             .withColumn("share", F.expr("pmod(xxhash64(doc_id), shares)")))
    tasks = shares.select(F.col("part").alias("of"), F.expr("sequence(0L, shares - 1L)").alias("all"))
    copies = slots.join(F.broadcast(tasks), F.col("part") == F.col("of")).withColumn("share", F.explode("all"))
    found = dealt.groupBy("part", "share").cogroup(copies.groupBy("part", "share")).applyInArrow(
        _look_up, f"doc_id {id_type}, digest binary, keep_id {id_type}, group_size long")
    alone = F.col("group_size").isNull()
    return found.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest")
