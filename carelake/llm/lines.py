"""Removing lines that other documents already hold.

A first pass over the texts marks line hashes in two Bloom filters, one for
hashes seen once and one for those seen again. Only lines the second filter
knows can be repeats; their digests are shuffled, which confirms them exactly
and finds the first document of each. The filters have a fixed size. Overfull
filters make more lines travel, never a wrong result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import stored

# Shorter lines (in code points) are never repeats.
SHORTEST = 10

# Bits of each filter, the parts it is merged in, and hashes set for a line.
FILTER_BITS, PARTS, HASHES = 1 << 26, 256, 2

_PART_BITS = FILTER_BITS // PARTS
_BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """What two lines must share to be the same; None for lines too short to compare."""
    key = line.strip(_BLANKS).lower()
    if len(key) < SHORTEST or not key.isascii() and len(key.decode()) < SHORTEST:
        return None
    return key


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Filter bits of 64-bit hashes, a row for each of ``HASHES``."""
    shifts = np.arange(HASHES, dtype=np.uint64)[:, None] * np.uint64(32)
    return (hashes >> shifts) % np.uint64(FILTER_BITS)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of the filters: bits that a batch sets once, and again."""
    for batch in batches:
        hashes = [xxhash.xxh3_64_intdigest(key) for text in batch.column(0).to_pylist() if text
                  for key in {line_key(line) for line in text.split(b"\n")} if key]
        if not hashes:
            continue
        slots, counts = np.unique(_slots(np.array(hashes, np.uint64)), return_counts=True)
        cuts = np.searchsorted(slots, np.arange(1, PARTS, dtype=np.uint64) * np.uint64(_PART_BITS))
        rows = [(part, own.astype(np.uint32).tobytes(), own[again > 1].astype(np.uint32).tobytes())
                for part, (own, again) in enumerate(zip(np.split(slots % np.uint64(_PART_BITS), cuts),
                                                        np.split(counts, cuts), strict=True)) if len(own)]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["part", "once", "again"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of hashes seen again, for the parts this task has."""
    once: dict[int, np.ndarray] = {}
    again: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, first, more in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            seen = once.setdefault(part, np.zeros(_PART_BITS, bool))
            repeated = again.setdefault(part, np.zeros(_PART_BITS, bool))
            bits = np.frombuffer(first, np.uint32)
            repeated[bits[seen[bits]]] = True
            repeated[np.frombuffer(more, np.uint32)] = True
            seen[bits] = True
    yield pa.RecordBatch.from_arrays([pa.array(list(again), pa.int32()),
                                      pa.array([np.packbits(x).tobytes() for x in again.values()], pa.binary())],
                                     ["part", "again"])


def repeat_filter(docs: DataFrame) -> np.ndarray:
    """Packed Bloom filter of the lines that at least two documents seem to hold."""
    marks = (docs.select(F.col("text").cast("binary").alias("text"))
             .mapInArrow(_mark, "part int, once binary, again binary"))
    out = np.zeros((PARTS, _PART_BITS // 8), np.uint8)
    for part, bits in marks.repartition("part").mapInArrow(_merge, "part int, again binary").collect():
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines each document must lose: (doc_id, keys), keys being 128-bit digests.

    Among documents that hold a line, the one with the smallest id keeps it.
    Rows that share an id are one document; rows without an id hold no line.
    """
    docs = docs.where("doc_id is not null and text is not null")
    known = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs))

    def suspects(texts: pa.Array) -> pa.Array:
        bits, out = known.value, []
        for text in texts.to_pylist():
            keys = sorted({line_key(line) for line in text.split(b"\n")} - {None})
            slots = _slots(np.array([xxhash.xxh3_64_intdigest(key) for key in keys], np.uint64)).astype(np.int64)
            seen = (bits[slots >> 3] >> (7 - (slots & 7)) & 1).all(0)
            out.append([xxhash.xxh3_128_digest(keys[i]) for i in np.flatnonzero(seen).tolist()])
        return pa.array(out, pa.list_(pa.binary()))

    keys = F.arrow_udf(suspects, "array<binary>")(F.col("text").cast("binary"))
    lines = stored(docs.select("doc_id", F.explode(keys).alias("key")), "suspected-lines")
    first = (lines.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("key", "first"))
    return (lines.join(first, "key").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept, counts, losses = [], [], []
    for text, keys in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
        lines = (text or b"").split(b"\n")
        counts.append(len(lines))
        if keys:
            gone = set(keys)
            lines = [line for line in lines
                     if (key := line_key(line)) is None or xxhash.xxh3_128_digest(key) not in gone]
            text = b"\n".join(lines)
        kept.append((text or b"").decode())
        losses.append(counts[-1] - len(lines))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                                       pa.array(losses, pa.int64())], ["text", "n_lines", "n_dropped"])


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Drop lines of documents (doc_id, text, ...) that an earlier document holds.

    Lines are compared without blanks at their ends and with A-Z in lower
    case. Returns ``doc``, the input row, and ``lines``: the text left
    (never NULL), n_lines before dropping and n_dropped. A NULL or empty
    text is one empty line. Lines repeated within one document only, short
    lines, and lines of rows without an id stay.
    """
    without = F.arrow_udf(_without, "text string, n_lines long, n_dropped long").asNondeterministic()
    return (docs.select(F.struct("*").alias("doc"))
            .join(repeated_lines(docs), F.col("doc.doc_id") == F.col("doc_id"), "left")
            .select("doc", without(F.col("doc.text").cast("binary"), "keys").alias("lines")))
