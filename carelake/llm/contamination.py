"""Finding benchmark passages in documents.

Fingerprints are chosen by winnowing: of every ``WINDOW`` neighbouring runs
of ``GRAM`` words, the run with the smallest hash is kept. A document and a
benchmark item that share ``SPAN`` consecutive words share such a window and
so a fingerprint. Shared fingerprints name the items to look for in a
document; the passages are then matched word by word.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.words import WORD, by_size, gram_bounds, grams, word_numbers
from carelake.session import stored

# Words of the shortest passage that counts; a shorter item counts as a whole.
SPAN = 10

GRAM = 5
WINDOW = SPAN - GRAM + 1

# Bits of the table that tells a document which fingerprints no item has.
TABLE_BITS = 1 << 25

_WORDS = re.compile(WORD)
_UPPER = {upper: upper + 32 for upper in range(65, 91)}


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").translate(_UPPER))


def winnow(numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts of at least ``SPAN`` words, and where each text's end."""
    runs = grams(numbers, GRAM)
    first, last = gram_bounds(ends, SPAN)
    chosen = np.zeros(len(runs) + 1, bool)
    if len(runs) >= WINDOW:
        least = np.lib.stride_tricks.sliding_window_view(runs, WINDOW).min(1)
        inside = np.zeros(len(numbers) + 1, np.int32)
        np.add.at(inside, first, 1)
        np.add.at(inside, last, -1)
        inside = np.cumsum(inside)[:len(least)] > 0
        for i in range(WINDOW):
            chosen[i:i + len(least)] |= inside & (runs[i:i + len(least)] == least)
    places = np.flatnonzero(chosen)
    return runs[places], np.searchsorted(places, ends)


def fingerprints(texts: list[bytes], short: list[int]) -> tuple[list[np.ndarray], list[int]]:
    """Distinct fingerprints of each text, with all its runs of the ``short`` lengths; its number of words."""
    out, counts = [], []
    for group in by_size(texts):
        numbers, ends = word_numbers(group)
        found = [winnow(numbers, ends)]
        counts += np.diff(ends, prepend=0).tolist()
        for size in short:
            runs, (first, last) = grams(numbers, size), gram_bounds(ends, size)
            own = last - first
            places = np.repeat(first - np.cumsum(own) + own, own) + np.arange(own.sum())
            found.append((runs[places], np.cumsum(own)))
        parts = [np.split(prints, own_ends[:-1]) for prints, own_ends in found]
        out += [np.unique(np.concatenate(own)).view(np.int64) for own in zip(*parts, strict=True)]
    return out, counts


def _item_fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts.to_pylist():
        size = len(words_of(text.decode()))
        (own,), _ = fingerprints([text], [size] if 0 < size < SPAN else [])
        out.append((size, own.tolist()))
    return pa.StructArray.from_arrays([pa.array([size for size, _ in out], pa.int32()),
                                       pa.array([own for _, own in out], pa.list_(pa.int64()))], ["size", "prints"])


def _hits(texts: pa.Array, items: pa.Array) -> pa.Array:
    """Words hit and items found, for each text and the items it may hold."""
    hits, found = [], []
    for text, candidates in zip(texts.to_pylist(), items.to_pylist(), strict=True):
        words, holders = words_of(text) if candidates else [], {}
        for item in candidates or ():
            own = words_of(item["text"])
            size = min(len(own), SPAN)
            for i in range(len(own) - size + 1 if size else 0):
                holders.setdefault(tuple(own[i:i + size]), set()).add(item["item_id"])
        hit, names = np.zeros(len(words), bool), set()
        for size in {len(passage) for passage in holders}:
            for i in range(len(words) - size + 1):
                if own := holders.get(tuple(words[i:i + size])):
                    hit[i:i + size] = True
                    names |= own
        hits.append(int(hit.sum()))
        found.append(sorted(names))
    return pa.StructArray.from_arrays([pa.array(hits, pa.int64()), pa.array(found, pa.list_(pa.string()))],
                                      ["n_hit", "items"])


def item_table(prints: DataFrame) -> np.ndarray:
    """Packed table with a bit for every fingerprint (``print``) of an item.

    Its size is fixed, so ``TABLE_BITS`` / 8 bytes reach the driver at most.
    """
    slot = F.pmod("print", F.lit(TABLE_BITS)) + 1
    table = np.zeros((TABLE_BITS // 32768, 4096), np.uint8)
    for part, bits in (prints.groupBy(F.bitmap_bucket_number(slot).alias("part"))
                       .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()):
        table[part - 1] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them.

    A passage is ``SPAN`` consecutive words of an item, or the whole item if
    it has fewer. ``docs`` has doc_id and text, ``benchmark`` item_id and
    text. Returns for every document row: doc_id, n_words, n_hit (words
    inside passages) and items (their ids as text, sorted). NULL and empty
    texts have no words; items without an id or words are left out.
    """
    items = (benchmark.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("string").alias("item_id"), "text"))
    made = F.arrow_udf(_item_fingerprints, "size int, prints array<long>")(F.col("text").cast("binary"))
    items = stored(items.withColumn("made", made), "benchmark-items")
    prints = items.select("item_id", F.explode("made.prints").alias("print"))
    short = [size for (size,) in items.select("made.size").distinct().where(f"size between 1 and {SPAN - 1}").collect()]
    known = docs.sparkSession.sparkContext.broadcast((item_table(prints), short))

    def scan(texts: pa.Array) -> pa.Array:
        bits, lengths = known.value
        own, counts = fingerprints([text or b"" for text in texts.to_pylist()], lengths)
        shared = []
        for found in own:
            slots = found % TABLE_BITS
            shared.append(found[bits[slots >> 3] >> (slots & 7) & 1 > 0])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(shared, pa.list_(pa.int64()))],
                                          ["n_words", "prints"])

    scanned = F.arrow_udf(scan, "n_words long, prints array<long>").asNondeterministic()
    # Only texts with a fingerprint in the table are carried on.
    held = F.when(F.size("found.prints") > 0, F.col("text")).alias("text")
    docs = stored(docs.select("doc_id", "text", scanned(F.col("text").cast("binary")).alias("found"))
                  .select("doc_id", "found.*", held), "suspected-documents")
    candidates = (docs.select("doc_id", F.explode("prints").alias("print")).join(prints, "print")
                  .select("doc_id", "item_id").distinct()
                  .join(items.select("item_id", "text"), "item_id")
                  .groupBy(F.col("doc_id").alias("holder"))
                  .agg(F.collect_list(F.struct("item_id", "text")).alias("candidates")))
    hits = F.arrow_udf(_hits, "n_hit long, items array<string>").asNondeterministic()
    return (docs.join(candidates, F.col("doc_id").eqNullSafe(F.col("holder")), "left")
            .select("doc_id", "n_words", hits("text", "candidates").alias("hits"))
            .select("doc_id", "n_words", "hits.*"))
