"""Near-duplicate documents.

A document is the weighted set of its runs of five words: a run weighs more
the more often the document has it and the fewer documents share it. Improved
consistent weighted sampling picks runs such that two documents pick the same
one with a probability equal to their weighted Jaccard similarity. Documents
that agree on a whole band of picks are compared exactly.

In a band's bucket all documents are first compared with the one of the smallest
id, which mostly puts them into one group. In buckets that still hold several
groups, every document outside the largest group is then compared with all
others, in sets of bounded size. A set gives its groups, not its pairs, so
that any two documents of a bucket are compared or known to be in one group
while rows stay in proportion to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.columns import once_per_process
from carelake.llm.groups import connected
from carelake.llm.words import by_size, gram_bounds, grams, mixed, word_numbers
from carelake.session import stored

GRAM = 5
SIMILAR = 0.8

# Bands, and picks that must agree in one: pairs at the threshold are missed
# once in 500 times, pairs at 0.9 once in ten million.
BANDS, PICKS = 16, 5

# How much more a run weighs that no other document has than one all have. A
# document's edits are rare runs, so a larger share would part true copies.
RARITY = 0.25

# Documents, and bytes of text, of half a set that is compared as a whole.
SET_DOCUMENTS, SET_BYTES = 1000, 4_000_000

# Runs of words that a set is compared by at a time.
COLUMNS = 2048

# Counters of the table of document frequencies; its parts when summed.
COUNTERS, PARTS = 1 << 20, 64

# Rows of the tables of random numbers that runs draw from.
DRAWS = 1 << 14


def text_grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct runs of words of each text and how often it has them; shorter texts are one run."""
    for group in by_size(texts):
        numbers, ends = word_numbers(group)
        runs = grams(numbers, GRAM)
        starts = np.r_[0, ends[:-1]]
        for a, b, start, end in zip(*(x.tolist() for x in (*gram_bounds(ends, GRAM), starts, ends)), strict=True):
            own = runs[a:b] if b > a else grams(numbers[start:end], end - start) if end > start else runs[:0]
            yield np.unique(own, return_counts=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One table of counters for all documents of a task, in parts."""
    counters = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for own, _ in text_grams([text or b"" for text in batch.column(0).to_pylist()]):
            np.add.at(counters, (own % np.uint64(COUNTERS)).astype(np.int64), 1)
    used = [(part, own.tobytes()) for part, own in enumerate(np.split(counters, PARTS)) if own.any()]
    yield pa.RecordBatch.from_arrays([pa.array([part for part, _ in used], pa.int32()),
                                      pa.array([own for _, own in used], pa.binary())], ["part", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                      pa.array([own.tobytes() for own in sums.values()], pa.binary())],
                                     ["part", "counts"])


def rarity(docs: DataFrame) -> np.ndarray:
    """Weight of a run by its counter, from how many of all documents have it.

    Runs share counters, so counts are compared with the typical counter. The
    table has a fixed size, whatever the number of documents.
    """
    counts = np.zeros((PARTS, COUNTERS // PARTS), np.int64)
    made = docs.select(F.col("text").cast("binary")).mapInArrow(_count, "part int, counts binary")
    for part, own in made.repartition("part").mapInArrow(_add, "part int, counts binary").collect():
        counts[part] = np.frombuffer(own, np.int64)
    held = np.maximum(counts.ravel() - np.median(counts), 1)
    return (1 + RARITY * (1 - np.log(held) / max(np.log(held.max()), 1))).astype(np.float32)


class Sampler:
    """Weighs the runs of texts and picks samples of them."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        draw, shape = np.random.default_rng(7), (DRAWS, BANDS * PICKS)
        self.r = draw.gamma(2, size=shape).astype(np.float32)
        self.beta = draw.random(shape, np.float32)
        self.log_c = np.log(draw.gamma(2, size=shape)).astype(np.float32)

    def weigh(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for own, times in text_grams(texts):
            yield own, self.weights[(own % np.uint64(COUNTERS)).astype(np.int64)] * (1 + np.log(times))

    def bands(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """A number for each band of each text; equal numbers mean equal picks."""
        number = np.arange(1, BANDS + 1, dtype=np.uint64)
        for own, weights in self.weigh(texts):
            if not len(own):
                yield np.zeros(0, np.int64)
                continue
            least = np.full(BANDS * PICKS, np.inf, np.float32)
            for i in range(0, len(own), 512):
                one = (own[i:i + 512] >> np.uint64(24)).astype(np.int64) % DRAWS
                other = (own[i:i + 512] >> np.uint64(44)).astype(np.int64) % DRAWS
                r, beta = self.r[one], self.beta[one]
                step = np.log(weights[i:i + 512]).astype(np.float32)[:, None] / r
                step += beta
                np.floor(step, out=step)
                step -= beta
                step += 1
                step *= r
                np.minimum(least, (self.log_c[other] - step).min(0), out=least)
            picks = least.view(np.uint32).astype(np.uint64).reshape(BANDS, PICKS)
            code = number
            for i in range(PICKS):
                code = mixed(code ^ picks[:, i])
            yield code.view(np.int64)

    def similarities(self, texts: list[bytes]) -> np.ndarray:
        """Weighted Jaccard similarity of all texts with each other."""
        runs, weights, rows, sums = [], [], [], np.zeros(len(texts))
        for row, (own, times) in enumerate(text_grams(texts)):
            # A run that a text has n times is n runs; what texts share is then a sum over the runs of both.
            time = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            own = np.repeat(own, times)
            own_weights = self.weights[(own % np.uint64(COUNTERS)).astype(np.int64)] * np.where(
                time > 0, np.log1p(time) - np.log(np.maximum(time, 1)), 1)
            sums[row] = own_weights.sum()
            runs.append(mixed(own + time.astype(np.uint64)))
            weights.append(own_weights)
            rows.append(np.full(len(own), row))
        found, column, counts = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
        # Only runs of several texts matter; they are numbered anew.
        several = counts > 1
        held = several[column]
        column = (np.cumsum(several) - 1)[column[held]]
        row, weight = np.concatenate(rows)[held], np.sqrt(np.concatenate(weights)[held])
        order = np.argsort(column, kind="stable")
        column, row, weight = column[order], row[order], weight[order]
        shared = np.zeros((len(texts), len(texts)))
        for start in range(0, int(several.sum()), COLUMNS):
            a, b = np.searchsorted(column, (start, start + COLUMNS))
            part = np.zeros((len(texts), COLUMNS))
            part[row[a:b], column[a:b] - start] = weight[a:b]
            shared += part @ part.T
        np.fill_diagonal(shared, sums)
        return shared / np.maximum(sums[:, None] + sums - shared, 1e-9)


def _sampler(model: Broadcast) -> Sampler:
    return once_per_process(model, lambda state: Sampler(state["weights"]))


def _first_links(buckets: DataFrame, docs: DataFrame, model: Broadcast) -> DataFrame:
    """Links (a, b) of the documents of each bucket (bucket, id) with its smallest id."""
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        own = _sampler(model)
        return pa.array([float(own.similarities([a, b])[0, 1]) for a, b in
                         zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.float64())

    first = buckets.groupBy("bucket").agg(F.min("id").alias("b"))
    pairs = stored(buckets.join(first, "bucket").where("id <> b").select(F.col("id").alias("a"), "b").distinct(), "pairs")
    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    # Texts are far larger than their compressed files; they are never broadcast.
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")).hint("merge"), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")).hint("merge"), "b")
            .where(F.arrow_udf(similarity, "double")("left", "right") >= SIMILAR).select("a", "b"))


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts (id, text) of some documents."""
    return stored(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                  .join(ids.distinct(), F.col("doc_id") == F.col("id")).select("id", "text"), "compared-texts")


def _sets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets of documents (set, id) to compare as a whole, from buckets (bucket, id, bytes) with several groups.

    A large bucket is dealt to parts. A set has one part of all its documents
    and one part of those outside its largest group. Of buckets with the same
    documents one is used.
    """
    placed = (buckets.join(groups.withColumnRenamed("id", "member"), F.col("id") == F.col("member"), "left")
              .select("bucket", F.coalesce("component", "id").alias("group"), "id", "bytes"))
    size = F.struct(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    by_group = placed.groupBy("bucket", "group").agg(size.alias("size"), F.expr("bit_xor(xxhash64(id))").alias("ids"))
    mixed = (by_group.groupBy("bucket")
             .agg(F.max_by("group", "size").alias("main"), F.max("size").alias("most"), F.sum("size.n").alias("n"),
                  F.sum("size.bytes").alias("bytes"), F.expr("bit_xor(ids)").alias("ids"), F.count("*").alias("groups"))
             .where("groups > 1").groupBy("ids", "n").agg(F.min(F.struct("bucket", "main", "most", "bytes")).alias("of")))
    parts = "int(greatest(({n}) div {docs}, ({bytes}) div {most})) + 1"
    bounds = {"docs": SET_DOCUMENTS, "most": SET_BYTES}
    mixed = mixed.select("of.bucket", "of.main",
                         F.expr(parts.format(n="n", bytes="of.bytes", **bounds)).alias("all_parts"),
                         F.expr(parts.format(n="n - of.most.n", bytes="of.bytes - of.most.bytes", **bounds)).alias("other_parts"))
    own = F.expr("""array_distinct(concat(
        transform(sequence(1, other_parts), other -> struct(pmod(hash(id), all_parts) + 1 as part, other)),
        if(group = main, array(), transform(sequence(1, all_parts), part -> struct(part, pmod(hash(id), other_parts) + 1 as other)))))""")
    return placed.join(mixed, "bucket").select("id", F.explode(own).alias("part"), "bucket").select(
        F.struct("bucket", "part").alias("set"), "id")


def _linked(similar: np.ndarray) -> np.ndarray:
    """For each row of a matrix of links, the first row that links lead to."""
    first = np.arange(len(similar))
    while True:
        lower = np.where(similar, first, len(first)).min(1)
        if (lower == first).all():
            return first
        first = lower


def _set_links(sets: DataFrame, docs: DataFrame, model: Broadcast) -> DataFrame:
    """Links (a, b) that connect all similar documents of each set: at most one for each of its documents."""
    def compare(held: pa.Table) -> pa.Table:
        held = held.sort_by("id")
        linked = _linked(_sampler(model).similarities(held["text"].to_pylist()) >= SIMILAR)
        rows = np.flatnonzero(linked < np.arange(len(linked)))
        return pa.table({"a": held["id"].take(pa.array(rows)), "b": held["id"].take(pa.array(linked[rows]))})

    id_type = sets.schema["id"].dataType.simpleString()
    return (sets.join(_texts(docs, sets.select("id")).hint("merge"), "id").groupBy("set")
            .applyInArrow(compare, f"a {id_type}, b {id_type}"))


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of every document: (doc_id, group), the group being its smallest doc_id.

    Documents of a weighted Jaccard similarity of ``SIMILAR`` or more are
    linked, and links connect groups. Texts with the same words in the same
    order are copies; they are compared once. NULL texts, texts without words
    and documents without an id are alone (the group of the latter is NULL).
    Rows that share an id come back once for each row, all in the smallest
    group that any of them belongs to.
    """
    model = docs.sparkSession.sparkContext.broadcast({"weights": rarity(docs)})

    def scan(texts: pa.Array) -> pa.Array:
        texts = [text or b"" for text in texts.to_pylist()]
        content = []
        for group in by_size(texts):
            numbers, ends = word_numbers(group)
            content += [xxhash.xxh3_128_digest(own.tobytes()) for own in np.split(numbers, ends[:-1])]
        return pa.StructArray.from_arrays([pa.array(content, pa.binary()),
                                           pa.array(_sampler(model).bands(texts), pa.list_(pa.int64()))],
                                          ["content", "bands"])

    scanned = F.arrow_udf(scan, "content binary, bands array<long>").asNondeterministic()
    signed = stored(docs.where("doc_id is not null and text is not null")
                    .select("doc_id", F.octet_length("text").alias("bytes"), scanned(F.col("text").cast("binary")).alias("own"))
                    .select("doc_id", "bytes", "own.*"),
                    "signatures")
    signed = signed.where("size(bands) > 0")
    first = signed.groupBy("content").agg(F.min("doc_id").alias("first"), F.min_by(F.struct("bands", "bytes"), "doc_id").alias("own"))
    buckets = stored(first.select(F.col("first").alias("id"), "own.bytes", F.explode("own.bands").alias("bucket")), "buckets")

    links = stored(_first_links(buckets, docs, model), "similar")
    sets = stored(_sets(buckets, connected(links)), "sets")
    if not sets.isEmpty():
        links = links.union(stored(_set_links(sets, docs, model), "similar"))
    groups = None if links.isEmpty() else connected(links)
    own = signed.join(first.select("content", "first"), "content").select("doc_id", "first")
    if groups is not None:
        own = (own.join(groups, F.col("first") == F.col("id"), "left")
               .select("doc_id", F.coalesce("component", "first").alias("first")))
    own = own.groupBy(F.col("doc_id").alias("member")).agg(F.min("first").alias("group"))
    return (docs.select("doc_id").join(own, F.col("doc_id") == F.col("member"), "left")
            .select("doc_id", F.coalesce("group", "doc_id").alias("group")))
