"""One function per document query: reads the tables of a store folder and applies an operator."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.bpe import ByteBpe, rank_path
from carelake.llm.columns import fold_of, hex_digest
from carelake.llm.contamination import contamination
from carelake.llm.copies import near_copies
from carelake.llm.frequencies import WordFrequencies
from carelake.llm.identical import identical_texts
from carelake.llm.language import LanguageId
from carelake.llm.lines import dedup_lines
from carelake.llm.pseudonyms import pseudonymized
from carelake.llm.secrets import secret_spans
from carelake.llm.suffix_tree import TextModel
from carelake.llm.toxicity import ToxicityModel
from carelake.llm.vectors import near_vectors
from carelake.sources.tables import read_table

# Session setting with the key of the pseudonyms; without it every run draws a
# key of its own, so its pseudonyms cannot be turned back or linked with others.
PSEUDONYM_KEY = "spark.carelake.pseudonymKey"


def byte_bpe_round_trip(spark: SparkSession, store: str) -> DataFrame:
    """Token count and digest of every document's ids, and the digest of the bytes they decode to."""
    bpe = ByteBpe(spark, rank_path())
    docs = read_table(spark, store, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        hex_digest(bpe.decode("ids")).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, store: str) -> DataFrame:
    """Credentials in every document: counts of the basic kinds and where all of them are."""
    docs = read_table(spark, store, "documents").select("doc_id", secret_spans()("text").alias("found"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    basic = "filter(found, s -> s.kind in ('assign', 'access', 'hex'))"
    return docs.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
          for kind in ("assign", "access", "hex")),
        hex_digest(F.expr(listed.format(basic))).alias("base_sha256"),
        F.expr(listed.format("found")).alias("spans"),
    )


def document_languages(spark: SparkSession, store: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, store, "documents").withColumn("held_out", fold_of(F.col("doc_id"), 4) == 2)
    languages = LanguageId(spark, docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", languages.predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def lines_without_repeats(spark: SparkSession, store: str) -> DataFrame:
    """Every document without the lines that an earlier one holds: line counts and a digest of the text left."""
    return dedup_lines(read_table(spark, store, "documents")).select(
        "doc.doc_id", "lines.n_lines", "lines.n_dropped", hex_digest(F.col("lines.text")).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, store: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    found = contamination(read_table(spark, store, "documents"), read_table(spark, store, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        hex_digest(F.array_join("items", ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_copy_groups(spark: SparkSession, store: str) -> DataFrame:
    """Every document with its group of near copies, and whether it is the one to keep."""
    found = near_copies(read_table(spark, store, "documents"))
    return found.select("doc_id", "group", (F.col("doc_id") == F.col("group")).alias("kept"))


def identical_text_groups(spark: SparkSession, store: str) -> DataFrame:
    """Every document with its group of equal texts, and whether it is the one to keep."""
    found = identical_texts(read_table(spark, store, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def pseudonymized_documents(spark: SparkSession, store: str) -> DataFrame:
    """Every document with its personal data replaced by linkable pseudonyms, and how many values it had."""
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex()
    return (read_table(spark, store, "documents").select("doc_id", pseudonymized("text", key).alias("made"))
            .select("doc_id", "made.text", "made.found.*"))


def text_probabilities(spark: SparkSession, store: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them, next to a unigram score."""
    docs = read_table(spark, store, "documents").select(
        "doc_id", "text", (fold_of(F.col("doc_id"), 10) == 0).alias("held_out"))
    learned = docs.where("not held_out")
    words, model = WordFrequencies(learned), TextModel(spark, learned)
    return (words.score(docs.withColumn("score", model.score("text")))
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def near_vector_groups(spark: SparkSession, store: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one of its group to keep."""
    return near_vectors(read_table(spark, store, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def document_toxicity(spark: SparkSession, store: str) -> DataFrame:
    """Probability that a document is toxic, learned from the labels of three quarters of them."""
    docs = read_table(spark, store, "documents").select(
        "doc_id", "text", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"))
    model = ToxicityModel(spark, docs.where("not held_out"), read_table(spark, store, "labels"))
    return (docs.select("doc_id", "held_out", model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
