"""From raw documents to token ids for training a language model.

Each stage takes the documents that the stage before kept, and is written to
storage before the next one starts, so a lost executor or a stopped job costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.bpe import ByteBpe, rank_path
from carelake.llm.contamination import contamination
from carelake.llm.copies import near_copies
from carelake.llm.language import UNDETERMINED, LanguageId
from carelake.llm.lines import dedup_lines
from carelake.session import apply_job_conf, stored
from carelake.sources.tables import read_table


def _set_up(spark: SparkSession) -> None:
    """Job settings, with small batches: Python workers live through all stages and keep what they once needed."""
    apply_job_conf(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4MB")


def _with(docs: DataFrame, changed: DataFrame, **columns: str) -> DataFrame:
    """The rows in the column ``doc`` of ``changed`` as documents, with some columns computed anew."""
    return changed.select(*(F.expr(columns[c]).alias(c) if c in columns else F.col(f"doc.`{c}`").alias(c)
                            for c in docs.columns))


def in_a_language(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents with letters; those without a label get the language that is recognised.

    That is ``und`` for all if there are no labels to learn from.
    """
    _set_up(spark)
    languages = LanguageId(spark, docs)
    found = docs.select(F.struct("*").alias("doc"), languages.predict("text").alias("found"))
    kept = found.where((F.col("found.lang") != UNDETERMINED) | F.col("doc.text").rlike(r"\p{L}"))
    return _with(docs, kept, lang="coalesce(doc.lang, found.lang)")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    _set_up(spark)
    return _with(docs, dedup_lines(docs), text="lines.text", n_chars="cast(length(lines.text) as bigint)")


def one_of_each_group(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """One document of each group of near copies, and all that have none."""
    _set_up(spark)
    copies = near_copies(docs).where(F.col("doc_id") != F.col("group")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    _set_up(spark)
    found = contamination(docs, read_table(spark, store, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Token ids of every document: doc_id, ids, n_tokens, and whether they decode to its text.

    The ids are written before they are decoded. In one step each task would
    need two Python workers, and executors keep them all, with their models,
    through later stages.
    """
    _set_up(spark)
    bpe = ByteBpe(spark, rank_path())
    encoded = stored(docs.select("doc_id", "text", bpe.encode("text").alias("ids")), "token-ids")
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (bpe.decode("ids") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"))


STAGES = [
    ("language", in_a_language),
    ("lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, store: str) -> DataFrame:
    """Apply all stages to the documents of a store."""
    docs = read_table(spark, store, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, store), name.replace(" ", "-"))
    return docs
