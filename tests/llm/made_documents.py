"""Small made-up documents, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns named like those that the operators use themselves.
CLASHES = ("id", "doc", "key", "keys", "row", "own", "found", "group", "bucket", "lines", "a", "b", "n", "hits", "of")


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Rows (doc_id, text) with extra columns that could clash."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("doc_id", "text", *(F.lit(f"own {name}").alias(name) for name in CLASHES))


def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n", "\n\n\r\n", "...", "\x00\x01", "é", "日本語のテキスト 한국어", "a\u0085b c 　 d",
            "🙂🙂‍", "word " * 3000, "x" * 20000, "İstanbul ß ſ K", "don't  we'll ' s\n\n  x\t", "1,234.5 ²½ ١٢"]


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return ["".join(chr(97 + (n * k) % 26) for k in (3, 7, 11, 17)[:2 + n % 3]) + str(n % 7)
            for n in (draw.randrange(vocabulary) for _ in range(words))]
