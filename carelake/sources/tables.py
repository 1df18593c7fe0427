"""Scanning the table store.

A store is a folder holding one Parquet dataset per table
(``<store>/<table>.parquet``, a single file or a folder of part files).
Tables are read with their declared schema, so the scan reads only the
columns a query uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carelake.schemas import TABLE_SCHEMAS


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (never inferred)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(store, name))


@dataclass
class Tables:
    """Lazy handles on the stored tables of one store folder."""

    spark: SparkSession
    store: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.store, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.store, name)
