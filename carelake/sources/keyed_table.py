"""Stored tables that a load changes in place, one partition at a time.

Rows are spread over partitions by a hash of their key. A load reads and
replaces only the partitions that hold keys of its batch, so its cost follows
the batch, not the table. Spark stages the new files (dynamic partition
overwrite) and moves them in place when all of them are written; a load that
fails before that changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from carelake.session import materialize
from carelake.sources.upsert import upsert

PART = "key_part"

# False in one row of each partition that only marks it: Spark replaces the
# partitions that a load writes rows for, also when all their keys are gone.
HELD = "is_row"


class KeyedTable:
    """A table of one row per key; ``upsert`` also needs a ``loaded_at``, the time each row was first loaded.

    ``parts`` stays the same for the life of a table. Choose it so that a
    partition is a few hundred MB: each is written by one task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, parts: int = 64):
        self.spark, self.path, self.schema, self.key, self.parts = spark, path, schema, key, parts

    def exists(self) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _stored(self, parts: list[int] | None = None) -> DataFrame:
        """Rows with their partition; only those of some partitions if they are given."""
        if not self.exists():
            return self._dealt(self.spark.createDataFrame([], self.schema))
        schema = StructType([*self.schema.fields, StructField(HELD, BooleanType()), StructField(PART, IntegerType())])
        rows = self.spark.read.schema(schema).parquet(self.path).where(HELD).drop(HELD)
        return rows if parts is None else rows.where(F.col(PART).isin(parts))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PART, F.pmod(F.hash(self.key), F.lit(self.parts)))

    def _parts_of(self, batch: DataFrame) -> list[int]:
        return sorted(row[0] for row in self._dealt(batch.select(self.key)).select(PART).distinct().collect())

    def _write(self, rows: DataFrame, parts: list[int]) -> None:
        """Replace partitions by ``rows``, all of which belong to them."""
        marks = self.spark.createDataFrame([(part, False) for part in parts], f"{PART} int, {HELD} boolean")
        (self._dealt(rows.select(*self.schema.names)).withColumn(HELD, F.lit(True)).unionByName(marks, True)
         .repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.path))

    def read(self) -> DataFrame:
        """The table as it is now."""
        return self._stored().select(*self.schema.names)

    def fill(self, rows: DataFrame) -> None:
        """Give the table new content."""
        self._write(rows, list(range(self.parts)))

    def upsert(self, batch: DataFrame, loaded_at: dt.datetime) -> list[int]:
        """Insert new keys and overwrite existing rows, but for their first ``loaded_at``.

        ``batch`` has each key once. Returns the partitions that were replaced.
        """
        batch = materialize(batch)
        parts = self._parts_of(batch)
        if parts:
            values = [name for name in self.schema.names if name not in (self.key, "loaded_at")]
            self._write(upsert(self._stored(parts).drop(PART), batch, self.key, values, loaded_at), parts)
        return parts

    def replace(self, keys: DataFrame, rows: DataFrame) -> list[int]:
        """Remove all rows with some ``keys``, then add ``rows``, which have no others.

        NULL is a key like any other here. Returns the partitions that were replaced.
        """
        parts = self._parts_of(keys)
        if parts:
            gone = keys.select(F.col(self.key).alias("gone"))
            others = self._stored(parts).join(gone, F.col(self.key).eqNullSafe(F.col("gone")), "left_anti")
            self._write(others.select(*self.schema.names).unionByName(rows.select(*self.schema.names)), parts)
        return parts
