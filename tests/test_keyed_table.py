"""Loads into a table partitioned by key: equal to a full join, and confined to what they touch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from carelake.session import shared_dir
from carelake.sources.keyed_table import KeyedTable
from carelake.sources.upsert import upsert

SCHEMA = StructType().add("id", StringType()).add("n", LongType()).add("loaded_at", TimestampNTZType())
FIRST, SECOND = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


@pytest.fixture
def table(spark):
    made = KeyedTable(spark, f"{shared_dir(spark, 'keyed')}/rows", SCHEMA, "id", parts=16)
    made.fill(spark.range(500).select(F.col("id").cast("string"), F.col("id").alias("n"),
                                      F.lit(FIRST).cast("timestamp_ntz").alias("loaded_at")))
    return made


def files(table: KeyedTable) -> set[str]:
    return set(table.read().inputFiles())


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_a_small_load_leaves_other_partitions_alone(spark, table):
    batch = spark.createDataFrame([("7", None), ("new", 1)], "id string, n long")
    before = files(table)
    want = {row.id: tuple(row) for row in table.read().collect()} | {"7": ("7", None, FIRST), "new": ("new", 1, SECOND)}
    touched = table.upsert(batch, SECOND)
    assert {row.id: tuple(row) for row in table.read().collect()} == want
    replaced = before - files(table)
    assert len(touched) == 2 and 0 < len(replaced) <= 2


def test_equals_a_full_join(spark, table):
    batch = spark.range(400, 700).select(F.col("id").cast("string"), (F.col("id") * 2).alias("n"))
    expected = rows(upsert(table.read(), batch, "id", ["n"], SECOND))
    table.upsert(batch, SECOND)
    assert rows(table.read()) == expected
    table.upsert(batch, dt.datetime(2025, 1, 1))
    assert rows(table.read()) == expected


def test_a_failed_load_changes_nothing(spark, table):
    before, held = files(table), rows(table.read())
    wrong = table.read().withColumn("n", F.when(F.col("id") == "99", F.raise_error(F.lit("stopped"))).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read(), wrong)
    assert files(table) == before and rows(table.read()) == held


def test_no_table_yet_and_no_rows(spark):
    table = KeyedTable(spark, f"{shared_dir(spark, 'keyed')}/rows", SCHEMA, "id")
    assert table.read().collect() == []
    assert table.upsert(spark.createDataFrame([], "id string, n long"), FIRST) == []
    table.upsert(spark.createDataFrame([("", 1)], "id string, n long"), FIRST)
    assert rows(table.read()) == [("", 1, FIRST)]


def test_replacing_removes_keys_even_the_last_of_a_partition(spark):
    table = KeyedTable(spark, f"{shared_dir(spark, 'keyed')}/rows", SCHEMA, "id", parts=200)
    table.fill(spark.createDataFrame([("a", 1, FIRST), ("b", 2, FIRST), (None, 3, FIRST)], SCHEMA))
    keys = spark.createDataFrame([("a",), (None,), ("c",)], "id string")
    table.replace(keys, spark.createDataFrame([("c", 4, SECOND)], SCHEMA))
    assert rows(table.read()) == [("b", 2, FIRST), ("c", 4, SECOND)]
