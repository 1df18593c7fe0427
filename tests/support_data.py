"""Test helpers: test-data folders, DuckDB views over the same tables, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["hospitals", "patients", "admissions", "diagnoses", "medicare_costs", "admission_feed", "load_runs"]


def data_dir(scale: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str, ignore: tuple[str, ...] = ()):
    cols, expected = duck_rows(con, sql)
    assert [c for c in spark_df.columns] == cols, (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = Counter(tuple(r[i] for i in keep) for r in spark_rows(spark_df))
    want = Counter(tuple(r[i] for i in keep) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
