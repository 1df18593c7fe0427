"""Keyed upsert of a batch into a table snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, key: str, value_cols: list[str],
           loaded_at: dt.datetime, loaded_col: str = "loaded_at", changes: Observation | None = None) -> DataFrame:
    """Insert new keys, overwrite the supplied columns of existing keys, keep everything else.

    An incoming NULL overwrites (no coalesce).  Existing rows keep their first
    ``loaded_at``; new rows get ``loaded_at``.  Nothing is ever deleted.  The
    batch must hold each key once.  Planned as one full outer join on the
    key; adaptive execution splits a skewed key range.  ``changes`` receives the
    numbers of ``inserted`` and ``updated`` keys when the result is written.
    """
    t = target.select(key, *[F.col(c).alias(f"_old_{c}") for c in value_cols + [loaded_col]],
                      F.lit(True).alias("_in_target"))
    b = batch.select(key, *[F.col(c).alias(f"_new_{c}") for c in value_cols], F.lit(True).alias("_in_batch"))
    j = t.join(b, key, "full_outer")
    if changes is not None:
        j = j.observe(changes, F.count_if(F.col("_in_target").isNull()).alias("inserted"),
                      F.count_if(F.col("_in_target") & F.col("_in_batch")).alias("updated"))
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    cols = [F.col(key)]
    for c in value_cols:
        cols.append(F.when(in_batch, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
    cols.append(F.when(F.col("_in_target"), F.col(f"_old_{loaded_col}"))
                 .otherwise(F.lit(loaded_at).cast("timestamp_ntz")).alias(loaded_col))
    return j.select(*cols).select(target.columns)


def assert_unique_keys(batch: DataFrame, key: str) -> None:
    """Refuse a batch that repeats a key (its winner would be undefined)."""
    dup = batch.groupBy(key).count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ValueError(f"batch repeats key {key}: {[r[key] for r in dup]}")
