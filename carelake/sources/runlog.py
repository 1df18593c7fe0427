"""The load log: one appended row per load run, on success and on failure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.schemas import LOAD_RUNS
from carelake.sources.store import Store


def utc_now() -> dt.datetime:
    """Current UTC wall-clock time without zone, microseconds kept."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def log_run(store: Store, dag_id: str, start: dt.datetime, rows_loaded: int, status: str,
            error: str | None = None, run_type: str = "full_load") -> DataFrame:
    """Append one run row with run_id = largest run_id + 1 (a single writer per store).

    Returns the appended row.
    """
    runs = store.read("load_runs")
    next_id = runs.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0]
    end = utc_now()
    row = (int(next_id), dag_id, run_type, start, max(end, start), int(rows_loaded), status, error, utc_now())
    df = store.spark.createDataFrame([row], LOAD_RUNS)
    store.append("load_runs", df)
    return store.read("load_runs").filter(F.col("run_id") == int(next_id))
