"""Loading feeds into the store.

``load_admission_feed`` types the admissions feed, keeps the winning line
per admission, upserts it into the current admissions snapshot, writes the
result as a new snapshot and appends a run row (on success and on failure).
``ingest_all`` loads the five feeds parents first, committing each table as
its own snapshot, so tables loaded before a failure stay loaded.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carelake.schemas import ADMISSION_VALUE_COLUMNS, RAW_TABLES, TABLE_KEYS
from carelake.sources.feed import cast_feed_lines, latest_line_per_admission
from carelake.sources.runlog import log_run, utc_now
from carelake.sources.store import Store
from carelake.sources.upsert import assert_unique_keys, upsert

LOG = logging.getLogger(__name__)

ADMISSION_LOAD_DAG = "admission_feed_load"
ALL_FEEDS_DAG = "all_feeds_load"


@dataclass
class LoadResult:
    """How a load ended. Counts are None for a failed load.

    ``rows_loaded`` counts all lines read and ``left_out`` those without an
    admission id, copies of a line included; ``inserted`` and ``updated``
    count admissions.
    """

    status: str
    rows_loaded: int
    error: str | None
    run: DataFrame
    left_out: int | None = None
    inserted: int | None = None
    updated: int | None = None


def admissions_after_feed(current: DataFrame, feed_lines: DataFrame, run_time,
                          changes: Observation | None = None) -> DataFrame:
    """The admissions table after applying the feed: winners upserted, nothing deleted."""
    winners = latest_line_per_admission(cast_feed_lines(feed_lines)).select(
        "admission_id", *ADMISSION_VALUE_COLUMNS)
    return upsert(current, winners, "admission_id", ADMISSION_VALUE_COLUMNS, run_time, changes=changes)


def load_admission_feed(store: Store, feed_lines: DataFrame, dag_id: str = ADMISSION_LOAD_DAG) -> LoadResult:
    """Load every feed line into the admissions store and log the run.

    A number or date that does not parse fails the whole load: no snapshot
    is committed, and the run row records the failure.  What the load read and
    changed is counted while it is written.
    """
    start = utc_now()
    lines, changes = Observation(), Observation()
    observed = feed_lines.observe(lines, F.count(F.lit(1)).alias("read"),
                                  F.count_if(F.col("admission_id").isNull()).alias("left_out"))
    try:
        store.write_snapshot("admissions", admissions_after_feed(store.read("admissions"), observed, start, changes))
    except Exception as exc:  # logged, then re-raised by the caller if wanted
        error = f"{type(exc).__name__}: {exc}"
        rows = _lines_of(feed_lines)
        return LoadResult("failed", rows, error, log_run(store, dag_id, start, rows, "failed", error))
    counts = lines.get | changes.get
    LOG.info("%s: %s", dag_id, counts)
    run = log_run(store, dag_id, start, counts["read"], "success")
    return LoadResult("success", counts["read"], None, run, *(counts[name] for name in ("left_out", "inserted", "updated")))


def _lines_of(feed_lines: DataFrame) -> int:
    """Lines of a feed whose load failed; 0 if it cannot be read at all."""
    try:
        return feed_lines.count()
    except Exception:
        return 0


def ingest_table(store: Store, name: str, batch: DataFrame, run_time) -> str:
    """Upsert a typed batch into one stored table and commit it as a new snapshot."""
    key = TABLE_KEYS[name]
    assert_unique_keys(batch, key)
    current = store.read(name)
    values = [c for c in current.columns if c not in (key, "loaded_at")]
    merged = upsert(current, batch.select(key, *values), key, values, run_time)
    return store.write_snapshot(name, merged)


def ingest_all(store: Store, feeds: dict[str, DataFrame], dag_id: str = ALL_FEEDS_DAG) -> DataFrame:
    """Load the five feeds parents first, one committed snapshot per table, then log one run.

    ``feeds['admissions']`` is either the admissions feed as text lines (with
    file name, arrival and line number) or a typed table; the other feeds
    are typed tables.  Returns one row per table: input rows, stored
    rows after the load, status.
    """
    start = utc_now()
    total = 0
    summary = []
    error = None
    for name in RAW_TABLES:
        if name not in feeds:
            continue
        batch = feeds[name]
        try:
            n = batch.count()
            total += n
            if name == "admissions" and "line_no" in batch.columns:
                merged = admissions_after_feed(store.read("admissions"), batch, start)
                store.write_snapshot("admissions", merged)
            else:
                ingest_table(store, name, batch, start)
            summary.append((name, n, store.read(name).count(), "loaded"))
        except Exception as exc:
            error = f"{name}: {type(exc).__name__}: {exc}"
            summary.append((name, 0, None, "failed"))
            break
    log_run(store, dag_id, start, total, "failed" if error else "success", error)
    schema = "table_name string, input_rows bigint, stored_rows bigint, status string"
    return store.spark.createDataFrame(summary, schema)


def ingest_csv_folder(store: Store, folder: str, dag_id: str = ALL_FEEDS_DAG) -> DataFrame:
    """Load the ``<table>.csv`` feeds found in ``folder`` (see ``carelake.sources.csv_feeds``)."""
    from carelake.sources.csv_feeds import read_csv_feeds

    return ingest_all(store, read_csv_feeds(store.spark, folder), dag_id)
