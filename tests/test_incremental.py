"""Marts that follow loads equal marts that are rebuilt."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from support_data import data_dir

from carelake.operators import marts
from carelake.plans.incremental import READMISSIONS, MaintainedMarts, refresh_after_feed
from carelake.plans.refresh import mart_path, store_features
from carelake.session import shared_dir
from carelake.sources.store import Store
from carelake.sources.tables import read_table


def rows(df) -> list[str]:
    return sorted(repr(tuple(row[name] for name in sorted(df.columns))) for row in df.collect())


def applied(before: list, changes: list) -> dict:
    out = {row["patient_id"]: row for row in before}
    for change in changes:
        row = change.asDict()
        if row.pop("change") == "removed":
            assert out.pop(row["patient_id"]).asDict() == row
        else:
            out[row["patient_id"]] = row
    return {key: dict(row) if isinstance(row, dict) else row.asDict() for key, row in out.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_following_loads_equals_rebuilding(spark, scale):
    seed = data_dir(scale)
    store = Store(spark, shared_dir(spark, "incremental"), seed=seed)
    kept = MaintainedMarts(store, parts=8)
    kept.build()
    feed = read_table(spark, seed, "admission_feed")
    # A made-up correction: some stays move to another patient, to none, and to impossible dates.
    later = store.read("admissions").limit(40).select(
        F.lit("late.csv").alias("file_name"), F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz").alias("arrived_at"),
        F.monotonically_increasing_id().cast("int").alias("line_no"),
        *(F.col(c).cast("string").alias(c) for c in feed.columns[3:])).withColumns({
            "patient_id": F.expr("CASE line_no % 4 WHEN 0 THEN NULL WHEN 1 THEN 'nobody' ELSE lag(patient_id) OVER (ORDER BY line_no) END"),
            "discharge_date": F.expr("CASE WHEN line_no % 5 = 0 THEN '1999-01-01' ELSE discharge_date END")})
    for step in (feed.where("hash(file_name) % 3 = 0"), feed, later):
        before = kept.patients.read().collect()
        changes = refresh_after_feed(kept, step).collect()
        features = store_features(store)
        now = kept.patients.read()
        assert rows(now) == rows(marts.mart_patient_summary(features))
        assert rows(spark.read.parquet(mart_path(store, READMISSIONS))) == rows(marts.mart_readmission_analysis(features))
        assert changes and applied(before, changes) == {row["patient_id"]: row.asDict() for row in now.collect()}
    assert refresh_after_feed(kept, later).collect() == []
