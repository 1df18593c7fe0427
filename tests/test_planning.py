"""Planning figures against their SQL statements and their own laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support_data import assert_same_rows, data_dir, duck_for

from carelake.operators import planning
from carelake.plans import jobs, refresh
from carelake.session import shared_dir
from carelake.sources.store import Store


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["hospital_daily_census", "time_to_readmission_curve", "like_for_like_charge_growth"])
def test_matches_expected_sql(spark, scale, name):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_for(folder), getattr(planning, name.upper()))


def test_restatement_lists_only_what_changes(spark):
    folder = data_dir("sf0.001")
    found = jobs.feed_restatement_preview(spark, folder).collect()
    assert found and all(r.admissions_before != r.admissions_after or r.readmissions_before != r.readmissions_after
                         or r.rate_before != r.rate_after for r in found)
    mart = jobs._m1(spark, folder)
    assert planning.restated_quarters(mart, mart).count() == 0


def test_marts_are_tested_as_stored(spark):
    store = Store(spark, shared_dir(spark, "test-marts"), seed=data_dir("sf0.001"))
    report = refresh.rebuild_and_test(spark, store, strict=False)
    assert report.count() == 8 and report.filter("mart_rows > 0").count() == 8
    failed = report.filter("NOT passed").count()
    assert failed > 0  # the tables have admissions without a patient
    last = store.read("load_runs").orderBy(F.desc("run_id")).first()
    assert last.status == "failed" and str(failed) in last.error_message
    with pytest.raises(ValueError, match="mart tests failed"):
        refresh.rebuild_and_test(spark, store)
