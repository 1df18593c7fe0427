"""Plan properties (no Python UDFs, pushed filters, pruned columns) and cross-query invariants."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from carelake.operators.joins import left_join_spreading_nulls
from carelake.plans import jobs

from support_data import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["readmission_features", "mart_readmission_analysis", "mart_patient_summary",
                                  "mart_cost_analysis", "quality_report", "readmission_gap_days",
                                  "feed_typed_lines", "top_diagnosis_pairs"])
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.clean_admissions(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(admission_id), IsNotNull(admit_date)" in plan
    rates = _plan(jobs.readmission_rates(spark, data_dir("sf0.001")))
    hospital_scans = [line for line in rates.splitlines() if "hospitals.parquet" in line]
    assert hospital_scans and all("city" not in line and "loaded_at" not in line for line in hospital_scans)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.mart_patient_summary(spark, folder).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(map(tuple, jobs.mart_patient_summary(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_tiers_add_up_and_marts_agree(spark):
    folder = data_dir("odd")
    bad = jobs.hospital_quarter_tiers(spark, folder).filter("low + medium + high <> total_admissions").count()
    assert bad == 0
    m1 = jobs.mart_readmission_analysis(spark, folder).agg(F.sum("total_admissions")).first()[0]
    m3 = jobs.mart_patient_summary(spark, folder).agg(F.sum("total_admissions")).first()[0]
    feats = jobs.readmission_features(spark, folder).count()
    assert m1 == m3 == feats


def test_null_keys_spread_but_never_match(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "")], "id int, k string")
    right = spark.createDataFrame([("a", "A"), ("", "E"), ("#2", "X")], "k2 string, v string")
    got = {r["id"]: r["v"] for r in left_join_spreading_nulls(left, right, "k", "k2", "id").collect()}
    assert got == {1: "A", 2: None, 3: None, 4: "E"}
