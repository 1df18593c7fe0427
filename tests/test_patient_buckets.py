"""Features from bucketed tables: the same rows, without a shuffle of the large tables."""

from __future__ import annotations

from collections import Counter

from support_data import data_dir

from carelake.operators.features import features_by_patient, features_from_raw
from carelake.operators.staging import clean_hospitals
from carelake.plans.patient_buckets import PatientBuckets
from carelake.session import shared_dir
from carelake.sources.tables import Tables


def test_same_features_without_exchanges(spark):
    t = Tables(spark, data_dir("odd"))
    stored = PatientBuckets(spark, "bucket_test", shared_dir(spark, "buckets"), 8)
    stored.build(t.admissions, t.patients, t.diagnoses)
    try:
        got = stored.features(t.hospitals)
        want = features_from_raw(t.admissions, t.patients, t.hospitals, t.diagnoses)
        assert got.columns == want.columns
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        known = features_by_patient(*(stored.read(name) for name in ("admissions", "patients")), clean_hospitals(t.hospitals),
                                    stored.read("diagnoses"))
        plan = known._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "Exchange" in line]
        assert plan.count("SortMergeJoin") == 4 and len(exchanges) == 2
        assert all("hospital_id" in line for line in exchanges)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
        spark.conf.unset("spark.sql.requireAllClusterKeysForCoPartition")
        for table in ("patients", "admissions", "diagnoses", "other_admissions", "other_diagnoses"):
            spark.sql(f"DROP TABLE bucket_test_{table}")
