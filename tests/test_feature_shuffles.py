"""Risk features of whole tables: their rows, and how often admissions are shuffled for them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from carelake.operators.features import features_by_admission, patient_admissions, readmission_features
from carelake.operators.marts import MART_FEATURES
from carelake.operators.staging import clean_admissions, clean_diagnoses, clean_hospitals, clean_patients
from carelake.plans import jobs
from carelake.schemas import TABLE_SCHEMAS

from support_data import data_dir


def _table(spark, name: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in rows], schema)


@pytest.mark.parametrize("same_day", ["fanout", "sequence"])
def test_features_by_admission_equal_those_of_joined_rows(spark, same_day):
    # Patient b is listed twice, x is unknown and z has an impossible age; a has two stays on one day.
    stays = [("1", "a", 1), ("2", "a", 1), ("3", "a", 5), ("4", "b", 2), ("5", "b", 2), ("6", None, 2), ("7", None, 2),
             ("8", "x", 3), ("9", "x", 3), ("10", "z", 1), ("3", "b", 7), ("3", "b", 7)]
    admissions = clean_admissions(_table(spark, "admissions", [
        {"admission_id": i, "patient_id": p, "hospital_id": "H1" if i < "5" else "H9", "admit_date": dt.date(2022, 1, day),
         "los_days": day} for i, p, day in stays]))
    patients = clean_patients(_table(spark, "patients", [
        {"patient_id": p, "age": age, "gender": "f"} for p, age in (("a", 70), ("b", 30), ("b", 30), ("c", 1), ("z", 200))]))
    hospitals = clean_hospitals(_table(spark, "hospitals", [{"hospital_id": "H1", "hospital_name": "One", "bed_count": 9}]))
    diagnoses = clean_diagnoses(_table(spark, "diagnoses", [
        {"diagnosis_id": str(n), "admission_id": i, "icd_code": "I50"} for n, i in enumerate(["1", "1", "3", "6", "8", None])]))
    expected = readmission_features(patient_admissions(admissions, patients, hospitals), diagnoses, same_day, admissions)
    found = features_by_admission(admissions, patients, hospitals, diagnoses, same_day)
    assert found.dtypes == expected.dtypes
    assert Counter(found.collect()) == Counter(expected.collect())


@pytest.mark.parametrize("name", ["readmission_features", "readmission_features_one_row"])
def test_each_join_shuffles_admissions_once(spark, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        query = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution()
        plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(query, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [part for part in plan.split("\n\n") if ") Exchange" in part and "primary_diagnosis_desc" in part]
    assert len(shuffles) == 3  # diagnoses, patient and day, hospital
    # Labels are worked out from shuffled columns, not shuffled with them.
    assert not any(label in part for part in shuffles for label in ("los_bucket", "admit_month_key", "age_group"))


def test_quality_report_stores_only_what_the_marts_read(spark):
    for mart in jobs._m1_m3(spark, data_dir("sf0.001")):
        folder = mart.inputFiles()[0].rsplit("/", 1)[0]
        assert spark.read.parquet(folder).columns == MART_FEATURES
