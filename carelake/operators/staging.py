"""Staging: standardise each raw table and add its derived labels.

Each cleaner is one filter plus one projection, so it fuses into the scan's
whole-stage code and its filters reach the Parquet reader.  Projections are
written as SQL expressions (``selectExpr``): one parsed list per cleaner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelake.functions.buckets import (
    age_group_sql,
    hospital_size_sql,
    icd_chapter_sql,
    los_bucket_sql,
    volume_tier_sql,
)
from carelake.functions.numeric import ratio_sql
from carelake.functions.text import title_case_sql

# Labels that follow from other columns of the same cleaned row. Jobs that
# shuffle whole rows can leave them out and add them afterwards.
STAY_LABELS = {
    "had_icu_stay": "icu_hours > 0",
    "long_stay_flag": "los_days > 7",
    "los_bucket": los_bucket_sql("los_days"),
    "admit_year": "year(admit_date)",
    "admit_month": "month(admit_date)",
    "admit_quarter": "quarter(admit_date)",
    "admit_month_key": "date_format(admit_date, 'yyyy-MM')",
}
PATIENT_LABELS = {
    "age_group": age_group_sql("age"),
    "medicare_eligible": "age >= 65",
}


def clean_hospitals(hospitals: DataFrame) -> DataFrame:
    """Trim names and cities, normalise the state code, add the size class."""
    return hospitals.filter("hospital_id IS NOT NULL").selectExpr(
        "hospital_id",
        "trim(hospital_name) AS hospital_name",
        "upper(trim(state)) AS state",
        "trim(city) AS city",
        "bed_count",
        "hospital_type",
        "teaching_flag",
        f"{hospital_size_sql('bed_count')} AS hospital_size",
        "loaded_at",
    )


def clean_patients(patients: DataFrame) -> DataFrame:
    """Drop impossible ages; upper-case gender and state, title-case race and insurance."""
    return patients.filter("patient_id IS NOT NULL AND age BETWEEN 0 AND 120").selectExpr(
        "patient_id",
        "age",
        "upper(gender) AS gender",
        f"{title_case_sql('race')} AS race",
        f"{title_case_sql('insurance_type')} AS insurance_type",
        "zip_code",
        "upper(state) AS state",
        *(f"{label} AS {name}" for name, label in PATIENT_LABELS.items()),
        "loaded_at",
    )


def clean_admissions(admissions: DataFrame) -> DataFrame:
    """Drop stays discharged before admission; add stay profile and calendar fields."""
    kept = admissions.filter(
        "admission_id IS NOT NULL AND admit_date IS NOT NULL "
        "AND (discharge_date IS NULL OR discharge_date >= admit_date)")
    return kept.selectExpr(
        "admission_id",
        "patient_id",
        "hospital_id",
        "admit_date",
        "discharge_date",
        f"{title_case_sql('admission_type')} AS admission_type",
        "upper(trim(primary_diagnosis_code)) AS primary_diagnosis_code",
        "primary_diagnosis_desc",
        "los_days",
        "readmitted_30_days",
        f"{title_case_sql('discharge_disposition')} AS discharge_disposition",
        "total_charges",
        "icu_hours",
        *(f"{label} AS {name}" for name, label in STAY_LABELS.items()),
        "loaded_at",
    )


def clean_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Normalise the ICD code and add its chapter."""
    code = "upper(trim(icd_code))"
    return diagnoses.filter("diagnosis_id IS NOT NULL").selectExpr(
        "diagnosis_id",
        "admission_id",
        f"{code} AS icd_code",
        "icd_description",
        "diagnosis_rank",
        "diagnosis_type",
        f"{icd_chapter_sql(code)} AS icd_chapter",
        "loaded_at",
    )


def clean_costs(costs: DataFrame) -> DataFrame:
    """Keep records with positive covered charges; add payment ratio, gap and volume tier."""
    return costs.filter("cost_id IS NOT NULL AND avg_covered_charges > 0").selectExpr(
        "cost_id",
        "hospital_id",
        "drg_code",
        "drg_description",
        "total_discharges",
        "avg_covered_charges",
        "avg_total_payments",
        "avg_medicare_payments",
        "year",
        f"{ratio_sql('avg_medicare_payments', 'avg_covered_charges', 4, 'decimal(10,4)')} AS medicare_payment_ratio",
        "CAST(avg_covered_charges - avg_total_payments AS DECIMAL(15,2)) AS cost_payment_gap",
        f"{volume_tier_sql('total_discharges')} AS volume_tier",
        "loaded_at",
    )
