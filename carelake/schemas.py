"""Declared schemas of the raw tables, the admissions feed and the run log.

Raw tables are never read with an inferred schema: ``zip_code`` and
``drg_code`` look numeric but are text with leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D = T.DateType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HOSPITALS = _struct(
    ("hospital_id", S), ("hospital_name", S), ("state", S), ("city", S),
    ("bed_count", I), ("hospital_type", S), ("teaching_flag", B), ("loaded_at", TS),
)

PATIENTS = _struct(
    ("patient_id", S), ("age", I), ("gender", S), ("race", S), ("insurance_type", S),
    ("zip_code", S), ("state", S), ("loaded_at", TS),
)

ADMISSIONS = _struct(
    ("admission_id", S), ("patient_id", S), ("hospital_id", S), ("admit_date", D),
    ("discharge_date", D), ("admission_type", S), ("primary_diagnosis_code", S),
    ("primary_diagnosis_desc", S), ("los_days", I), ("readmitted_30_days", B),
    ("discharge_disposition", S), ("total_charges", T.DecimalType(12, 2)), ("icu_hours", I),
    ("loaded_at", TS),
)

DIAGNOSES = _struct(
    ("diagnosis_id", S), ("admission_id", S), ("icd_code", S), ("icd_description", S),
    ("diagnosis_rank", I), ("diagnosis_type", S), ("loaded_at", TS),
)

MEDICARE_COSTS = _struct(
    ("cost_id", S), ("hospital_id", S), ("drg_code", S), ("drg_description", S),
    ("total_discharges", I), ("avg_covered_charges", T.DecimalType(14, 2)),
    ("avg_total_payments", T.DecimalType(14, 2)), ("avg_medicare_payments", T.DecimalType(14, 2)),
    ("year", I), ("loaded_at", TS),
)

LOAD_RUNS = _struct(
    ("run_id", L), ("dag_id", S), ("run_type", S), ("start_time", TS), ("end_time", TS),
    ("rows_loaded", I), ("status", S), ("error_message", S), ("created_at", TS),
)

# The admissions feed columns in file order; every field arrives as text.
FEED_COLUMNS = [
    "admission_id", "patient_id", "hospital_id", "admit_date", "discharge_date",
    "admission_type", "primary_diagnosis_code", "primary_diagnosis_desc", "los_days",
    "readmitted_30_days", "discharge_disposition", "total_charges", "icu_hours",
]

# Feed lines as landed: file name, arrival time, line number, then the text fields.
ADMISSION_FEED = _struct(
    ("file_name", S), ("arrived_at", TS), ("line_no", I),
    *[(c, S) for c in FEED_COLUMNS],
)

TABLE_SCHEMAS = {
    "hospitals": HOSPITALS,
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "diagnoses": DIAGNOSES,
    "medicare_costs": MEDICARE_COSTS,
    "load_runs": LOAD_RUNS,
    "admission_feed": ADMISSION_FEED,
}

# Primary key of each stored table.
TABLE_KEYS = {
    "hospitals": "hospital_id",
    "patients": "patient_id",
    "admissions": "admission_id",
    "diagnoses": "diagnosis_id",
    "medicare_costs": "cost_id",
    "load_runs": "run_id",
}

RAW_TABLES = ("hospitals", "patients", "admissions", "diagnoses", "medicare_costs")

# Non-key admission columns that a feed line supplies and an upsert replaces.
ADMISSION_VALUE_COLUMNS = FEED_COLUMNS[1:]

# Declared text lengths of the store's columns, in characters.
TEXT_LENGTHS = {
    "hospitals": [("hospital_id", 10), ("hospital_name", 200), ("state", 2), ("city", 100),
                  ("hospital_type", 50)],
    "patients": [("patient_id", 20), ("gender", 1), ("race", 50), ("insurance_type", 50),
                 ("zip_code", 10), ("state", 2)],
    "admissions": [("admission_id", 20), ("patient_id", 20), ("hospital_id", 10),
                   ("admission_type", 30), ("primary_diagnosis_code", 10),
                   ("primary_diagnosis_desc", 200), ("discharge_disposition", 50)],
    "diagnoses": [("diagnosis_id", 20), ("admission_id", 20), ("icd_code", 10),
                  ("icd_description", 200), ("diagnosis_type", 30)],
    "medicare_costs": [("cost_id", 20), ("hospital_id", 10), ("drg_code", 10),
                       ("drg_description", 200)],
}
