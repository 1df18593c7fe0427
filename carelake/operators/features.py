"""Per-admission readmission risk features.

``patient_admissions`` joins each cleaned admission to its cleaned patient
and hospital.  ``readmission_features`` adds comorbidity and prior-admission
counts, the complex-discharge flag, the rule-based risk score and its tier.

Prior-admission counts are computed without a window over a patient's whole
history: admissions are first counted per (patient, admit_date), a running
sum over those day rows gives the number of strictly earlier admissions, and
the day rows are joined back.  A window over day rows is bounded by the
number of distinct admit dates, so even a patient holding a large share of
all admissions never lands whole in one task.  Admissions without a
patient are kept out of the day counts, spread over all partitions in the
joins, and each forms its own window group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import left_join_spreading_nulls
from carelake.operators.staging import (
    PATIENT_LABELS,
    STAY_LABELS,
    clean_admissions,
    clean_diagnoses,
    clean_hospitals,
    clean_patients,
)

# Cleaned dispositions that count as a complex discharge.
COMPLEX_DISPOSITIONS = ("Snf", "Rehab", "Home Health")

# Risk score weights: per comorbidity row, per prior admission, per stay day,
# for an ICU stay, for Medicare eligibility, for a long stay, for a complex
# discharge; the score is capped at 100.
RISK_WEIGHTS = {
    "comorbidity": "4.0",
    "prior": "3.0",
    "los_day": "1.5",
    "icu": 10,
    "medicare": 8,
    "long_stay": 5,
    "complex_discharge": 6,
}
SCORE_CAP = 100
# Tier cut-offs on the core score (without the long-stay and discharge terms).
TIER_LOW_BELOW = 20
TIER_MEDIUM_BELOW = 50

PATIENT_ADMISSION_COLUMNS = [
    "admission_id", "admit_date", "discharge_date", "admit_year", "admit_month", "admit_quarter",
    "admit_month_key", "admission_type", "primary_diagnosis_code", "primary_diagnosis_desc",
    "los_days", "los_bucket", "readmitted_30_days", "discharge_disposition", "total_charges",
    "icu_hours", "had_icu_stay", "long_stay_flag",
    "patient_id", "age", "age_group", "gender", "race", "insurance_type", "medicare_eligible",
    "patient_state",
    "hospital_id", "hospital_name", "hospital_state", "hospital_type", "hospital_size",
    "teaching_flag", "bed_count",
]

FEATURE_COLUMNS = PATIENT_ADMISSION_COLUMNS + [
    "comorbidity_count", "prior_admission_count", "complex_discharge",
    "readmission_risk_score", "risk_tier",
]


def patient_admissions(adm: DataFrame, pat: DataFrame, hosp: DataFrame) -> DataFrame:
    """Left-join cleaned admissions to cleaned patients and hospitals.

    Both ids come from the matched side: an admission whose patient or
    hospital is unknown (or was cleaned away) keeps its row with NULL for
    that side.  The hospital side is a small dimension; the planner
    broadcasts it while its measured size is under the broadcast threshold
    and falls back to a sort-merge join beyond it.
    """
    a = adm.selectExpr(*[c for c in adm.columns if c not in ("loaded_at", "patient_id", "hospital_id")],
                       "patient_id AS adm_patient_id", "hospital_id AS adm_hospital_id")
    p = pat.selectExpr("patient_id", "age", "age_group", "gender", "race", "insurance_type",
                       "medicare_eligible", "state AS patient_state")
    h = hosp.selectExpr("hospital_id", "hospital_name", "state AS hospital_state", "hospital_type",
                        "hospital_size", "teaching_flag", "bed_count")
    with_patient = left_join_spreading_nulls(a, p, "adm_patient_id", "patient_id", "admission_id")
    joined = with_patient.join(h, with_patient.adm_hospital_id == h.hospital_id, "left")
    return joined.selectExpr(*PATIENT_ADMISSION_COLUMNS)


def patient_admissions_from(adm_raw: DataFrame, pat_raw: DataFrame, hosp_raw: DataFrame) -> DataFrame:
    return patient_admissions(clean_admissions(adm_raw), clean_patients(pat_raw), clean_hospitals(hosp_raw))


def comorbidity_counts(dx: DataFrame) -> DataFrame:
    """Diagnosis rows per admission (not distinct codes; any type or rank)."""
    return dx.groupBy("admission_id").agg(F.expr("count(1) AS comorbidity_count"))


def daily_admission_counts(adm: DataFrame, patient_col: str = "patient_id") -> DataFrame:
    """Per (patient, admit_date): admissions that day and admissions on earlier days.

    The running sum runs over day rows, not admission rows, so its window is
    bounded by the number of distinct admit dates per patient.
    """
    days = (adm.filter(f"{patient_col} IS NOT NULL")
               .groupBy(patient_col, "admit_date")
               .agg(F.expr("count(1) AS same_day")))
    return days.selectExpr(
        patient_col, "admit_date", "same_day",
        f"CAST(coalesce(sum(same_day) OVER (PARTITION BY {patient_col} ORDER BY admit_date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS earlier")


def prior_admission_count(adm: DataFrame) -> DataFrame:
    """Earlier admissions of the same patient, ordered by admit_date then admission_id.

    Admissions with a NULL patient are left out.
    """
    known = adm.filter("patient_id IS NOT NULL").select("admission_id", "patient_id", "admit_date")
    return _sequenced_prior(known, daily_admission_counts(known)).select(
        "admission_id", "patient_id", "prior_admission_count")


def _with_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Attach each admission's day row; admissions without a patient match none and are spread out."""
    d = days.selectExpr("patient_id AS _r_patient_id", "admit_date AS _r_admit_date", "same_day", "earlier")
    joined = left_join_spreading_nulls(rows, d, "patient_id", "_r_patient_id", "admission_id",
                                       extra_keys=("admit_date",))
    return joined.drop("_r_patient_id", "_r_admit_date")


def _sequenced_prior(rows: DataFrame, days: DataFrame) -> DataFrame:
    """prior = earlier-day admissions + position among the same day's admissions by id.

    Rows without a patient get 0; each forms its own window group, so they
    never pile up in one task.
    """
    joined = _with_days(rows, days)
    return joined.selectExpr(
        *[c for c in rows.columns],
        "CAST(CASE WHEN patient_id IS NULL THEN 0 ELSE coalesce(earlier, 0) + row_number() OVER "
        "(PARTITION BY patient_id, admit_date, CASE WHEN patient_id IS NULL THEN admission_id END "
        "ORDER BY admission_id) - 1 END AS BIGINT) AS prior_admission_count")


def _score_sql() -> tuple[str, str, str]:
    """SQL of complex_discharge, readmission_risk_score and risk_tier."""
    w = RISK_WEIGHTS
    complex_discharge = ("coalesce(discharge_disposition IN ("
                         + ", ".join(f"'{d}'" for d in COMPLEX_DISPOSITIONS) + "), false)")
    core = (f"CAST(comorbidity_count AS DECIMAL(20,0)) * {w['comorbidity']}BD"
            f" + CAST(prior_admission_count AS DECIMAL(20,0)) * {w['prior']}BD"
            f" + CAST(los_days AS DECIMAL(10,0)) * {w['los_day']}BD"
            f" + CASE WHEN had_icu_stay THEN {w['icu']} ELSE 0 END"
            f" + CASE WHEN medicare_eligible THEN {w['medicare']} ELSE 0 END")
    total = (f"({core}) + CASE WHEN long_stay_flag THEN {w['long_stay']} ELSE 0 END"
             f" + CASE WHEN {complex_discharge} THEN {w['complex_discharge']} ELSE 0 END")
    score = f"CAST(round(least(CAST({SCORE_CAP} AS DECIMAL(3,0)), {total}), 1) AS DECIMAL(5,1))"
    tier = (f"CASE WHEN ({core}) < {TIER_LOW_BELOW} THEN 'Low' "
            f"WHEN ({core}) < {TIER_MEDIUM_BELOW} THEN 'Medium' ELSE 'High' END")
    return complex_discharge, score, tier


def readmission_features(base: DataFrame, dx: DataFrame, same_day: str = "fanout",
                         stays: DataFrame | None = None) -> DataFrame:
    """Risk features per admission from ``patient_admissions`` rows and cleaned diagnoses.

    ``same_day='fanout'`` keeps the established behaviour of joining history
    back on (patient, admit_date): k admissions of one patient on one day each
    appear k times, with prior counts p .. p+k-1 (p = admissions on earlier
    days).  ``same_day='sequence'`` gives one row per admission, ordering a
    day's admissions by admission_id.

    ``stays`` are the cleaned admissions that ``base`` was joined from.  A
    known patient has the same admissions in both, and counting them there
    spares a second join of patients and hospitals.
    """
    counts = comorbidity_counts(dx)
    days = daily_admission_counts(base if stays is None else stays)
    with_counts = base.join(counts, "admission_id", "left").selectExpr(
        *[c for c in base.columns], "CAST(coalesce(comorbidity_count, 0) AS BIGINT) AS comorbidity_count")
    if same_day == "fanout":
        rows = _with_days(with_counts, days).selectExpr(
            *with_counts.columns,
            "explode(sequence(CAST(coalesce(earlier, 0) AS BIGINT), "
            "CAST(coalesce(earlier, 0) + coalesce(same_day, 1) - 1 AS BIGINT))) AS prior_admission_count")
    elif same_day == "sequence":
        rows = _sequenced_prior(with_counts, days)
    else:
        raise ValueError(f"same_day must be 'fanout' or 'sequence', not {same_day!r}")
    return _scored(rows)


def _scored(rows: DataFrame) -> DataFrame:
    complex_discharge, score, tier = _score_sql()
    return rows.selectExpr(*PATIENT_ADMISSION_COLUMNS, "comorbidity_count", "prior_admission_count",
                           f"{complex_discharge} AS complex_discharge",
                           f"{score} AS readmission_risk_score", f"{tier} AS risk_tier")


def features_by_patient(stays: DataFrame, pat: DataFrame, hosp: DataFrame, dx: DataFrame) -> DataFrame:
    """``readmission_features`` of cleaned tables in buckets of patients; every row has a patient_id.

    ``dx`` has that of each diagnosis's admission.  Every join and count goes by
    the patient first, so Spark reads the buckets side by side and shuffles
    none of them (see ``carelake.plans.patient_buckets``).
    """
    a = stays.drop("loaded_at").withColumnsRenamed({"patient_id": "adm_patient_id", "hospital_id": "adm_hospital_id"})
    p = pat.selectExpr("patient_id", "age", "age_group", "gender", "race", "insurance_type",
                       "medicare_eligible", "state AS patient_state")
    counts = dx.groupBy("patient_id", "admission_id").agg(F.count(F.lit(1)).alias("comorbidities")).selectExpr(
        "patient_id AS dx_patient_id", "admission_id AS dx_admission_id", "comorbidities")
    days = daily_admission_counts(stays).selectExpr(
        "patient_id AS day_patient_id", "admit_date AS day", "same_day", "earlier")
    h = hosp.selectExpr("hospital_id", "hospital_name", "state AS hospital_state", "hospital_type",
                        "hospital_size", "teaching_flag", "bed_count")
    own = F.col("adm_patient_id")
    rows = (a.join(p, own == F.col("patient_id"), "left")
            .join(counts, (own == F.col("dx_patient_id")) & (F.col("admission_id") == F.col("dx_admission_id")), "left")
            .join(days, (own == F.col("day_patient_id")) & (F.col("admit_date") == F.col("day")), "left")
            .join(h, F.col("adm_hospital_id") == F.col("hospital_id"), "left"))
    # An unknown patient has no history: one row with no earlier admissions.
    first = "CASE WHEN patient_id IS NULL THEN 0L ELSE earlier END"
    last = "CASE WHEN patient_id IS NULL THEN 0L ELSE earlier + same_day - 1 END"
    with_history = rows.selectExpr(
        *PATIENT_ADMISSION_COLUMNS, "coalesce(comorbidities, 0L) AS comorbidity_count",
        f"explode(sequence({first}, {last})) AS prior_admission_count")
    return _scored(with_history)


def features_by_admission(stays: DataFrame, pat: DataFrame, hosp: DataFrame, dx: DataFrame,
                          same_day: str = "fanout") -> DataFrame:
    """``readmission_features`` of cleaned tables, with as few bytes shuffled as possible.

    Patients are joined to their day rows, not to admissions, so that one join
    by patient and day gives an admission both its patient and its history.
    Hospitals come last: their columns are not shuffled while they are small
    enough to broadcast.  Admissions without a patient have a key of their own.
    Labels that follow from other columns are added after the joins.
    """
    if same_day not in ("fanout", "sequence"):
        raise ValueError(f"same_day must be 'fanout' or 'sequence', not {same_day!r}")
    counts = comorbidity_counts(dx).withColumnRenamed("admission_id", "dx_admission_id")
    p = pat.selectExpr("patient_id", "age", "gender", "race", "insurance_type", "state AS patient_state")
    days = daily_admission_counts(stays).withColumnsRenamed({"patient_id": "day_patient_id", "admit_date": "day"})
    history = days.join(p, F.col("day_patient_id") == F.col("patient_id")).drop("day_patient_id").selectExpr(
        "concat('=', patient_id) AS day_key", "*").drop("patient_id")
    h = hosp.selectExpr("hospital_id", "hospital_name", "state AS hospital_state", "hospital_type",
                        "hospital_size", "teaching_flag", "bed_count")
    a = stays.drop("loaded_at", *STAY_LABELS).withColumnRenamed("hospital_id", "adm_hospital_id")
    rows = (a.join(counts, F.col("admission_id") == F.col("dx_admission_id"), "left")
            .selectExpr(*[c for c in a.columns if c != "patient_id"], "coalesce(comorbidity_count, 0L) AS comorbidity_count",
                        "coalesce(concat('=', patient_id), concat('#', admission_id)) AS adm_key")
            .join(history, (F.col("adm_key") == F.col("day_key")) & (F.col("admit_date") == F.col("day")), "left"))
    if same_day == "sequence":
        # The join has brought each patient's day together already.
        rows = rows.withColumn("nth", F.expr("row_number() OVER (PARTITION BY adm_key, admit_date ORDER BY admission_id)"))
        prior = "CASE WHEN day_key IS NULL THEN 0L ELSE earlier + nth - 1 END"
    else:
        prior = "explode(sequence(coalesce(earlier, 0L), coalesce(earlier + same_day - 1, 0L)))"
    joined = rows.join(h, F.col("adm_hospital_id") == F.col("hospital_id"), "left")
    labels = STAY_LABELS | {"patient_id": "substring(day_key, 2)"} | {
        name: f"CASE WHEN day_key IS NOT NULL THEN {label} END" for name, label in PATIENT_LABELS.items()}
    return _scored(joined.selectExpr(*(f"{labels[c]} AS {c}" if c in labels else c for c in PATIENT_ADMISSION_COLUMNS),
                                     "comorbidity_count", f"{prior} AS prior_admission_count"))


def features_from_raw(adm_raw: DataFrame, pat_raw: DataFrame, hosp_raw: DataFrame, dx_raw: DataFrame,
                      same_day: str = "fanout") -> DataFrame:
    return features_by_admission(clean_admissions(adm_raw), clean_patients(pat_raw), clean_hospitals(hosp_raw),
                                 clean_diagnoses(dx_raw), same_day)
