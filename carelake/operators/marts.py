"""The three marts and the aggregates they are built from.

Readmission mart: hospital x year x quarter readmission rates against a
national baseline.  Cost mart: each Medicare cost record against its DRG
benchmark.  Patient mart: lifetime utilisation and risk per patient.

All aggregates are partial (map-side) plus final, so a hot hospital or
patient is pre-combined in every task before the shuffle.  Means and rates
are exact and rounded once (see ``carelake.functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.buckets import cost_efficiency_flag_sql
from carelake.functions.numeric import exact_mean_sql, flag_count_sql, rate_pct_sql, ratio_sql

HOSPITAL_QUARTER_KEYS = [
    "hospital_id", "hospital_name", "hospital_state", "hospital_type", "hospital_size",
    "teaching_flag", "admit_year", "admit_quarter",
]

READMISSION_MART_COLUMNS = HOSPITAL_QUARTER_KEYS + [
    "total_admissions", "readmissions", "readmission_rate_pct", "avg_los_days", "avg_charges",
    "avg_risk_score", "high_risk_patients", "medium_risk_patients", "low_risk_patients",
    "avg_comorbidities", "icu_admissions", "avg_icu_hours", "national_avg_readmission_rate",
    "vs_national_avg",
]

# The month whose rate serves as the yearly national baseline by default.
BASELINE_MONTH = 6


def _e(*exprs: str) -> list:
    """Parse aggregate expressions given as SQL text (one call each)."""
    return [F.expr(x) for x in exprs]


READMISSION_MEASURES = (
    "count(1) AS total_admissions",
    f"{flag_count_sql('readmitted_30_days')} AS readmissions",
    f"{rate_pct_sql('sum(CAST(readmitted_30_days AS INT))', 'count(readmitted_30_days)')} AS readmission_rate_pct",
)


def _given(x: str) -> str:
    return f"CAST({x} IS NOT NULL AS INT)"


_IN_MONTH = f"CASE WHEN admit_month = {BASELINE_MONTH} THEN {{}} END"
_ICU_HOURS = "CASE WHEN had_icu_stay THEN icu_hours END"

# What the readmission mart adds up per hospital and quarter: the type of each
# sum and what an admission contributes.  ``_n`` counts the values of a mean.
QUARTER_SUMS = {
    "admissions": ("bigint", "1"),
    "hits": ("bigint", "CAST(readmitted_30_days AS INT)"),
    "hits_n": ("bigint", _given("readmitted_30_days")),
    "month_hits": ("bigint", _IN_MONTH.format("CAST(readmitted_30_days AS INT)")),
    "month_hits_n": ("bigint", _IN_MONTH.format(_given("readmitted_30_days"))),
    "los_days": ("bigint", "los_days"),
    "los_days_n": ("bigint", _given("los_days")),
    "charges": ("decimal(22,2)", "total_charges"),
    "charges_n": ("bigint", _given("total_charges")),
    "score": ("decimal(15,1)", "readmission_risk_score"),
    "score_n": ("bigint", _given("readmission_risk_score")),
    "high": ("bigint", "CAST(risk_tier = 'High' AS INT)"),
    "medium": ("bigint", "CAST(risk_tier = 'Medium' AS INT)"),
    "low": ("bigint", "CAST(risk_tier = 'Low' AS INT)"),
    "comorbidities": ("bigint", "comorbidity_count"),
    "comorbidities_n": ("bigint", _given("comorbidity_count")),
    "icu_stays": ("bigint", "CAST(had_icu_stay AS INT)"),
    "icu_stays_n": ("bigint", _given("had_icu_stay")),
    "icu_hours": ("bigint", _ICU_HOURS),
    "icu_hours_n": ("bigint", _given(_ICU_HOURS)),
}


def hospital_quarter_sums(features: DataFrame) -> DataFrame:
    """Per hospital, year and quarter: the sums and counts behind the readmission mart."""
    return features.groupBy(*HOSPITAL_QUARTER_KEYS).agg(*_e(*(
        f"CAST(coalesce(sum({x}), 0) AS {kind}) AS {name}" for name, (kind, x) in QUARTER_SUMS.items())))


def changed_quarter_sums(sums: DataFrame, gone: DataFrame, come: DataFrame) -> DataFrame:
    """Sums once some features are gone and others have come; quarters without admissions are dropped."""
    less = hospital_quarter_sums(gone).selectExpr(*HOSPITAL_QUARTER_KEYS, *(f"-{name} AS {name}" for name in QUARTER_SUMS))
    return (sums.unionByName(less).unionByName(hospital_quarter_sums(come)).groupBy(*HOSPITAL_QUARTER_KEYS)
            .agg(*_e(*(f"CAST(sum({name}) AS {kind}) AS {name}" for name, (kind, _) in QUARTER_SUMS.items())))
            .where("admissions > 0"))


def _mean_of(name: str, scale: int, kind: str) -> str:
    return ratio_sql(name, f"CAST({name}_n AS DECIMAL(19,0))", scale, kind)


def readmission_mart(sums: DataFrame, baseline: str = "june") -> DataFrame:
    """The readmission mart from its sums per hospital and quarter (see ``mart_readmission_analysis``)."""
    if baseline not in ("june", "year"):
        raise ValueError(f"baseline must be 'june' or 'year', not {baseline!r}")
    hits = "month_hits" if baseline == "june" else "hits"
    # The yearly totals come from a window over the hospital-quarter rows of
    # the same year, so the features are aggregated once.
    national = rate_pct_sql(f"sum({hits}) OVER (PARTITION BY admit_year)", f"sum({hits}_n) OVER (PARTITION BY admit_year)")
    out = sums.selectExpr(
        *HOSPITAL_QUARTER_KEYS,
        "admissions AS total_admissions",
        "CASE WHEN hits_n > 0 THEN hits END AS readmissions",
        f"{rate_pct_sql('hits', 'hits_n')} AS readmission_rate_pct",
        f"{_mean_of('los_days', 2, 'decimal(10,2)')} AS avg_los_days",
        f"{_mean_of('charges', 2, 'decimal(14,2)')} AS avg_charges",
        f"{_mean_of('score', 2, 'decimal(6,2)')} AS avg_risk_score",
        "high AS high_risk_patients", "medium AS medium_risk_patients", "low AS low_risk_patients",
        f"{_mean_of('comorbidities', 2, 'decimal(8,2)')} AS avg_comorbidities",
        "CASE WHEN icu_stays_n > 0 THEN icu_stays END AS icu_admissions",
        f"{_mean_of('icu_hours', 1, 'decimal(8,1)')} AS avg_icu_hours",
        f"{national} AS national_avg_readmission_rate")
    return out.selectExpr(
        *READMISSION_MART_COLUMNS[:-1],
        "CAST(readmission_rate_pct - national_avg_readmission_rate AS DECIMAL(8,2)) AS vs_national_avg")


def mart_readmission_analysis(features: DataFrame, baseline: str = "june") -> DataFrame:
    """Hospital-quarter readmission mart with a national baseline per year.

    ``baseline='june'`` compares against the rate of all admissions in June
    of the same year (NULL for a year without June admissions);
    ``baseline='year'`` against the whole year's rate.
    """
    return readmission_mart(hospital_quarter_sums(features), baseline)


def diagnosis_summary(features: DataFrame) -> DataFrame:
    """Per primary diagnosis, description and admit year: volumes, rate, stay and charges."""
    return features.groupBy("primary_diagnosis_code", "primary_diagnosis_desc", "admit_year").agg(*_e(
        *READMISSION_MEASURES,
        f"{exact_mean_sql('los_days', 2, 'decimal(10,2)')} AS avg_los_days",
        f"{exact_mean_sql('total_charges', 2, 'decimal(14,2)')} AS avg_charges",
    ))


def monthly_readmissions(features: DataFrame) -> DataFrame:
    """National admissions, readmissions, rate and mean charges per calendar month."""
    return features.groupBy("admit_year", "admit_month_key").agg(*_e(
        *READMISSION_MEASURES,
        f"{exact_mean_sql('total_charges', 2, 'decimal(14,2)')} AS avg_charges",
    ))


def monthly_trend(features: DataFrame, year: int = 2022) -> DataFrame:
    """``monthly_readmissions`` for one year.

    The year is also stated as a date range so the filter reaches the Parquet
    scan of admissions (row groups outside the year are skipped); history
    counts are computed from the unfiltered admissions, so they still see
    earlier years.
    """
    y = int(year)
    return monthly_readmissions(features.filter(
        f"admit_year = {y} AND admit_date >= DATE'{y:04d}-01-01' AND admit_date < DATE'{y + 1:04d}-01-01'"))


def hospital_quarter_tiers(features: DataFrame) -> DataFrame:
    """Admissions per risk tier per hospital and quarter; tiers add up to the total."""
    return features.groupBy("hospital_id", "admit_year", "admit_quarter").agg(*_e(
        "count(1) AS total_admissions",
        "count_if(risk_tier = 'Low') AS low",
        "count_if(risk_tier = 'Medium') AS medium",
        "count_if(risk_tier = 'High') AS high",
    ))


# ---------------------------------------------------------------- cost mart

COST_MART_COLUMNS = [
    "hospital_id", "hospital_name", "state", "hospital_type", "hospital_size", "teaching_flag",
    "drg_code", "drg_description", "year", "total_discharges", "avg_covered_charges",
    "avg_total_payments", "avg_medicare_payments", "medicare_payment_ratio", "cost_payment_gap",
    "volume_tier", "national_avg_charges", "national_avg_payments", "national_avg_medicare",
    "charge_vs_national", "charge_pct_vs_national", "cost_efficiency_flag",
    "write_off_per_discharge", "total_write_off_estimate",
]


def drg_benchmarks(costs: DataFrame) -> DataFrame:
    """National benchmarks per DRG code, description and year (unweighted means)."""
    return costs.groupBy("drg_code", "drg_description", "year").agg(*_e(
        f"{exact_mean_sql('avg_covered_charges', 2, 'decimal(14,2)')} AS national_avg_charges",
        f"{exact_mean_sql('avg_total_payments', 2, 'decimal(14,2)')} AS national_avg_payments",
        f"{exact_mean_sql('avg_medicare_payments', 2, 'decimal(14,2)')} AS national_avg_medicare",
        "CAST(sum(total_discharges) AS BIGINT) AS national_total_discharges",
    ))


def mart_cost_analysis(costs: DataFrame, hosp: DataFrame, match_description: bool = False) -> DataFrame:
    """Each cleaned cost record against its national DRG-year benchmark.

    By default a record matches every benchmark row of its code and year, so
    a code reported under two descriptions doubles its records (established
    behaviour).  ``match_description=True`` also matches the description
    (NULL matching NULL), giving exactly one row per record with its cost_id.
    """
    bench = drg_benchmarks(costs).selectExpr(
        "drg_code AS _b_code", "drg_description AS _b_desc", "year AS _b_year", "national_avg_charges",
        "national_avg_payments", "national_avg_medicare")
    h = hosp.selectExpr("hospital_id AS _h_id", "hospital_name", "state", "hospital_type", "hospital_size",
                        "teaching_flag")
    c = costs.join(h, costs.hospital_id == h._h_id, "left")
    cond = (c.drg_code == bench._b_code) & (c.year == bench._b_year)
    if match_description:
        cond = cond & c.drg_description.eqNullSafe(bench._b_desc)
    j = c.join(bench, cond, "left")
    vs = "CAST(avg_covered_charges - national_avg_charges AS DECIMAL(15,2))"
    write_off = "CAST(avg_covered_charges - avg_total_payments AS DECIMAL(15,2))"
    measures = {
        "charge_vs_national": vs,
        "charge_pct_vs_national": ratio_sql(f"{vs} * 100", "national_avg_charges", 2, "decimal(20,2)"),
        "cost_efficiency_flag": cost_efficiency_flag_sql("avg_covered_charges", "national_avg_charges"),
        "write_off_per_discharge": write_off,
        "total_write_off_estimate": f"CAST({write_off} * total_discharges AS DECIMAL(25,2))",
    }
    cols = (["cost_id"] if match_description else []) + COST_MART_COLUMNS
    return j.selectExpr(*[f"{measures[c_]} AS {c_}" if c_ in measures else c_ for c_ in cols])


# ------------------------------------------------------------- patient mart

# High utiliser: at least this many admissions, or at least these lifetime charges.
UTILISER_ADMISSIONS = 5
UTILISER_CHARGES = 100000

PATIENT_KEYS = [
    "patient_id", "age", "age_group", "gender", "race", "insurance_type", "medicare_eligible",
    "patient_state",
]


# What the patient mart adds up or compares: the function that combines values,
# the type of the result and what an admission contributes.  ``_n`` counts the
# values of a mean.
PATIENT_MEASURES = {
    "admissions": ("sum", "bigint", "1"),
    "first_date": ("min", "date", "admit_date"),
    "last_date": ("max", "date", "admit_date"),
    "hits": ("sum", "bigint", "CAST(readmitted_30_days AS INT)"),
    "hits_n": ("sum", "bigint", _given("readmitted_30_days")),
    "los_days": ("sum", "bigint", "los_days"),
    "los_days_n": ("sum", "bigint", _given("los_days")),
    "charges": ("sum", "decimal(22,2)", "total_charges"),
    "charges_n": ("sum", "bigint", _given("total_charges")),
    "icu_stays": ("sum", "bigint", "CAST(had_icu_stay AS INT)"),
    "icu_hours": ("sum", "bigint", "icu_hours"),
    "comorbidities": ("sum", "bigint", "comorbidity_count"),
    "comorbidities_n": ("sum", "bigint", _given("comorbidity_count")),
    "most_comorbidities": ("max", "bigint", "comorbidity_count"),
    "score": ("sum", "decimal(15,1)", "readmission_risk_score"),
    "score_n": ("sum", "bigint", _given("readmission_risk_score")),
    "peak_score": ("max", "decimal(5,1)", "readmission_risk_score"),
}

# The features that the readmission and patient marts read; jobs that store
# features for both need no others.
MART_FEATURES = [
    *HOSPITAL_QUARTER_KEYS, *PATIENT_KEYS, "admit_date", "admit_month", "primary_diagnosis_code", "readmitted_30_days",
    "los_days", "total_charges", "icu_hours", "had_icu_stay", "comorbidity_count", "readmission_risk_score", "risk_tier",
]


def mart_patient_summary(features: DataFrame) -> DataFrame:
    """Lifetime utilisation, readmission and risk per patient.

    Admissions whose patient is unknown pool into one NULL patient row.
    ``high_utiliser`` is five or more admissions or lifetime charges of at
    least 100,000 (three-valued: NULL when fewer admissions and no charges).

    Admissions are added up per patient and diagnosis code first, then per
    patient.  That also gives the most common code (the smallest in a tie)
    without holding all codes of a patient, or of the pooled row, in memory.
    """
    by_code = features.groupBy(*PATIENT_KEYS, "primary_diagnosis_code").agg(*_e(*(
        f"CAST({fold}({x}) AS {kind}) AS {name}" for name, (fold, kind, x) in PATIENT_MEASURES.items())))
    agg = by_code.groupBy(*PATIENT_KEYS).agg(*_e(
        *(f"CAST({fold}({name}) AS {kind}) AS {name}" for name, (fold, kind, _) in PATIENT_MEASURES.items()),
        "min_by(primary_diagnosis_code, struct(-admissions, primary_diagnosis_code)) "
        "FILTER (WHERE primary_diagnosis_code IS NOT NULL) AS most_common_diagnosis"))
    return agg.selectExpr(
        *PATIENT_KEYS,
        "admissions AS total_admissions",
        "first_date AS first_admission_date",
        "last_date AS last_admission_date",
        "datediff(last_date, first_date) AS days_in_system",
        "hits AS total_readmissions",
        f"{rate_pct_sql('hits', 'hits_n')} AS personal_readmission_rate_pct",
        f"{_mean_of('los_days', 2, 'decimal(10,2)')} AS avg_los",
        "los_days AS total_inpatient_days",
        f"{_mean_of('charges', 2, 'decimal(14,2)')} AS avg_charge_per_visit",
        "charges AS total_lifetime_charges",
        "icu_stays AS icu_visits",
        "icu_hours AS total_icu_hours",
        f"{_mean_of('comorbidities', 2, 'decimal(8,2)')} AS avg_comorbidity_count",
        "most_comorbidities AS max_comorbidity_count",
        f"{_mean_of('score', 2, 'decimal(6,2)')} AS avg_risk_score",
        "peak_score AS peak_risk_score",
        "most_common_diagnosis",
        f"admissions >= {UTILISER_ADMISSIONS} OR charges >= {UTILISER_CHARGES} AS high_utiliser",
    )
