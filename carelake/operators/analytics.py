"""Parameterised questions on the marts and the features.

Filters are Column predicates with literal values (never pasted into SQL
text); empty text or a zero year means "no filter".  Top lists sort with
explicit NULL placement and break ties on the grain keys so results are
stable, and plan as a single TakeOrderedAndProject (a per-task top-k plus
a final merge) rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import exact_mean, rate_pct
from carelake.operators.marts import HOSPITAL_QUARTER_KEYS


def _check_limit(limit: int, high: int) -> int:
    if not isinstance(limit, int) or not 1 <= limit <= high:
        raise ValueError(f"limit must be an integer from 1 to {high}, got {limit!r}")
    return limit


def contains_text(col: str, text: str):
    """Case-insensitive substring match; % and _ in ``text`` act as wildcards."""
    return F.col(col).ilike(f"%{text}%")


def readmission_rates(m1: DataFrame, state: str = "", year: int = 0, hospital_type: str = "",
                      min_rate: float = 0.0, limit: int = 100) -> DataFrame:
    """Highest hospital-quarter readmission rates, optionally filtered."""
    _check_limit(limit, 1000)
    df = m1
    if state:
        df = df.filter(F.col("hospital_state") == state.upper())
    if year:
        df = df.filter(F.col("admit_year") == year)
    if hospital_type:
        df = df.filter(contains_text("hospital_type", hospital_type))
    df = df.filter(F.col("readmission_rate_pct") >= F.lit(min_rate))
    order = [F.col("readmission_rate_pct").desc_nulls_first()] + [F.col(k).asc_nulls_first() for k in HOSPITAL_QUARTER_KEYS]
    return df.orderBy(*order).limit(limit).select(
        "hospital_id", "hospital_name", "hospital_state", "hospital_type", "admit_year",
        "total_admissions", "readmissions", "readmission_rate_pct", "avg_los_days", "avg_charges",
        "avg_risk_score", "high_risk_patients", "icu_admissions", "vs_national_avg")


def readmission_summary(m1: DataFrame, year: int = 0) -> DataFrame:
    """Per admit year: hospitals, admissions, readmissions and rate statistics."""
    df = m1.filter(F.col("admit_year") == year) if year else m1
    rate = F.col("readmission_rate_pct")
    return df.groupBy("admit_year").agg(
        F.count_distinct("hospital_id").alias("hospitals"),
        F.sum("total_admissions").cast("bigint").alias("total_admissions"),
        F.sum("readmissions").cast("bigint").alias("total_readmissions"),
        exact_mean(rate, 2, "decimal(7,2)").alias("avg_readmission_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        exact_mean("avg_charges", 2, "decimal(14,2)").alias("avg_charges_per_admission"),
    ).orderBy(F.col("admit_year").asc_nulls_last())


def cost_records(m2: DataFrame, state: str = "", drg_code: str = "", year: int = 0, flag: str = "",
                 limit: int = 100) -> DataFrame:
    """Cost mart rows with the largest total write-off estimate, optionally filtered."""
    _check_limit(limit, 1000)
    df = m2
    if state:
        df = df.filter(F.col("state") == state.upper())
    if drg_code:
        df = df.filter(F.col("drg_code") == drg_code)
    if year:
        df = df.filter(F.col("year") == year)
    if flag:
        df = df.filter(contains_text("cost_efficiency_flag", flag))
    order = [F.col("total_write_off_estimate").desc_nulls_last()] + [
        F.col(k).asc_nulls_first() for k in ("hospital_id", "drg_code", "drg_description", "year")]
    return df.orderBy(*order).limit(limit).select(
        "hospital_id", "hospital_name", "state", "drg_code", "drg_description", "year",
        "total_discharges", "avg_covered_charges", "avg_medicare_payments", "medicare_payment_ratio",
        "cost_payment_gap", "charge_vs_national", "cost_efficiency_flag", "total_write_off_estimate")


def drg_benchmark_summary(m2: DataFrame, year: int = 0) -> DataFrame:
    """Per DRG code, description and year: reporting hospitals, mean charges, payment ratio."""
    df = m2.filter(F.col("year") == year) if year else m2
    return df.groupBy("drg_code", "drg_description", "year").agg(
        F.count_distinct("hospital_id").alias("hospitals_reporting"),
        exact_mean("avg_covered_charges", 2, "decimal(14,2)").alias("national_avg_charges"),
        exact_mean("avg_medicare_payments", 2, "decimal(14,2)").alias("national_avg_medicare"),
        exact_mean("medicare_payment_ratio", 4, "decimal(10,4)").alias("avg_payment_ratio"),
        F.sum("total_discharges").cast("bigint").alias("total_discharges"),
    ).orderBy(F.col("total_discharges").desc_nulls_first(), "drg_code", "drg_description", "year")


def patient_risk_list(m3: DataFrame, age_group: str = "", insurance: str = "",
                      high_utiliser: bool | None = None, min_admissions: int = 1,
                      limit: int = 100) -> DataFrame:
    """Patients with the highest mean risk score, optionally filtered."""
    _check_limit(limit, 1000)
    df = m3.filter(F.col("total_admissions") >= min_admissions)
    if age_group:
        df = df.filter(contains_text("age_group", age_group))
    if insurance:
        df = df.filter(contains_text("insurance_type", insurance))
    if high_utiliser is not None:
        df = df.filter(F.col("high_utiliser") == F.lit(bool(high_utiliser)))
    return df.orderBy(F.col("avg_risk_score").desc_nulls_first(), F.col("patient_id").asc_nulls_first()).limit(
        limit).select(
        "patient_id", "age", "age_group", "gender", "race", "insurance_type", "total_admissions",
        "total_readmissions", "personal_readmission_rate_pct", "avg_los", "total_lifetime_charges",
        "avg_risk_score", "high_utiliser")


def demographics(m3: DataFrame) -> DataFrame:
    """Per demographic cell: patients, mean admissions, rate and risk, high utilisers."""
    return m3.groupBy("age_group", "gender", "race", "insurance_type").agg(
        F.count(F.lit(1)).alias("patients"),
        exact_mean("total_admissions", 2, "decimal(10,2)").alias("avg_admissions"),
        exact_mean("personal_readmission_rate_pct", 2, "decimal(7,2)").alias("avg_readmission_rate"),
        exact_mean("avg_risk_score", 2, "decimal(6,2)").alias("avg_risk_score"),
        F.count_if(F.col("high_utiliser")).alias("high_utilisers"),
    ).orderBy(F.col("patients").desc())


def recent_load_runs(runs: DataFrame, limit: int = 20) -> DataFrame:
    """The most recent load runs, newest first, times as text."""
    _check_limit(limit, 100)
    # Casting a timestamp to text gives 'YYYY-MM-DD HH:MM:SS' plus the
    # fraction only when it is non-zero, trailing zeros removed.
    return runs.orderBy(F.col("run_id").desc()).limit(limit).select(
        "run_id", "dag_id", "status", "rows_loaded",
        F.col("start_time").cast("string").alias("start_time"),
        F.col("end_time").cast("string").alias("end_time"))


def _pooled(df: DataFrame, keys: list[str]) -> DataFrame:
    admissions = F.sum("total_admissions").cast("bigint")
    readmissions = F.sum("readmissions").cast("bigint")
    return df.groupBy(*keys).agg(
        admissions.alias("admissions"),
        readmissions.alias("readmissions"),
        rate_pct(readmissions, admissions).alias("pooled_rate_pct"),
    )


def hospitals_above_rate(m1: DataFrame, state: str = "MA", year: int = 2022, rate: float = 20) -> DataFrame:
    """Hospitals of a state whose pooled yearly readmission rate exceeds ``rate``."""
    df = m1.filter((F.col("hospital_state") == state) & (F.col("admit_year") == year))
    return _pooled(df, ["hospital_id", "hospital_name"]).filter(F.col("pooled_rate_pct") > F.lit(rate))


def teaching_comparison(m1: DataFrame) -> DataFrame:
    """Pooled readmission rate of teaching against non-teaching hospitals."""
    return _pooled(m1, ["teaching_flag"])


def top_drg_write_offs(m2: DataFrame, k: int = 5) -> DataFrame:
    """The k DRG codes with the largest summed write-off estimate."""
    return (m2.groupBy("drg_code")
              .agg(F.sum("total_write_off_estimate").alias("total_write_off"))
              .orderBy(F.col("total_write_off").desc_nulls_last(), F.col("drg_code").asc_nulls_first())
              .limit(k))


def drg_cost_outliers(m2: DataFrame, drg_code: str = "470") -> DataFrame:
    """All high-cost outlier rows of one DRG code."""
    return m2.filter((F.col("drg_code") == drg_code) & (F.col("cost_efficiency_flag") == "High Cost Outlier"))


def heart_failure_charges_by_size(features: DataFrame, icd_prefix: str = "I50") -> DataFrame:
    """Mean charges of admissions whose primary code starts with ``icd_prefix``, per hospital size."""
    return features.filter(F.col("primary_diagnosis_code").startswith(icd_prefix)).groupBy("hospital_size").agg(
        F.count(F.lit(1)).alias("admissions"),
        exact_mean("total_charges", 2, "decimal(14,2)").alias("avg_charges"))


# Discharge labels compared for high-risk patients: skilled nursing and home.
DISPOSITIONS_COMPARED = ("Snf", "Home")


def high_risk_by_disposition(features: DataFrame) -> DataFrame:
    """Distinct high-tier patients per compared disposition (0 when none)."""
    df = features.filter((F.col("risk_tier") == "High")
                         & F.col("discharge_disposition").isin(*DISPOSITIONS_COMPARED))
    counts = df.agg(*[
        F.count_distinct(F.when(F.col("discharge_disposition") == d, F.col("patient_id"))).alias(d)
        for d in DISPOSITIONS_COMPARED])
    pairs = ", ".join(f"'{d}', `{d}`" for d in DISPOSITIONS_COMPARED)
    return counts.selectExpr(f"stack({len(DISPOSITIONS_COMPARED)}, {pairs}) as (discharge_disposition, patients)")


def medicare_icu_share(m3: DataFrame) -> DataFrame:
    """Share of Medicare-eligible patients with at least one ICU stay."""
    df = m3.filter(F.col("medicare_eligible"))
    eligible = F.count(F.lit(1))
    with_icu = F.count_if(F.col("icu_visits") > 0)
    return df.agg(eligible.alias("eligible_patients"), with_icu.alias("with_icu"),
                  rate_pct(with_icu, eligible).alias("icu_share_pct"))
