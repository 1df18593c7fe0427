"""Hand-worked edge cases of the cleaners, buckets, scores and marts (small made-up rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carelake.functions import age_group, hospital_size, icd_chapter, los_bucket, rate_pct, title_case, volume_tier
from carelake.operators import marts, staging
from carelake.operators.features import readmission_features
from carelake.schemas import ADMISSIONS, DIAGNOSES, HOSPITALS, PATIENTS


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_title_case_runs(spark):
    df = _one_col(spark, ["SELF-pay", "SNF", "home HEALTH", "home-health", "", None, "Medicare "], "string")
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == ["Self-Pay", "Snf", "Home Health", "Home-Health", "", None, "Medicare "]


def test_bucket_edges(spark):
    beds = [r[0] for r in _one_col(spark, [99, 100, 299, 300, 599, 600, None], "int").select(hospital_size("v")).collect()]
    assert beds == ["Small", "Medium", "Medium", "Large", "Large", "Extra-Large", "Extra-Large"]
    ages = [r[0] for r in _one_col(spark, [17, 18, 44, 45, 64, 65, 74, 75], "int").select(age_group("v")).collect()]
    assert ages == ["Pediatric", "Adult", "Adult", "Middle-Aged", "Middle-Aged", "Senior", "Senior", "Elderly"]
    stays = [r[0] for r in _one_col(spark, [1, 2, 3, 4, 7, 8, 14, 15, None], "int").select(los_bucket("v")).collect()]
    assert stays == ["0-1 days", "2-3 days", "2-3 days", "4-7 days", "4-7 days", "8-14 days", "8-14 days",
                     "15+ days", "15+ days"]
    vol = [r[0] for r in _one_col(spark, [49, 50, 199, 200, None], "int").select(volume_tier("v")).collect()]
    assert vol == ["Low Volume", "Mid Volume", "Mid Volume", "High Volume", "High Volume"]


def test_chapters(spark):
    df = _one_col(spark, [" i50.9 ", "B20", "U07.1"], "string")
    got = [r[0] for r in df.select(icd_chapter("upper(trim(v))")).collect()]
    assert got == ["Circulatory System", "Infectious & Parasitic", "Other"]


def test_rate_rounds_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (0, 0)], "h bigint, n bigint")
    got = [r[0] for r in df.select(rate_pct(F.col("h"), F.col("n"))).collect()]
    assert got == [Decimal("14.38"), Decimal("12.50"), None]


def _hospitals(spark):
    return spark.createDataFrame([("H1", "General", "ma", "Town", 250, "Acute Care", True, None)], HOSPITALS)


def _patients(spark):
    return spark.createDataFrame([
        ("P1", 70, "F", "white", "medicare", "01001", "MA", None),
        ("P2", 40, "m", "BLACK", "SELF-pay", "02002", "MA", None),
        ("P3", 121, "F", "x", "y", "03003", "MA", None),      # impossible age: dropped
    ], PATIENTS)


def _adm(aid, pid, d, los=3, flag=False, disp="Home", icu=0, charges="1000.00"):
    return (aid, pid, "H1", d, d + dt.timedelta(days=los or 0), "Emergency", " i50.9 ", "Heart failure", los, flag,
            disp, Decimal(charges) if charges is not None else None, icu, None)


def test_same_day_fanout_and_sequence(spark):
    d1, d2 = dt.date(2022, 1, 1), dt.date(2022, 2, 1)
    adm = spark.createDataFrame([_adm("A1", "P1", d1), _adm("A2", "P1", d2), _adm("A3", "P1", d2)], ADMISSIONS)
    dx = spark.createDataFrame([], DIAGNOSES)
    base = staging.clean_admissions(adm)
    from carelake.operators.features import patient_admissions
    pa = patient_admissions(base, staging.clean_patients(_patients(spark)), staging.clean_hospitals(_hospitals(spark)))
    fan = readmission_features(pa, staging.clean_diagnoses(dx), same_day="fanout")
    assert sorted(r["prior_admission_count"] for r in fan.collect()) == [0, 1, 1, 2, 2]
    seq = readmission_features(pa, staging.clean_diagnoses(dx), same_day="sequence")
    assert sorted((r["admission_id"], r["prior_admission_count"]) for r in seq.collect()) == [
        ("A1", 0), ("A2", 1), ("A3", 2)]


def test_score_tier_and_null_stay(spark):
    d = dt.date(2022, 3, 1)
    adm = spark.createDataFrame([
        _adm("A1", "P1", d, los=10, disp="SNF", icu=5),
        _adm("A2", "P2", d, los=None),
        _adm("A3", "P9", d, los=2),   # unknown patient: kept with NULL patient columns
    ], ADMISSIONS)
    dx = spark.createDataFrame([(f"D{i}", "A1", "I10", None, 2, "Secondary", None) for i in range(4)], DIAGNOSES)
    from carelake.operators.features import patient_admissions
    pa = patient_admissions(staging.clean_admissions(adm), staging.clean_patients(_patients(spark)),
                            staging.clean_hospitals(_hospitals(spark)))
    rows = {r["admission_id"]: r for r in readmission_features(pa, staging.clean_diagnoses(dx)).collect()}
    # core = 4*4 + 0 + 1.5*10 + 10 + 8 = 49 -> Medium; score adds 5 (long stay) + 6 (SNF) = 60.0
    assert rows["A1"]["readmission_risk_score"] == Decimal("60.0") and rows["A1"]["risk_tier"] == "Medium"
    assert rows["A2"]["readmission_risk_score"] == Decimal("100.0") and rows["A2"]["risk_tier"] == "High"
    assert rows["A3"]["patient_id"] is None and rows["A3"]["prior_admission_count"] == 0


def test_no_june_baseline_is_null_and_no_icu(spark):
    adm = spark.createDataFrame([_adm("A1", "P1", dt.date(2023, 1, 5), flag=True),
                                 _adm("A2", "P2", dt.date(2023, 1, 9))], ADMISSIONS)
    from carelake.operators.features import patient_admissions
    pa = patient_admissions(staging.clean_admissions(adm), staging.clean_patients(_patients(spark)),
                            staging.clean_hospitals(_hospitals(spark)))
    feats = readmission_features(pa, staging.clean_diagnoses(spark.createDataFrame([], DIAGNOSES)))
    row = marts.mart_readmission_analysis(feats).collect()[0]
    assert row["national_avg_readmission_rate"] is None and row["vs_national_avg"] is None
    assert row["icu_admissions"] == 0 and row["avg_icu_hours"] is None
    assert row["readmission_rate_pct"] == Decimal("50.00")
    year = marts.mart_readmission_analysis(feats, baseline="year").collect()[0]
    assert year["national_avg_readmission_rate"] == Decimal("50.00")


def test_high_utiliser_three_valued(spark):
    rows = []
    for i, charge in enumerate(["25000.00", "25000.00", "25000.00", "24999.99"]):
        rows.append(_adm(f"A{i}", "P1", dt.date(2022, 1, 1 + i), charges=charge))
    for i in range(4):
        rows.append(_adm(f"B{i}", "P2", dt.date(2022, 1, 1 + i), charges=None))
    adm = spark.createDataFrame(rows, ADMISSIONS)
    from carelake.operators.features import patient_admissions
    pa = patient_admissions(staging.clean_admissions(adm), staging.clean_patients(_patients(spark)),
                            staging.clean_hospitals(_hospitals(spark)))
    feats = readmission_features(pa, staging.clean_diagnoses(spark.createDataFrame([], DIAGNOSES)))
    got = {r["patient_id"]: r["high_utiliser"] for r in marts.mart_patient_summary(feats).collect()}
    assert got == {"P1": False, "P2": None}


def test_mode_ties_to_smallest(spark):
    rows = [_adm("A1", "P1", dt.date(2022, 1, 1)), _adm("A2", "P1", dt.date(2022, 1, 2))]
    adm = spark.createDataFrame(rows, ADMISSIONS).withColumn(
        "primary_diagnosis_code", F.when(F.col("admission_id") == "A1", "J18.9").otherwise("A41.9"))
    from carelake.operators.features import patient_admissions
    pa = patient_admissions(staging.clean_admissions(adm), staging.clean_patients(_patients(spark)),
                            staging.clean_hospitals(_hospitals(spark)))
    feats = readmission_features(pa, staging.clean_diagnoses(spark.createDataFrame([], DIAGNOSES)))
    assert marts.mart_patient_summary(feats).collect()[0]["most_common_diagnosis"] == "A41.9"


def test_cost_outlier_edges_and_two_descriptions(spark):
    from carelake.schemas import MEDICARE_COSTS
    costs = spark.createDataFrame([
        ("C1", "H1", "470", "Joint A", 10, Decimal("125.00"), Decimal("50.00"), Decimal("40.00"), 2022, None),
        ("C2", "H1", "470", "Joint A", 10, Decimal("75.00"), Decimal("50.00"), Decimal("40.00"), 2022, None),
        ("C3", "H1", "470", "Joint B", 10, Decimal("100.00"), Decimal("50.00"), Decimal("40.00"), 2022, None),
    ], MEDICARE_COSTS)
    clean = staging.clean_costs(costs)
    m2 = marts.mart_cost_analysis(clean, staging.clean_hospitals(_hospitals(spark)))
    assert m2.count() == 6
    matched = marts.mart_cost_analysis(clean, staging.clean_hospitals(_hospitals(spark)), match_description=True)
    flags = {r["cost_id"]: (r["national_avg_charges"], r["cost_efficiency_flag"]) for r in matched.collect()}
    assert flags["C1"] == (Decimal("100.00"), "Within Benchmark")
    assert flags["C2"] == (Decimal("100.00"), "Within Benchmark")


def test_tier_edges(spark):
    # core = 1.5 * los for these made-up stays (no diagnoses, no ICU, under 65)
    d = dt.date(2022, 5, 1)
    rows = [_adm(f"A{los}", "P2", d + dt.timedelta(days=i), los=los) for i, los in enumerate([13, 33])]
    adm = spark.createDataFrame(rows, ADMISSIONS)
    dx = spark.createDataFrame([(f"D{i}", "A33", "I10", None, 2, "Secondary", None) for i in range(0)], DIAGNOSES)
    from carelake.operators.features import patient_admissions
    pa = patient_admissions(staging.clean_admissions(adm), staging.clean_patients(_patients(spark)),
                            staging.clean_hospitals(_hospitals(spark)))
    tiers = {r["admission_id"]: (r["prior_admission_count"], r["risk_tier"])
             for r in readmission_features(pa, staging.clean_diagnoses(dx), same_day="sequence").collect()}
    # A13: core 19.5 -> Low; A33: core 49.5 + 3 * 1 prior = 52.5 -> High
    assert tiers == {"A13": (0, "Low"), "A33": (1, "High")}


def test_substring_filters_keep_wildcards(spark):
    from carelake.operators import analytics
    m3 = spark.createDataFrame(
        [("P1", 70, "Elderly", "F", "White", "Va", 2, 0, Decimal("0.00"), Decimal("3.00"), Decimal("10.00"),
          Decimal("20.00"), True),
         ("P2", 40, "Adult", "M", "Black", "Private", 1, 0, Decimal("0.00"), Decimal("3.00"), Decimal("10.00"),
          Decimal("30.00"), None),
         ("P3", 50, "Middle-Aged", "F", "Asian", "Medicare", 1, 0, Decimal("0.00"), Decimal("3.00"),
          Decimal("10.00"), Decimal("40.00"), False)],
        "patient_id string, age int, age_group string, gender string, race string, insurance_type string, "
        "total_admissions bigint, total_readmissions bigint, personal_readmission_rate_pct decimal(7,2), "
        "avg_los decimal(10,2), total_lifetime_charges decimal(22,2), avg_risk_score decimal(6,2), "
        "high_utiliser boolean")
    got = [r["patient_id"] for r in analytics.patient_risk_list(m3, insurance="VA").collect()]
    assert got == ["P2", "P1"]
    assert [r["patient_id"] for r in analytics.patient_risk_list(m3, high_utiliser=False).collect()] == ["P3"]


def test_parameterised_filters_run(spark):
    from carelake.plans import jobs
    from support_data import data_dir
    folder = data_dir("sf0.001")
    rates = jobs.readmission_rates(spark, folder, state="ma", year=2023, hospital_type="acute", min_rate=1.0, limit=5)
    assert all(r["hospital_state"] == "MA" and r["admit_year"] == 2023 for r in rates.collect())
    costs = jobs.cost_records(spark, folder, state="ma", flag="outlier", limit=5).collect()
    assert all("Outlier" in r["cost_efficiency_flag"] for r in costs)
