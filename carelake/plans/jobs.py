"""Named jobs over a store folder.

Each function takes a session and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write
(loads, mart rebuilds, history tables, models) work in a fresh folder under
the session's shared checkpoint folder and return what they wrote, read
back from storage.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import analytics, feed_checks, forecast, marts, models, network, outcomes, planning, quality
from carelake.operators import research, staging
from carelake.operators import features as feat
from carelake.plans import adhoc, incremental, ingest, refresh
from carelake.schemas import RAW_TABLES
from carelake.session import shared_dir, stored
from carelake.sources.feed import feed_typed_lines as _typed_lines
from carelake.sources.runlog import utc_now
from carelake.sources.store import Store
from carelake.sources.tables import Tables

# Setting with the secret behind patient keys; Spark leaves settings with such names out of its logs.
EXTRACT_SECRET = "spark.carelake.extract.secret"


def _t(spark: SparkSession, store: str) -> Tables:
    return Tables(spark, store)


def _raw(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    t = _t(spark, store)
    return {name: t.table(name) for name in RAW_TABLES}


# ------------------------------------------------------------------ staging

def clean_hospitals(spark, store):
    return staging.clean_hospitals(_t(spark, store).hospitals)


def clean_patients(spark, store):
    return staging.clean_patients(_t(spark, store).patients)


def clean_admissions(spark, store):
    return staging.clean_admissions(_t(spark, store).admissions)


def clean_diagnoses(spark, store):
    return staging.clean_diagnoses(_t(spark, store).diagnoses)


def clean_costs(spark, store):
    return staging.clean_costs(_t(spark, store).medicare_costs)


# ----------------------------------------------------------------- features

def patient_admissions(spark, store):
    t = _t(spark, store)
    return feat.patient_admissions_from(t.admissions, t.patients, t.hospitals)


def comorbidity_counts(spark, store):
    return feat.comorbidity_counts(staging.clean_diagnoses(_t(spark, store).diagnoses))


def prior_admission_count(spark, store):
    return feat.prior_admission_count(staging.clean_admissions(_t(spark, store).admissions))


def readmission_features(spark, store):
    t = _t(spark, store)
    return feat.features_from_raw(t.admissions, t.patients, t.hospitals, t.diagnoses, same_day="fanout")


def readmission_features_one_row(spark, store):
    t = _t(spark, store)
    return feat.features_from_raw(t.admissions, t.patients, t.hospitals, t.diagnoses, same_day="sequence")


# -------------------------------------------------------------------- marts

def _costs_hosp(spark, store):
    t = _t(spark, store)
    return staging.clean_costs(t.medicare_costs), staging.clean_hospitals(t.hospitals)


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Fully replace the mart in a job folder and return it read back."""
    st = Store(spark, shared_dir(spark, "marts"))
    refresh.write_mart(st, name, df)
    return refresh.read_mart(spark, st, name, df.schema)


def mart_readmission_analysis(spark, store):
    return _published(spark, "mart_readmission_analysis",
                      marts.mart_readmission_analysis(readmission_features(spark, store)))


def mart_readmission_year_baseline(spark, store):
    return marts.mart_readmission_analysis(readmission_features(spark, store), baseline="year")


def mart_cost_analysis(spark, store):
    return _published(spark, "mart_cost_analysis", marts.mart_cost_analysis(*_costs_hosp(spark, store)))


def mart_cost_matched_description(spark, store):
    return marts.mart_cost_analysis(*_costs_hosp(spark, store), match_description=True)


def mart_patient_summary(spark, store):
    return _published(spark, "mart_patient_summary", marts.mart_patient_summary(readmission_features(spark, store)))


def _m1(spark, store):
    return marts.mart_readmission_analysis(readmission_features(spark, store))


def _m2(spark, store):
    return marts.mart_cost_analysis(*_costs_hosp(spark, store))


def _m3(spark, store):
    return marts.mart_patient_summary(readmission_features(spark, store))


def diagnosis_summary(spark, store):
    return marts.diagnosis_summary(readmission_features(spark, store))


def monthly_readmissions(spark, store):
    return marts.monthly_readmissions(readmission_features(spark, store))


def monthly_trend(spark, store, year: int = 2022):
    return marts.monthly_trend(readmission_features(spark, store), year)


def drg_benchmarks(spark, store):
    return marts.drg_benchmarks(staging.clean_costs(_t(spark, store).medicare_costs))


def hospital_quarter_tiers(spark, store):
    return marts.hospital_quarter_tiers(readmission_features(spark, store))


# ---------------------------------------------------------------- analytics

def readmission_rates(spark, store, **params):
    return analytics.readmission_rates(_m1(spark, store), **params)


def readmission_summary(spark, store, year: int = 0):
    return analytics.readmission_summary(_m1(spark, store), year)


def cost_records(spark, store, **params):
    return analytics.cost_records(_m2(spark, store), **params)


def drg_benchmark_summary(spark, store, year: int = 0):
    return analytics.drg_benchmark_summary(_m2(spark, store), year)


def patient_risk_list(spark, store, **params):
    return analytics.patient_risk_list(_m3(spark, store), **params)


def demographics(spark, store):
    return analytics.demographics(_m3(spark, store))


def recent_load_runs(spark, store, limit: int = 20):
    return analytics.recent_load_runs(_t(spark, store).load_runs, limit)


def hospitals_above_rate(spark, store, state: str = "MA", year: int = 2022, rate: float = 20):
    return analytics.hospitals_above_rate(_m1(spark, store), state, year, rate)


def top_drg_write_offs(spark, store, k: int = 5):
    return analytics.top_drg_write_offs(_m2(spark, store), k)


def heart_failure_charges_by_size(spark, store, icd_prefix: str = "I50"):
    return analytics.heart_failure_charges_by_size(readmission_features(spark, store), icd_prefix)


def high_risk_by_disposition(spark, store):
    return analytics.high_risk_by_disposition(readmission_features(spark, store))


def teaching_comparison(spark, store):
    return analytics.teaching_comparison(_m1(spark, store))


def drg_cost_outliers(spark, store, drg_code: str = "470"):
    return analytics.drg_cost_outliers(_m2(spark, store), drg_code)


def medicare_icu_share(spark, store):
    return analytics.medicare_icu_share(_m3(spark, store))


# Example question over the marts: pooled readmission rate per hospital state and year.
EXAMPLE_MART_SQL = """
SELECT hospital_state, admit_year, SUM(total_admissions) AS admissions,
       SUM(readmissions) AS readmissions
FROM mart_readmission_analysis
GROUP BY hospital_state, admit_year
ORDER BY admissions DESC, hospital_state, admit_year
"""


def adhoc_mart_sql(spark, store, sql: str = EXAMPLE_MART_SQL, max_rows: int = adhoc.DEFAULT_MAX_ROWS):
    st = Store(spark, shared_dir(spark, "adhoc"), seed=store)
    for name, df in refresh.build_marts(st, refresh.store_features(st)).items():
        refresh.write_mart(st, name, df)
    paths = {name: refresh.mart_path(st, name) for name in refresh.MART_NAMES}
    return adhoc.query_marts(spark, paths, sql, max_rows)


# ------------------------------------------------------------------ quality

def row_count_gate(spark, store):
    return quality.row_count_gate(_raw(spark, store))


def null_key_check(spark, store):
    return quality.null_key_check(_raw(spark, store))


def duplicate_key_check(spark, store):
    return quality.duplicate_key_check(_raw(spark, store))


def orphan_reference_check(spark, store):
    return quality.orphan_reference_check(_raw(spark, store))


def _m1_m3(spark, store):
    feats = stored(readmission_features(spark, store).select(marts.MART_FEATURES), "features")
    return marts.mart_readmission_analysis(feats), marts.mart_patient_summary(feats)


def value_range_check(spark, store):
    m1, m3 = _m1_m3(spark, store)
    return quality.value_range_check(_t(spark, store).patients, m1, m3)


def domain_length_check(spark, store):
    return quality.domain_length_check(_raw(spark, store))


def quality_report(spark, store):
    m1, m3 = _m1_m3(spark, store)
    return quality.quality_report(_raw(spark, store), m1, _m2(spark, store), m3)


# ----------------------------------------------------------------- outcomes

def _adm(spark, store):
    return staging.clean_admissions(_t(spark, store).admissions)


def _dx(spark, store):
    return staging.clean_diagnoses(_t(spark, store).diagnoses)


def risk_tier_outcomes(spark, store):
    return outcomes.risk_tier_outcomes(readmission_features_one_row(spark, store))


def disposition_outcomes(spark, store):
    return outcomes.disposition_outcomes(_adm(spark, store))


def late_loaded_admissions(spark, store):
    return outcomes.late_loaded_admissions(_t(spark, store).admissions)


def diagnosis_code_outcomes(spark, store):
    return outcomes.diagnosis_code_outcomes(_dx(spark, store), _adm(spark, store))


def repeated_diagnosis_codes(spark, store):
    return outcomes.repeated_diagnosis_codes(_dx(spark, store))


def readmission_by_stay_bucket(spark, store):
    return outcomes.readmission_by_stay_bucket(_adm(spark, store))


def readmission_by_chapter(spark, store):
    return outcomes.readmission_by_chapter(_dx(spark, store), _adm(spark, store))


def top_diagnosis_pairs(spark, store, k: int = 100):
    return outcomes.top_diagnosis_pairs(_dx(spark, store), k)


def readmission_gap_days(spark, store):
    return outcomes.readmission_gap_days(_adm(spark, store)).select(
        "admission_id", "patient_id", "next_admission_id", "gap_days", "within_30")


def readmission_flag_agreement(spark, store):
    return outcomes.readmission_flag_agreement(_adm(spark, store))


def stay_length_mismatches(spark, store):
    return outcomes.stay_length_mismatches(_t(spark, store).admissions)


def hospital_rank_in_state(spark, store, min_admissions: int = 30):
    return outcomes.hospital_rank_in_state(readmission_features_one_row(spark, store), min_admissions)


def hospital_yoy_readmission_change(spark, store):
    return outcomes.hospital_yoy_readmission_change(readmission_features_one_row(spark, store))


def rolling_90_day_readmissions(spark, store):
    return outcomes.rolling_90_day_readmissions(_adm(spark, store))


def admissions_cube(spark, store):
    return outcomes.admissions_cube(readmission_features_one_row(spark, store))


def drg_charge_percentile(spark, store):
    return outcomes.drg_charge_percentile(staging.clean_costs(_t(spark, store).medicare_costs))


def payer_mix_by_hospital(spark, store):
    return outcomes.payer_mix_by_hospital(patient_admissions(spark, store))


def out_of_state_admissions(spark, store):
    return outcomes.out_of_state_admissions(patient_admissions(spark, store))


def approx_distinct_patients(spark, store):
    return outcomes.approx_distinct_patients(_adm(spark, store))


def approx_charge_quantiles(spark, store):
    return outcomes.approx_charge_quantiles(_adm(spark, store))


def approx_top_diagnoses(spark, store, k: int = 20):
    return outcomes.approx_top_diagnoses(_dx(spark, store), k)


def readmission_episodes(spark, store):
    return outcomes.readmission_episodes(_adm(spark, store))


def hospital_year_scorecard(spark, store):
    return outcomes.hospital_year_scorecard(readmission_features_one_row(spark, store),
                                            mart_cost_matched_description(spark, store))


def risk_score_auc(spark, store):
    return outcomes.risk_score_auc(readmission_features_one_row(spark, store))


def risk_score_calibration(spark, store):
    return outcomes.risk_score_calibration(readmission_features_one_row(spark, store))


def readmission_rate_interval(spark, store):
    return outcomes.readmission_rate_interval(readmission_features_one_row(spark, store))


# --------------------------------------------------------------------- feed

def feed_typed_lines(spark, store):
    return _typed_lines(_t(spark, store).admission_feed)


def feed_line_problems(spark, store):
    t = _t(spark, store)
    return feed_checks.feed_line_problems(t.admission_feed, t.hospitals, t.patients)


def late_feed_lines(spark, store):
    return feed_checks.late_feed_lines(_t(spark, store).admission_feed)


def feed_drift_report(spark, store):
    t = _t(spark, store)
    return feed_checks.feed_drift_report(t.admissions, t.admission_feed)


def ingest_change_summary(spark, store):
    t = _t(spark, store)
    return feed_checks.ingest_change_summary(t.admissions, t.admission_feed)


def admission_version_history(spark, store):
    t = _t(spark, store)
    history = feed_checks.admission_version_history(t.admissions, t.admission_feed)
    path = shared_dir(spark, "admission_history")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*feed_checks.HISTORY_COLUMNS)


def _load(spark, store):
    st = Store(spark, shared_dir(spark, "store"), seed=store)
    result = ingest.load_admission_feed(st, _t(spark, store).admission_feed)
    return st, result


def ingest_admission_feed(spark, store):
    st, result = _load(spark, store)
    if result.status != "success":
        raise RuntimeError(result.error)
    return st.read("admissions")


def load_run_record(spark, store):
    _, result = _load(spark, store)
    return result.run


def _feeds(spark, store) -> dict[str, DataFrame]:
    t = _t(spark, store)
    feeds = {name: t.table(name) for name in RAW_TABLES}
    feeds["admissions"] = t.admission_feed
    return feeds


def ingest_all_feeds(spark, store):
    st = Store(spark, shared_dir(spark, "store"), seed=store)
    return ingest.ingest_all(st, _feeds(spark, store))


def rebuild_marts(spark, store):
    st = Store(spark, shared_dir(spark, "store"), seed=store)
    return refresh.rebuild_marts(spark, st)


def incremental_mart_refresh(spark, store):
    """Load the admissions feed and bring the stored marts up to date; the patient summaries that changed, as a table."""
    kept = incremental.MaintainedMarts(Store(spark, shared_dir(spark, "store"), seed=store))
    kept.build()
    changes = incremental.refresh_after_feed(kept, _t(spark, store).admission_feed)
    path = shared_dir(spark, "changed_patients")
    changes.write.parquet(path)
    return spark.read.schema(changes.schema).parquet(path)


def daily_refresh(spark, store):
    st = Store(spark, shared_dir(spark, "store"), seed=store)
    # The report is the result here, so a failed assertion doesn't raise.
    return refresh.daily_refresh(spark, st, _feeds(spark, store), strict=False)


# ------------------------------------------------------- networks and models

def hospital_sharing_components(spark, store):
    return network.hospital_sharing_components(_adm(spark, store))


def hospital_transfer_rank(spark, store):
    return network.hospital_transfer_rank(_adm(spark, store))


def _save_metrics(spark, path: str, metrics: dict) -> None:
    rows = [(k, float(v) if v is not None else None) for k, v in metrics.items()]
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.mode("overwrite").parquet(path)


def readmission_risk_model(spark, store):
    """Train, save and apply the readmission model; test AUC is saved beside the rule score's."""
    work = shared_dir(spark, "readmission_model")
    _, scored, metrics = models.fit_readmission_model(
        readmission_features_one_row(spark, store), _dx(spark, store), f"{work}/model")
    _save_metrics(spark, f"{work}/metrics", metrics)
    scored.write.mode("overwrite").parquet(f"{work}/scores")
    return spark.read.parquet(f"{work}/scores")


def length_of_stay_model(spark, store):
    """Train, save and apply the length-of-stay model; test error is saved beside the baseline's."""
    work = shared_dir(spark, "los_model")
    _, scored, metrics = models.fit_los_model(readmission_features_one_row(spark, store), f"{work}/model")
    _save_metrics(spark, f"{work}/metrics", metrics)
    scored.write.mode("overwrite").parquet(f"{work}/predictions")
    return spark.read.parquet(f"{work}/predictions")


def hospital_cost_clusters(spark, store, k: int = 5):
    return models.hospital_cost_clusters(mart_cost_matched_description(spark, store), k)


def readmission_by_insurance(spark, store):
    return outcomes.readmission_by_insurance(readmission_features_one_row(spark, store))


def hospital_excess_readmission_ratio(spark, store):
    """Observed/expected readmissions per hospital-year, expected from the learned model."""
    work = shared_dir(spark, "excess_ratio")
    feats = stored(readmission_features_one_row(spark, store), "features")
    _, scored, _ = models.fit_readmission_model(feats, _dx(spark, store), f"{work}/model")
    scored.write.mode("overwrite").parquet(f"{work}/scores")
    return models.excess_readmission_ratio(feats, spark.read.parquet(f"{work}/scores"))


# ----------------------------------------------------------------- planning

def hospital_daily_census(spark, store):
    return planning.hospital_daily_census(_adm(spark, store), _t(spark, store).hospitals)


def overlapping_stays(spark, store):
    return planning.overlapping_stays(_adm(spark, store))


def time_to_readmission_curve(spark, store):
    return planning.time_to_readmission_curve(readmission_features_one_row(spark, store))


def like_for_like_charge_growth(spark, store):
    return planning.like_for_like_charge_growth(staging.clean_costs(_t(spark, store).medicare_costs))


def feed_restatement_preview(spark, store):
    """Published readmission figures that loading the admissions feed would change; nothing is stored."""
    t = _t(spark, store)
    loaded = ingest.admissions_after_feed(t.admissions, t.admission_feed, utc_now())
    after = feat.features_from_raw(loaded, t.patients, t.hospitals, t.diagnoses)
    return planning.restated_quarters(_m1(spark, store), marts.mart_readmission_analysis(after))


def rebuild_and_test_marts(spark, store):
    """Rebuild the marts, test them as stored, log the run; a failed test shows in the report and the log."""
    st = Store(spark, shared_dir(spark, "store"), seed=store)
    return refresh.rebuild_and_test(spark, st, strict=False)


def hospital_admission_forecast(spark, store):
    return forecast.hospital_admission_forecast(_adm(spark, store))


def deidentified_research_extract(spark, store):
    """Write the research extract; without a secret in the settings each run draws its own."""
    secret = spark.conf.get(EXTRACT_SECRET, None) or secrets.token_hex()
    return research.write_research_extract(patient_admissions(spark, store), secret, shared_dir(spark, "research_extract"))
