"""Outcome analyses over cleaned admissions, diagnoses, features and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import exact_mean, rate_pct
from carelake.operators.features import COMPLEX_DISPOSITIONS
from carelake.operators.ranking import rank_within_groups
from carelake.operators.sequences import running_sum, with_neighbours
from carelake.session import materialize


def _outcome_measures(flag: str = "readmitted_30_days") -> list:
    """admissions, readmissions (true flags) and their rate over non-NULL flags."""
    f = F.col(flag)
    return [
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(f).alias("readmissions"),
        rate_pct(F.count_if(f), F.count(f)).alias("readmission_rate_pct"),
    ]


def risk_tier_outcomes(features: DataFrame) -> DataFrame:
    """Observed rate and mean score per rule-based tier and admit year."""
    return features.groupBy("risk_tier", "admit_year").agg(
        *_outcome_measures(),
        exact_mean("readmission_risk_score", 2, "decimal(6,2)").alias("avg_risk_score"))


def disposition_outcomes(adm: DataFrame) -> DataFrame:
    """Rate and stay length per cleaned disposition label, with its complex-discharge flag."""
    return adm.groupBy("discharge_disposition").agg(
        *_outcome_measures(),
        exact_mean("los_days", 2, "decimal(10,2)").alias("avg_los_days"),
    ).select(
        "discharge_disposition",
        F.coalesce(F.col("discharge_disposition").isin(*COMPLEX_DISPOSITIONS), F.lit(False)).alias("complex_discharge"),
        "admissions", "readmissions", "readmission_rate_pct", "avg_los_days")


# Days from discharge to load after which an admission counts as loaded late.
LATE_LOAD_DAYS = 90


def late_loaded_admissions(raw_adm: DataFrame, late_days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Per admit month: admissions that reached the store more than ``late_days`` after discharge."""
    lag = F.datediff(F.to_date("loaded_at"), F.coalesce("discharge_date", "admit_date"))
    df = raw_adm.filter(F.col("loaded_at").isNotNull()).withColumn("lag_days", lag)
    late = F.count_if(F.col("lag_days") > late_days)
    return df.groupBy(F.date_format("admit_date", "yyyy-MM").alias("admit_month_key")).agg(
        F.count(F.lit(1)).alias("admissions"),
        late.alias("late"),
        rate_pct(late, F.count(F.lit(1))).alias("late_pct"),
        F.max("lag_days").cast("int").alias("max_lag_days"))


def _admissions_by(dx: DataFrame, adm: DataFrame, key: str) -> DataFrame:
    """Distinct (admission, key) pairs of diagnoses joined to their admission's outcome."""
    pairs = dx.filter(F.col("admission_id").isNotNull()).select("admission_id", key).distinct()
    a = adm.select("admission_id", "readmitted_30_days", "total_charges")
    return pairs.join(a, "admission_id", "inner")


def diagnosis_code_outcomes(dx: DataFrame, adm: DataFrame) -> DataFrame:
    """Per secondary code: admissions carrying it, their readmissions, rate and mean charges."""
    return _admissions_by(dx, adm, "icd_code").groupBy("icd_code").agg(
        *_outcome_measures(),
        exact_mean("total_charges", 2, "decimal(14,2)").alias("avg_charges"))


def readmission_by_chapter(dx: DataFrame, adm: DataFrame) -> DataFrame:
    """Per ICD chapter: admissions with a secondary diagnosis in it and their rate."""
    return _admissions_by(dx, adm, "icd_chapter").groupBy("icd_chapter").agg(*_outcome_measures())


def repeated_diagnosis_codes(dx: DataFrame) -> DataFrame:
    """(admission, code) pairs recorded on more than one diagnosis row, with the row ids.

    Counts are taken first (map-side), so ids are only gathered for the
    repeated pairs.
    """
    d = dx.filter(F.col("admission_id").isNotNull())
    repeated = (d.groupBy("admission_id", "icd_code").agg(F.count(F.lit(1)).alias("rows"))
                 .filter(F.col("rows") > 1))
    ids = (d.join(repeated.select("admission_id", "icd_code"), ["admission_id", "icd_code"], "left_semi")
            .groupBy("admission_id", "icd_code")
            .agg(F.array_sort(F.collect_list("diagnosis_id")).alias("diagnosis_ids")))
    return repeated.join(ids, ["admission_id", "icd_code"], "inner").select(
        "admission_id", "icd_code", "rows", "diagnosis_ids")


def readmission_by_stay_bucket(adm: DataFrame) -> DataFrame:
    """Rate and mean charges per length-of-stay bucket and admission type."""
    return adm.groupBy("los_bucket", "admission_type").agg(
        *_outcome_measures(),
        exact_mean("total_charges", 2, "decimal(14,2)").alias("avg_charges"))


def _pair_counts(codes: DataFrame) -> DataFrame:
    """Admissions per pair of distinct codes (code_a < code_b) over (admission_id, icd_code) rows."""
    a = codes.select("admission_id", F.col("icd_code").alias("code_a"))
    b = codes.select("admission_id", F.col("icd_code").alias("code_b"))
    pairs = a.join(b, "admission_id").filter(F.col("code_a") < F.col("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("admissions"))


def _top(pairs: DataFrame, k: int) -> DataFrame:
    return pairs.orderBy(F.col("admissions").desc(), "code_a", "code_b").limit(k)


def top_diagnosis_pairs(dx: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent pairs of distinct codes on one admission (code_a < code_b).

    A pair is never on more admissions than its rarer code, so pairs are
    only formed among frequent codes (the a-priori rule): the k-th best count
    among pairs of the most common codes is a floor, and only codes carried
    by at least that many admissions can be in a pair that reaches it.  An
    admission with a long tail of rare codes therefore adds no pairs for
    them; the result is exact, ties included.
    """
    codes = materialize(dx.filter(F.col("admission_id").isNotNull()).select("admission_id", "icd_code").distinct())
    per_code = codes.groupBy("icd_code").agg(F.count(F.lit(1)).alias("n"))
    seed = 2
    while seed * (seed - 1) // 2 < k:
        seed += 1
    seed_codes = per_code.orderBy(F.col("n").desc(), "icd_code").limit(2 * seed).select("icd_code")
    seeded = _top(_pair_counts(codes.join(F.broadcast(seed_codes), "icd_code", "left_semi")), k)
    floor_row = seeded.agg(F.count(F.lit(1)).alias("found"), F.min("admissions").alias("floor")).first()
    floor = floor_row["floor"] if floor_row["found"] >= k else 1
    frequent = per_code.filter(F.col("n") >= floor).select("icd_code")
    kept = codes.join(frequent, "icd_code", "left_semi")
    return _top(_pair_counts(kept), k)


def readmission_gap_days(adm: DataFrame) -> DataFrame:
    """Days from each admission's discharge to the same patient's next admission."""
    known = adm.filter(F.col("patient_id").isNotNull()).select(
        "admission_id", "patient_id", "admit_date", "discharge_date", "admit_year", "readmitted_30_days")
    seq = with_neighbours(known, [])
    gap = F.datediff(F.col("next.admit_date"), F.col("discharge_date"))
    return seq.select(
        "admission_id", "patient_id",
        F.col("next.admission_id").alias("next_admission_id"),
        gap.cast("int").alias("gap_days"),
        gap.between(0, 30).alias("within_30"),
        "admit_year", "readmitted_30_days")


def readmission_flag_agreement(adm: DataFrame) -> DataFrame:
    """Per admit year: reported 30-day flag against readmission observed from dates."""
    gaps = readmission_gap_days(adm)
    return gaps.groupBy("admit_year", F.col("readmitted_30_days").alias("reported"),
                        F.col("within_30").alias("observed")).agg(F.count(F.lit(1)).alias("admissions"))


def stay_length_mismatches(raw_adm: DataFrame) -> DataFrame:
    """Raw admissions whose stated stay differs from discharge minus admit date."""
    date_days = F.datediff("discharge_date", "admit_date")
    return (raw_adm.filter(F.col("los_days").isNotNull() & F.col("discharge_date").isNotNull())
                   .filter(date_days != F.col("los_days"))
                   .select("admission_id", "los_days", date_days.alias("date_days"),
                           (date_days - F.col("los_days")).alias("difference")))


def _hospital_year_rates(features: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    keys = (extra_keys or []) + ["hospital_id", "admit_year"]
    f = F.col("readmitted_30_days")
    return features.filter(F.col("hospital_id").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("admissions"),
        rate_pct(F.count_if(f), F.count(f)).alias("readmission_rate_pct"))


def hospital_rank_in_state(features: DataFrame, min_admissions: int = 30, top: int = 3) -> DataFrame:
    """Top hospitals by yearly readmission rate within each state (dense rank, ties share)."""
    rates = _hospital_year_rates(features.filter(F.col("hospital_state").isNotNull()), ["hospital_state"])
    rates = rates.filter(F.col("admissions") >= min_admissions)
    w = Window.partitionBy("hospital_state", "admit_year").orderBy(F.col("readmission_rate_pct").desc_nulls_last())
    return (rates.withColumn("rank_in_state", F.dense_rank().over(w))
                 .filter(F.col("rank_in_state") <= top)
                 .select("hospital_state", "admit_year", "hospital_id", "admissions", "readmission_rate_pct",
                         F.col("rank_in_state").cast("int")))


def hospital_yoy_readmission_change(features: DataFrame) -> DataFrame:
    """Each hospital's rate per year against its closest earlier year."""
    rates = _hospital_year_rates(features)
    w = Window.partitionBy("hospital_id").orderBy("admit_year")
    prior = F.lag("readmission_rate_pct").over(w)
    return rates.select(
        "hospital_id", "admit_year", "readmission_rate_pct", prior.alias("prior_rate")).withColumn(
        "change_pct_points", (F.col("readmission_rate_pct") - F.col("prior_rate")).cast("decimal(8,2)"))


# Length of the trailing window, in days, including the current day.
ROLLING_DAYS = 90


def rolling_90_day_readmissions(adm: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Per hospital and admit date: admissions and rate over the trailing ``days`` days.

    Admissions are first counted per (hospital, day); the range window then
    runs over day rows, at most one per calendar day, so a hospital with a
    large share of admissions costs no more than any other.
    """
    f = F.col("readmitted_30_days")
    daily = adm.filter(F.col("hospital_id").isNotNull()).groupBy("hospital_id", "admit_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(f).alias("hits"), F.count(f).alias("flags"))
    w = (Window.partitionBy("hospital_id").orderBy(F.unix_date("admit_date"))
               .rangeBetween(-(days - 1), 0))
    hits = F.sum("hits").over(w)
    return daily.select(
        "hospital_id", "admit_date",
        F.sum("n").over(w).cast("bigint").alias("admissions_90d"),
        hits.cast("bigint").alias("readmissions_90d"),
        F.sum("flags").over(w).alias("_flags")).withColumn(
        "rate_90d", rate_pct(F.col("readmissions_90d"), F.col("_flags"))).drop("_flags")


def admissions_cube(features: DataFrame) -> DataFrame:
    """Admissions and readmissions for every grouping of state, type and year."""
    keys = ["hospital_state", "hospital_type", "admit_year"]
    # Only the small table of counts is expanded to every grouping.
    counts = features.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("readmitted_30_days")).alias("hits"))
    return counts.cube(*keys).agg(
        F.grouping("hospital_state").cast("boolean").alias("state_all"),
        F.grouping("hospital_type").cast("boolean").alias("type_all"),
        F.grouping("admit_year").cast("boolean").alias("year_all"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("admissions"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("readmissions"))


def drg_charge_percentile(costs: DataFrame) -> DataFrame:
    """Percent rank of each cost record's covered charges within its DRG and year.

    percent_rank = (rank - 1) / (peers - 1), 0 for a record without peers.
    Ranks come from ``rank_within_groups``, so a DRG-year holding a large
    share of the records is ranked by many tasks.
    """
    ranked = rank_within_groups(
        costs.select("cost_id", "drg_code", "year", "avg_covered_charges"),
        ["drg_code", "year"], "avg_covered_charges")
    return ranked.selectExpr(
        "cost_id", "drg_code", "year", "avg_covered_charges",
        "CASE WHEN group_rows > 1 THEN CAST(rank_in_group - 1 AS DOUBLE) / (group_rows - 1) ELSE 0.0 END "
        "AS percent_rank",
        "group_rows AS peer_rows")


def payer_mix_by_hospital(pa: DataFrame) -> DataFrame:
    """Share of each hospital's admissions by patient insurance type."""
    counts = pa.filter(F.col("hospital_id").isNotNull()).groupBy("hospital_id", "insurance_type").agg(
        F.count(F.lit(1)).alias("admissions"))
    total = F.sum("admissions").over(Window.partitionBy("hospital_id"))
    return counts.withColumn("share_pct", rate_pct(F.col("admissions"), total))


def out_of_state_admissions(pa: DataFrame) -> DataFrame:
    """Admissions of patients from another state, per hospital state and year."""
    df = pa.filter(F.col("patient_state").isNotNull() & F.col("hospital_state").isNotNull())
    out = F.count_if(F.col("patient_state") != F.col("hospital_state"))
    return df.groupBy("hospital_state", "admit_year").agg(
        F.count(F.lit(1)).alias("admissions"), out.alias("out_of_state"),
        rate_pct(out, F.count(F.lit(1))).alias("out_of_state_pct"))


# HyperLogLog++ relative standard deviation; 1% keeps every row well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_patients(adm: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patients per hospital and year (mergeable sketches, no distinct shuffle)."""
    df = adm.filter(F.col("hospital_id").isNotNull() & F.col("patient_id").isNotNull())
    return df.groupBy("hospital_id", "admit_year").agg(
        F.approx_count_distinct("patient_id", rsd).alias("patients_estimate"))


def approx_charge_quantiles(adm: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of charges per hospital and year."""
    df = adm.filter(F.col("hospital_id").isNotNull() & F.col("total_charges").isNotNull())
    q = F.percentile_approx("total_charges", [0.5, 0.9], accuracy)
    return df.groupBy("hospital_id", "admit_year").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "hospital_id", "admit_year", "n", F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"))


def approx_top_diagnoses(dx: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent secondary codes with their counts.

    The code space is bounded, so counting every code with map-side partial
    counts costs no more than a frequency sketch and its estimates are exact.
    """
    return (dx.groupBy("icd_code").agg(F.count(F.lit(1)).alias("count_estimate"))
              .orderBy(F.col("count_estimate").desc(), "icd_code").limit(k))


# Days after a discharge within which a new stay continues the episode.
EPISODE_GAP_DAYS = 30


def readmission_episodes(adm: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Chain each patient's admissions into episodes of stays within ``gap_days`` of the last discharge."""
    known = adm.filter(F.col("patient_id").isNotNull()).select(
        "admission_id", "patient_id", "admit_date", "discharge_date")
    seq = with_neighbours(known, ["discharge_date"])
    prev_dis = F.col("prev.discharge_date")
    starts = (F.col("prev").isNull() | prev_dis.isNull()
              | (F.datediff("admit_date", prev_dis) > gap_days))
    numbered = running_sum(seq.withColumn("_start", starts), F.col("_start").cast("int"), "episode_no")
    return numbered.groupBy("patient_id", "episode_no").agg(
        F.min_by("admission_id", F.struct("admit_date", "admission_id")).alias("first_admission_id"),
        F.min("admit_date").alias("start_date"),
        F.max("discharge_date").alias("end_date"),
        F.count(F.lit(1)).alias("admissions"),
    ).select("patient_id", F.col("episode_no").cast("int"), "first_admission_id", "start_date", "end_date",
             "admissions")


def hospital_year_scorecard(features: DataFrame, cost_mart_matched: DataFrame) -> DataFrame:
    """Per hospital and year: readmission outcome beside cost position against benchmarks."""
    readm = _hospital_year_rates(features).withColumnRenamed("admit_year", "year")
    costs = cost_mart_matched.groupBy("hospital_id", "year").agg(
        F.count(F.lit(1)).alias("cost_rows"),
        F.count_if(F.col("cost_efficiency_flag") == "High Cost Outlier").alias("outlier_rows"),
        exact_mean("charge_pct_vs_national", 2, "decimal(20,2)").alias("avg_charge_pct_vs_national"))
    return readm.join(costs, ["hospital_id", "year"], "full_outer").select(
        "hospital_id", "year", "admissions", "readmission_rate_pct", "cost_rows", "outlier_rows",
        "avg_charge_pct_vs_national")


def _labelled(features: DataFrame) -> DataFrame:
    return features.filter(F.col("readmitted_30_days").isNotNull())


def risk_score_auc(features: DataFrame, score: str = "readmission_risk_score") -> DataFrame:
    """Probability that a readmitted admission outscores a non-readmitted one (ties count half).

    Counts are taken per distinct score value, so the ranking runs over at
    most a few thousand rows whatever the number of admissions.
    """
    f = F.col("readmitted_30_days")
    per_score = _labelled(features).groupBy(score).agg(
        F.count_if(f).alias("pos"), F.count_if(~f).alias("neg"))
    below = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    wins = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    twice_wins = F.sum(F.col("pos") * (2 * F.col("neg_below") + F.col("neg")))
    return wins.agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        twice_wins.cast("double").alias("_tw"),
    ).select("positives", "negatives",
             (F.col("_tw") / F.lit(2.0) / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"))


def risk_score_calibration(features: DataFrame, buckets: int = 10, id_prefix: int = 2) -> DataFrame:
    """Observed readmission rate per risk-score decile (positions by score, then admission_id).

    A row's position is: rows with a lower score, plus rows of equal score in
    earlier id-prefix groups, plus its rank by id inside its (score, id
    prefix) group.  Ordering by an id's prefix and then the id is ordering by
    the id, so positions are exact; the prefix only splits a score value
    held by many admissions into many window groups.  The first two parts
    come from small count tables.
    """
    df = materialize(_labelled(features).select(
        "admission_id", "readmission_risk_score", "readmitted_30_days",
        F.substring("admission_id", 1, id_prefix).alias("_prefix")))
    groups = df.groupBy("readmission_risk_score", "_prefix").agg(F.count(F.lit(1)).alias("n_g"))
    ordered = Window.orderBy("readmission_risk_score", "_prefix")
    groups = groups.select(
        "readmission_risk_score", "_prefix",
        F.coalesce(F.sum("n_g").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("lower"),
        F.sum("n_g").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"))
    within = Window.partitionBy("readmission_risk_score", "_prefix").orderBy("admission_id")
    pos = df.join(groups, ["readmission_risk_score", "_prefix"]).withColumn(
        "position", F.col("lower") + F.row_number().over(within))
    decile = F.ceil(F.col("position") * buckets / F.col("n")).cast("int")
    return pos.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.min("readmission_risk_score").alias("min_score"),
        F.max("readmission_risk_score").alias("max_score"),
        rate_pct("count_if(readmitted_30_days)", "count(1)").alias("readmission_rate_pct"))


# Normal quantile for a two-sided 95% interval.
Z_95 = 1.96


def readmission_rate_interval(features: DataFrame, z: float = Z_95) -> DataFrame:
    """Readmission rate per hospital and year with its Wilson score interval."""
    df = _labelled(features).filter(F.col("hospital_id").isNotNull())
    agg = df.groupBy("hospital_id", "admit_year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("readmitted_30_days")).alias("x"))
    n = F.col("n").cast("double")
    p = F.col("x") / n
    z2 = z * z
    centre = p + F.lit(z2) / (2 * n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n))
    denom = 1 + F.lit(z2) / n
    return agg.select("hospital_id", "admit_year", "n", "x", p.alias("rate"),
                      ((centre - half) / denom).alias("lower"), ((centre + half) / denom).alias("upper"))



def readmission_by_insurance(features: DataFrame) -> DataFrame:
    """Per insurance type and admit year: admissions, readmissions, rate and mean risk score.

    Compares payers on observed outcomes next to the rule-based risk of their
    patients; admissions of unknown patients form the NULL insurance group.
    """
    return features.groupBy("insurance_type", "admit_year").agg(
        *_outcome_measures(),
        exact_mean("readmission_risk_score", 2, "decimal(6,2)").alias("avg_risk_score"))
