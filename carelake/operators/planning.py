"""Figures for planning: occupied beds, time until patients return, like-for-like charges, restatements.

The SQL constants state the same results in DuckDB's dialect for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.numeric import rate_pct
from carelake.operators.expected_sql import READMISSION_FEATURES_ONE_ROW, STG_ADMISSIONS, STG_COSTS


def hospital_daily_census(adm: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Occupied beds per hospital and day, next to the hospital's bed count.

    A stay holds a bed from its admit date to the day before its discharge,
    and always on the admit date. Open stays end after ``los_days``. Stays are
    turned into arrivals and departures per day; only days on which the number
    changes are summed up, and the days between are filled in afterwards.
    """
    end = F.coalesce("discharge_date", F.date_add("admit_date", F.greatest(F.coalesce("los_days", F.lit(0)), F.lit(0))))
    stays = adm.filter("hospital_id IS NOT NULL").select(
        "hospital_id", F.explode(F.array(
            F.struct(F.col("admit_date").alias("day"), F.lit(1).alias("change")),
            F.struct(F.greatest(end, F.date_add("admit_date", 1)).alias("day"), F.lit(-1).alias("change")))).alias("e"))
    changes = stays.groupBy("hospital_id", F.col("e.day").alias("day")).agg(F.sum("e.change").alias("change"))
    by_day = Window.partitionBy("hospital_id").orderBy("day")
    spans = changes.select("hospital_id", "day", F.sum("change").over(by_day).alias("occupied_beds"),
                           F.lead("day").over(by_day).alias("next")).filter("occupied_beds > 0")
    days = spans.select("hospital_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("census_date"),
                        "occupied_beds")
    beds = hospitals.select(F.col("hospital_id").alias("_id"), "bed_count")
    return days.join(beds, days.hospital_id == beds._id, "left").select(
        "hospital_id", "census_date", "occupied_beds", "bed_count",
        rate_pct(F.col("occupied_beds"), F.when(F.col("bed_count") > 0, F.col("bed_count")), 2, "decimal(12,2)")
        .alias("occupancy_pct"))


HOSPITAL_DAILY_CENSUS = f"""
WITH stays AS (
  SELECT hospital_id, admit_date, coalesce(discharge_date, admit_date + greatest(coalesce(los_days, 0), 0)) AS leaves
  FROM ({STG_ADMISSIONS}) WHERE hospital_id IS NOT NULL
), days AS (
  SELECT hospital_id,
         CAST(unnest(generate_series(admit_date, greatest(admit_date, leaves - 1), INTERVAL 1 DAY)) AS DATE) AS census_date
  FROM stays
), beds AS (SELECT hospital_id, census_date, count(*) AS occupied_beds FROM days GROUP BY ALL)
SELECT b.hospital_id, b.census_date, b.occupied_beds, h.bed_count,
       CAST(CASE WHEN h.bed_count > 0 THEN
            CAST((2 * b.occupied_beds * 10000 + h.bed_count) // (2 * h.bed_count) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(12,2)) AS occupancy_pct
FROM beds b LEFT JOIN hospitals h ON h.hospital_id = b.hospital_id
"""


def time_to_readmission_curve(features: DataFrame) -> DataFrame:
    """Share of discharged patients not yet back, per risk tier and day (Kaplan-Meier).

    ``features`` has one row per admission. A stay is followed from its
    discharge to the patient's next admission, or to the last admit date of
    all, so recent discharges count only for the days they were watched.
    """
    rows = features.filter("patient_id IS NOT NULL").select(
        "admission_id", "patient_id", "admit_date", "discharge_date", "discharge_disposition", "risk_tier")
    arrivals = rows.groupBy("patient_id", F.col("admit_date").alias("day")).agg(F.max("admission_id").alias("last_id"))
    # Next admit date on or after each day on which the patient came or left.
    points = arrivals.select("patient_id", "day", "last_id", F.col("day").alias("came")).unionByName(
        rows.filter("discharge_date IS NOT NULL").select("patient_id", F.col("discharge_date").alias("day")).distinct(),
        allowMissingColumns=True).groupBy("patient_id", "day").agg(F.max("last_id").alias("last_id"), F.max("came").alias("came"))
    ahead = Window.partitionBy("patient_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    points = points.select(F.col("patient_id").alias("_p"), F.col("day").alias("_d"), "last_id", "came",
                           F.min("came").over(ahead).alias("later"))
    end = rows.agg(F.max("admit_date").alias("end"))
    same_day = (F.col("discharge_date") > F.col("admit_date")) | (F.col("last_id") > F.col("admission_id"))
    back = F.coalesce(F.when(same_day, F.col("came")), F.col("later"))
    followed = (rows.filter("discharge_date IS NOT NULL AND discharge_disposition IS DISTINCT FROM 'Expired'")
                .join(points, (F.col("patient_id") == F.col("_p")) & (F.col("discharge_date") == F.col("_d")))
                .join(F.broadcast(end)).filter("discharge_date <= end")
                .select("risk_tier", F.datediff(F.coalesce(back, "end"), "discharge_date").alias("day"),
                        back.isNotNull().cast("bigint").alias("back")))
    days = followed.groupBy("risk_tier", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("back").alias("returns"))
    by_day = Window.partitionBy("risk_tier").orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    return at_risk.filter("returns > 0").select(
        "risk_tier", "day", "at_risk", "returns",
        F.product(1 - F.col("returns") / F.col("at_risk")).over(by_day).alias("share_not_returned"))


TIME_TO_READMISSION_CURVE = f"""
WITH f AS (SELECT * FROM ({READMISSION_FEATURES_ONE_ROW}) WHERE patient_id IS NOT NULL),
followed AS (
  SELECT risk_tier, discharge_date,
         (SELECT min(g.admit_date) FROM f g
          WHERE g.patient_id = f.patient_id AND (g.admit_date, g.admission_id) > (f.admit_date, f.admission_id)
            AND g.admit_date >= f.discharge_date) AS back
  FROM f WHERE discharge_date <= (SELECT max(admit_date) FROM f) AND discharge_disposition IS DISTINCT FROM 'Expired'
), t AS (
  SELECT risk_tier, back IS NOT NULL AS returned,
         datediff('day', discharge_date, coalesce(back, (SELECT max(admit_date) FROM f))) AS day FROM followed
), r AS (
  SELECT risk_tier, CAST(day AS INTEGER) AS day, count(*) AS returns,
         (SELECT count(*) FROM t u WHERE u.risk_tier = t.risk_tier AND u.day >= t.day) AS at_risk
  FROM t WHERE returned GROUP BY risk_tier, day
)
SELECT risk_tier, day, at_risk, returns,
       product(1 - returns / at_risk) OVER (PARTITION BY risk_tier ORDER BY day) AS share_not_returned FROM r
"""


def like_for_like_charge_growth(costs: DataFrame) -> DataFrame:
    """Yearly growth of charges per DRG among hospitals that report it in both years.

    Both years are weighted by the discharges of the year before, so neither
    a change in who reports nor in where patients go passes for a price change.
    """
    yearly = costs.filter("hospital_id IS NOT NULL AND drg_code IS NOT NULL AND year IS NOT NULL "
                          "AND total_discharges > 0").groupBy("hospital_id", "drg_code", "year").agg(
        F.sum("total_discharges").alias("discharges"),
        (F.sum(F.col("avg_covered_charges").cast("double") * F.col("total_discharges")) / F.sum("total_discharges"))
        .alias("charge"))
    before = yearly.select("hospital_id", "drg_code", (F.col("year") + 1).alias("year"),
                           F.col("discharges").alias("weight"), F.col("charge").alias("prior"))
    weighted = yearly.join(before, ["hospital_id", "drg_code", "year"]).groupBy("drg_code", "year").agg(
        F.count(F.lit(1)).alias("matched_hospitals"),
        (F.sum(F.col("prior") * F.col("weight")) / F.sum("weight")).alias("prior_charge"),
        (F.sum(F.col("charge") * F.col("weight")) / F.sum("weight")).alias("current_charge"))
    return weighted.withColumn("growth_pct", 100 * (F.col("current_charge") / F.col("prior_charge") - 1))


LIKE_FOR_LIKE_CHARGE_GROWTH = f"""
WITH y AS (
  SELECT hospital_id, drg_code, year, sum(total_discharges) AS n,
         sum(CAST(avg_covered_charges AS DOUBLE) * total_discharges) / sum(total_discharges) AS charge
  FROM ({STG_COSTS}) WHERE hospital_id IS NOT NULL AND drg_code IS NOT NULL AND total_discharges > 0 AND year IS NOT NULL
  GROUP BY ALL
), m AS (
  SELECT c.drg_code, c.year, count(*) AS matched_hospitals, sum(p.charge * p.n) / sum(p.n) AS prior_charge,
         sum(c.charge * p.n) / sum(p.n) AS current_charge
  FROM y c JOIN y p ON p.hospital_id = c.hospital_id AND p.drg_code = c.drg_code AND p.year = c.year - 1 GROUP BY ALL
)
SELECT *, 100 * (current_charge / prior_charge - 1) AS growth_pct FROM m
"""

FIGURES = {"admissions": "total_admissions", "readmissions": "readmissions", "rate": "readmission_rate_pct"}


def restated_quarters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hospital quarters whose published readmission figures differ between two states of the mart."""
    keys = ["hospital_id", "admit_year", "admit_quarter"]
    sides = [mart.select(*(F.col(k).alias(f"{k}_{side}") for k in keys), F.lit(True).alias(f"in_{side}"),
                         *(F.col(c).alias(f"{name}_{side}") for name, c in FIGURES.items()))
             for side, mart in (("before", before), ("after", after))]
    same = F.lit(True)
    for k in keys:
        same &= F.col(f"{k}_before").eqNullSafe(F.col(f"{k}_after"))
    changed = F.col("in_before").isNull() | F.col("in_after").isNull()
    for name in FIGURES:
        changed |= ~F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    return sides[0].join(sides[1], same, "full_outer").filter(changed).select(
        *(F.coalesce(f"{k}_before", f"{k}_after").alias(k) for k in keys),
        *(f"{name}_{side}" for name in FIGURES for side in ("before", "after")),
        (F.col("rate_after") - F.col("rate_before")).cast("decimal(8,2)").alias("rate_change"))


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Chains of stays of one patient that share nights, such as a stay loaded twice under different ids.

    A stay without a discharge date lasts its stated days; stays without a
    night are left out.  A chain's nights follow each other without a gap, so
    those recorded beyond them are repeated.  Chains are found on one row per
    patient and admit date, never on a patient's stays in one task.
    """
    nights = stays.where("patient_id IS NOT NULL").selectExpr(
        "patient_id", "admit_date", "hospital_id", "total_charges",
        "coalesce(discharge_date, date_add(admit_date, coalesce(los_days, 0))) AS until").where("until > admit_date")
    days = nights.groupBy("patient_id", "admit_date").agg(F.max("until").alias("until"))
    before = "OVER (PARTITION BY patient_id ORDER BY admit_date ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    chains = days.selectExpr("*", f"max(until) {before.format('1 PRECEDING')} AS earlier").selectExpr(
        "patient_id AS of", "admit_date AS day",
        f"max(CASE WHEN earlier IS NULL OR admit_date >= earlier THEN admit_date END) {before.format('CURRENT ROW')} AS start_date")
    return (nights.join(chains, (F.col("patient_id") == F.col("of")) & (F.col("admit_date") == F.col("day")))
            .groupBy("patient_id", "start_date").agg(
                F.max("until").alias("end_date"), F.count(F.lit(1)).alias("stays"),
                F.count_distinct("hospital_id").alias("hospitals"),
                F.expr("CAST(sum(datediff(until, admit_date)) AS BIGINT) AS nights_recorded"),
                F.expr("CAST(sum(total_charges) AS DECIMAL(22,2)) AS total_charges"))
            .where("stays > 1").selectExpr(
                "patient_id", "start_date", "end_date", "stays", "hospitals", "nights_recorded",
                "nights_recorded - datediff(end_date, start_date) AS nights_repeated", "total_charges"))
