"""Audits of the admissions feed before and after it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.schemas import ADMISSION_VALUE_COLUMNS, FEED_COLUMNS
from carelake.sources.feed import (
    PRECEDENCE,
    cast_feed_lines,
    distinct_lines,
    latest_line_per_admission,
)

# Length limits checked on feed lines, in the order a line's first offender is reported.
FEED_LENGTH_ORDER = [
    ("admission_id", 20), ("patient_id", 20), ("hospital_id", 10), ("primary_diagnosis_code", 10),
    ("primary_diagnosis_desc", 200), ("admission_type", 30), ("discharge_disposition", 50),
]

# Days between the end of a stay and the file's arrival after which a line is late.
LATE_LINE_DAYS = 30


def feed_line_problems(lines: DataFrame, hospitals: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per (line, broken rule) with the offending text, as a quarantine report.

    A date that does not parse counts as missing here; it never stops the report.
    """
    df = distinct_lines(lines).withColumns({
        f"t_{c}": F.trim(c).try_cast("date") for c in ("admit_date", "discharge_date")})
    pids = patients.select(F.col("patient_id").alias("_pid")).distinct().withColumn("_known_patient", F.lit(True))
    hids = hospitals.select(F.col("hospital_id").alias("_hid")).distinct().withColumn("_known_hospital", F.lit(True))
    df = (df.join(pids, df.patient_id == pids._pid, "left")
            .join(hids, df.hospital_id == hids._hid, "left"))
    first_long = F.coalesce(*[F.when(F.length(c) > n, F.col(c)) for c, n in FEED_LENGTH_ORDER])
    missing = F.lit(False)
    for c in FEED_COLUMNS:
        missing = missing | F.col(c).isNull()

    def rule(cond, name, value):
        return F.when(cond, F.struct(F.lit(name).alias("rule"), value.cast("string").alias("value")))

    rules = F.array(
        rule(F.col("admission_id") == "", "empty_id", F.lit("")),
        rule(missing, "missing_fields", F.lit(None)),
        rule(F.col("t_admit_date").isNull(), "no_admit_date", F.col("admit_date")),
        rule(F.col("t_discharge_date") < F.col("t_admit_date"), "discharge_before_admit", F.col("discharge_date")),
        rule(first_long.isNotNull(), "bad_length", first_long),
        rule((F.col("patient_id") != "") & F.col("_known_patient").isNull(), "unknown_patient", F.col("patient_id")),
        rule((F.col("hospital_id") != "") & F.col("_known_hospital").isNull(), "unknown_hospital", F.col("hospital_id")),
    )
    broken = F.filter(rules, lambda r: r.isNotNull())
    return df.select("file_name", "line_no", F.explode(broken).alias("r")).select(
        "file_name", "line_no", "r.rule", "r.value")


def late_feed_lines(lines: DataFrame, late_days: int = LATE_LINE_DAYS) -> DataFrame:
    """Per feed file: distinct lines, lines whose stay ended over ``late_days`` before arrival."""
    typed = cast_feed_lines(distinct_lines(lines))
    ended = F.coalesce("discharge_date", "admit_date")
    late = F.datediff(F.to_date("arrived_at"), ended) > late_days
    return typed.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.min("admit_date").alias("oldest_admit_date"))


def _same_values(prefix_a: str, prefix_b: str):
    cond = F.lit(True)
    for c in ADMISSION_VALUE_COLUMNS:
        cond = cond & F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return cond


# Outcomes of a load for one admission id, in report order.
CHANGE_OUTCOMES = ("inserted", "updated", "unchanged", "untouched")


def ingest_change_summary(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """How many admissions a feed load would insert, update, leave unchanged or not touch."""
    winners = latest_line_per_admission(cast_feed_lines(lines)).select(
        "admission_id", *[F.col(c).alias(f"n_{c}") for c in ADMISSION_VALUE_COLUMNS], F.lit(True).alias("_feed"))
    old = stored.select("admission_id", *[F.col(c).alias(f"o_{c}") for c in ADMISSION_VALUE_COLUMNS],
                        F.lit(True).alias("_stored"))
    j = winners.join(old, "admission_id", "full_outer")
    outcome = (F.when(F.col("_feed").isNull(), "untouched")
                .when(F.col("_stored").isNull(), "inserted")
                .when(_same_values("n_", "o_"), "unchanged")
                .otherwise("updated"))
    counts = j.agg(*[F.count_if(outcome == o).alias(o) for o in CHANGE_OUTCOMES])
    pairs = ", ".join(f"'{o}', `{o}`" for o in CHANGE_OUTCOMES)
    return counts.selectExpr(f"stack({len(CHANGE_OUTCOMES)}, {pairs}) as (outcome, admissions)")


HISTORY_COLUMNS = ["admission_id", "version", "valid_from", "valid_to", "is_current"] + ADMISSION_VALUE_COLUMNS


def admission_version_history(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct version of each admission: the stored row (version 0) then feed changes.

    A feed line that repeats the previous version's 12 values adds no
    version, so rebuilding from the same store and feed gives the same table.
    """
    base = stored.select(
        "admission_id", *ADMISSION_VALUE_COLUMNS,
        F.lit(0).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"))
    feed = cast_feed_lines(distinct_lines(lines)).select(
        "admission_id", *ADMISSION_VALUE_COLUMNS, F.lit(1).alias("_src"), *PRECEDENCE)
    rows = base.unionByName(feed)
    order = Window.partitionBy("admission_id").orderBy("_src", *PRECEDENCE)
    prev = F.struct(*[F.lag(c).over(order).alias(c) for c in ADMISSION_VALUE_COLUMNS])
    cur = F.struct(*[F.col(c) for c in ADMISSION_VALUE_COLUMNS])
    first = F.row_number().over(order) == 1
    kept = rows.withColumn("_keep", first | ~prev.eqNullSafe(cur)).filter("_keep")
    w = Window.partitionBy("admission_id").orderBy("_src", *PRECEDENCE)
    has_stored = F.min("_src").over(Window.partitionBy("admission_id")) == 0
    numbered = (kept.withColumn("_rn", F.row_number().over(w))
                    .withColumn("version", (F.col("_rn") - F.when(has_stored, 1).otherwise(0)).cast("int"))
                    .withColumn("valid_from", F.col("arrived_at"))
                    .withColumn("valid_to", F.lead("arrived_at").over(w)))
    return numbered.withColumn("is_current", F.lead("_rn").over(w).isNull()).select(*HISTORY_COLUMNS)


# Columns whose values a file should share with the store, and those whose mix of values should also be alike.
DRIFT_COLUMNS = ["patient_id", "hospital_id", "primary_diagnosis_code", "admission_type", "discharge_disposition",
                 "los_days", "readmitted_30_days"]
MIXED_COLUMNS = DRIFT_COLUMNS[3:]


def feed_drift_report(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """How far each feed file differs from the stored admissions, per column.

    Broken exports show here that a count of lines lets pass: an id column that
    is empty or holds other ids, or a usual value that is gone.  ``unseen_pct`` is
    the share of a file's values that the store doesn't hold, ``distance`` how
    different the mix of values is: 0 for the same, 1 for nothing in common.
    Outer spaces and case don't matter, and empty text is a missing value.
    """
    def values(df: DataFrame, *keys: str) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.nullif(F.lower(F.trim(F.col(c).cast("string"))), F.lit(""))
                                   .alias("value")) for c in DRIFT_COLUMNS))
        return (df.select(*keys, F.explode(cells).alias("cell")).select(*keys, "cell.*")
                .groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("n")))

    given = F.col("value").isNotNull()
    known = values(stored)
    # One row per column, also for an empty store.
    totals = known.groupBy("column_name").agg(F.sum("n").alias("all_stored"), F.sum(F.when(given, F.col("n"))).alias("held"))
    held = known.where(given).withColumnRenamed("n", "stored_n")
    found = (values(cast_feed_lines(distinct_lines(lines)), "file_name").join(totals, "column_name", "left")
             .join(held, ["column_name", "value"], "left"))
    sums = found.groupBy("file_name", "column_name").agg(
        F.sum("n").alias("lines"), F.sum(F.when(given, F.col("n"))).alias("filled"),
        F.sum(F.when(given & F.col("stored_n").isNull(), F.col("n")).otherwise(0)).alias("unseen"),
        F.first("all_stored").alias("all_stored"), F.first("held").alias("held"),
        F.collect_list(F.when(given & F.col("column_name").isin(MIXED_COLUMNS), F.struct("n", F.coalesce(
            "stored_n", F.lit(0)).alias("stored_n")))).alias("mix"))
    # Values that only the store holds add their whole share.
    apart = """aggregate(mix, 1D, (sum, v) -> sum + abs(v.n / filled - v.stored_n / held) - v.stored_n / held) / 2"""
    return sums.select(
        "file_name", "column_name", "lines",
        F.expr("100D * (lines - coalesce(filled, 0)) / lines").alias("missing_pct"),
        F.expr("100D * (all_stored - coalesce(held, 0)) / all_stored").alias("stored_missing_pct"),
        F.expr("100D * unseen / filled").alias("unseen_pct"),
        F.when(F.col("column_name").isin(MIXED_COLUMNS) & F.col("filled").isNotNull() & F.col("held").isNotNull(),
               F.expr(apart)).alias("distance"))
