"""Ordering a patient's admissions without a window over the whole patient.

Questions such as "the next admission", "the previous discharge" or "the
n-th episode" need each patient's admissions in (admit_date, admission_id)
order.  A window partitioned by patient would put a patient's whole history
in one task; a patient (or the pool of unknown patients) holding a large
share of all admissions would then stall one task.  Instead:

* within one (patient, admit_date) a window orders that day's admissions by id;
* per (patient, admit_date) the first and last admission are aggregated into
  one day row, and a window over day rows (at most one row per calendar day)
  links each day to the previous and next day of the same patient;
* the day rows are joined back on (patient, admit_date).

The same day rows carry running counts, so positions and running sums over a
patient's history come out without a patient-wide window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["patient_id", "admit_date"]


def with_neighbours(df: DataFrame, carry: list[str]) -> DataFrame:
    """Add ``prev`` and ``next`` structs (admission_id plus ``carry`` columns) per admission.

    ``df`` holds admissions with non-NULL ``patient_id``, ``admit_date`` and
    ``admission_id``.  Also adds ``seq`` (1-based position in the patient's
    history).  ``prev``/``next`` are NULL at the ends.
    """
    fields = ["admission_id", "admit_date"] + [c for c in carry if c not in ("admission_id", "admit_date")]
    rec = F.struct(*[F.col(c) for c in fields])
    day = Window.partitionBy(*KEYS).orderBy("admission_id")
    rows = (df.withColumn("_rec", rec)
              .withColumn("_pos", F.row_number().over(day))
              .withColumn("_prev_same", F.lag("_rec").over(day))
              .withColumn("_next_same", F.lead("_rec").over(day)))
    days = rows.groupBy(*KEYS).agg(
        F.min_by("_rec", "admission_id").alias("_first"),
        F.max_by("_rec", "admission_id").alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    by_day = Window.partitionBy("patient_id").orderBy("admit_date")
    days = days.select(
        *KEYS,
        F.lag("_last").over(by_day).alias("_prev_day_last"),
        F.lead("_first").over(by_day).alias("_next_day_first"),
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.col("_n").alias("_day_n"))
    out = rows.join(days, KEYS, "inner")
    return (out.withColumn("prev", F.when(F.col("_pos") > 1, F.col("_prev_same")).otherwise(F.col("_prev_day_last")))
               .withColumn("next", F.when(F.col("_pos") < F.col("_day_n"), F.col("_next_same"))
                           .otherwise(F.col("_next_day_first")))
               .withColumn("seq", (F.col("_before") + F.col("_pos")).cast("bigint"))
               .drop("_rec", "_pos", "_prev_same", "_next_same", "_prev_day_last", "_next_day_first",
                     "_before", "_day_n"))


def running_sum(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the running sum of ``value`` over each patient's admissions (inclusive).

    Same-day rows are summed by a window over (patient, admit_date) ordered
    by id; earlier days come from a running sum over day totals.
    """
    day = Window.partitionBy(*KEYS).orderBy("admission_id")
    rows = df.withColumn("_v", value.cast("bigint")).withColumn(
        "_in_day", F.sum("_v").over(day.rowsBetween(Window.unboundedPreceding, 0)))
    totals = rows.groupBy(*KEYS).agg(F.sum("_v").alias("_day_total"))
    by_day = Window.partitionBy("patient_id").orderBy("admit_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*KEYS, F.coalesce(F.sum("_day_total").over(by_day), F.lit(0)).alias("_earlier"))
    return (rows.join(totals, KEYS, "inner")
                .withColumn(name, (F.col("_earlier") + F.col("_in_day")).cast("bigint"))
                .drop("_v", "_in_day", "_earlier"))
