"""Forecast of monthly admissions per hospital, with its error on the last months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import materialize


def monthly_admissions(adm: DataFrame) -> DataFrame:
    """Admissions per hospital and calendar month that has any; unknown hospitals are left out."""
    return (adm.filter("hospital_id IS NOT NULL")
               .groupBy("hospital_id", F.expr("CAST(trunc(admit_date, 'MM') AS DATE) AS month"))
               .agg(F.count("*").alias("admissions")))


def hospital_admission_forecast(adm: DataFrame, horizon: int = 6, recent: int = 24) -> DataFrame:
    """Each hospital's admissions in the ``horizon`` months after the data, and in the last ones of the data.

    A forecast is the hospital's level times the season of the calendar month.
    The season is that month's mean over all hospitals and years against the
    mean of all months, since one hospital has too few admissions to show it.
    The level is the hospital's monthly mean over the last ``recent`` months
    with the season taken out; months without admissions count as 0.

    Rows with split 'test' are forecast only from the months before them and
    carry the actual count; rows with split 'future' use all months. Where no
    month lies before the test months, their forecast is 0.
    """
    if horizon < 1 or recent < 1:
        raise ValueError("horizon and recent must be at least one month")
    counts = materialize(monthly_admissions(adm))
    # Two rows: the last month that each split may learn from.
    splits = counts.agg(F.min("month").alias("first"), F.max("month").alias("final")).filter("first IS NOT NULL").selectExpr(
        "first", f"inline(array(struct('test' AS split, add_months(final, -{horizon}) AS last), struct('future' AS split, final AS last)))")
    months = splits.filter("last >= first").selectExpr(
        "split", "last", "explode(sequence(first, last, INTERVAL 1 MONTH)) AS month")

    national = counts.groupBy("month").agg(F.sum("admissions").alias("n"))
    history = months.join(F.broadcast(national), "month", "left").selectExpr(
        "split", "last", "month", "month(month) AS calendar_month", "coalesce(n, 0) AS n")
    seasons = history.selectExpr(
        "split", "last", "month", "calendar_month",
        "avg(n) OVER (PARTITION BY split, calendar_month) / nullif(avg(n) OVER (PARTITION BY split), 0) AS season")
    learned = seasons.filter(f"month > add_months(last, -{recent})").selectExpr(
        "split", "month", "season", "count(*) OVER (PARTITION BY split) AS n_months")
    levels = (counts.join(F.broadcast(learned), "month").groupBy("hospital_id", "split")
              .agg(F.expr("sum(admissions / season) / first(n_months) AS level")))

    by_calendar = seasons.groupBy("split", "calendar_month").agg(F.first("season").alias("season"))
    asked = (splits.selectExpr("split", f"explode(sequence(add_months(last, 1), add_months(last, {horizon}), INTERVAL 1 MONTH))"
                               " AS month", "first")
             .filter("month >= first").withColumn("calendar_month", F.month("month"))
             .join(by_calendar, ["split", "calendar_month"], "left").select("split", "month", "season"))
    rows = counts.select("hospital_id").distinct().crossJoin(F.broadcast(asked))
    return (rows.join(levels, ["hospital_id", "split"], "left").join(counts, ["hospital_id", "month"], "left")
            .selectExpr("hospital_id", "month", "split",
                        "CASE WHEN split = 'test' THEN coalesce(admissions, 0) END AS admissions",
                        # A calendar month not seen yet has no season of its own.
                        "coalesce(level, 0D) * coalesce(season, 1D) AS predicted"))
