"""Rebuilding staging and the marts, and the daily refresh job.

The readmission features feed two marts; they are written once during a
rebuild so both marts read them instead of recomputing the joins and
history counts.  A rebuild writes a mart as a new snapshot, which takes the
old one's place once it is complete; a failed write leaves the old mart as it
was.  The readmission and cost marts are partitioned by year so year filters
prune files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.operators import marts, quality, staging
from carelake.operators.features import features_from_raw
from carelake.plans.ingest import ingest_all
from carelake.schemas import RAW_TABLES
from carelake.sources.runlog import log_run, utc_now
from carelake.session import materialize, stored
from carelake.sources.store import Store

MART_NAMES = ("mart_readmission_analysis", "mart_cost_analysis", "mart_patient_summary")
STAGING_VIEWS = {
    "stg_hospitals": ("hospitals", staging.clean_hospitals),
    "stg_patients": ("patients", staging.clean_patients),
    "stg_admissions": ("admissions", staging.clean_admissions),
    "stg_diagnoses": ("diagnoses", staging.clean_diagnoses),
    "stg_medicare_costs": ("medicare_costs", staging.clean_costs),
}
# Partition column of each mart written to storage (None: not partitioned).
MART_PARTITIONS = {
    "mart_readmission_analysis": "admit_year",
    "mart_cost_analysis": "year",
    "mart_patient_summary": None,
}
# Order of rows in a written mart.  Its files hold ranges of this order that
# don't overlap, so a year has few files and min/max statistics prune the rest.
# (column, descending) pairs; descending puts NULLs first for rates and last
# for money, as the marts' readers list them.
MART_ORDER = {
    "mart_readmission_analysis": [("admit_year", False), ("readmission_rate_pct", True)],
    "mart_cost_analysis": [("year", False), ("total_write_off_estimate", True)],
    "mart_patient_summary": [("total_lifetime_charges", True)],
}
_NULLS_FIRST_WHEN_DESCENDING = {"readmission_rate_pct"}


def _sort_key(col: str, descending: bool):
    c = F.col(col)
    if not descending:
        return c.asc_nulls_last()
    return c.desc_nulls_first() if col in _NULLS_FIRST_WHEN_DESCENDING else c.desc_nulls_last()


REFRESH_DAG = "daily_refresh"


def register_staging(spark: SparkSession, store: Store) -> dict[str, DataFrame]:
    """Register the cleaned tables as temporary views and return them."""
    out = {}
    for view, (table, cleaner) in STAGING_VIEWS.items():
        df = cleaner(store.read(table))
        df.createOrReplaceTempView(view)
        out[view] = df
    return out


def store_features(store: Store) -> DataFrame:
    """Readmission features of the store's current tables."""
    return features_from_raw(*(store.read(table) for table in ("admissions", "patients", "hospitals", "diagnoses")))


def build_marts(store: Store, features: DataFrame, layers: tuple[str, ...] = MART_NAMES) -> dict[str, DataFrame]:
    """The chosen marts as lazy DataFrames from the store's current tables and their features."""
    out: dict[str, DataFrame] = {}
    if "mart_readmission_analysis" in layers:
        out["mart_readmission_analysis"] = marts.mart_readmission_analysis(features)
    if "mart_patient_summary" in layers:
        out["mart_patient_summary"] = marts.mart_patient_summary(features)
    if "mart_cost_analysis" in layers:
        out["mart_cost_analysis"] = marts.mart_cost_analysis(
            staging.clean_costs(store.read("medicare_costs")), staging.clean_hospitals(store.read("hospitals")))
    return out


def mart_path(store: Store, name: str) -> str:
    """Folder of a mart's current snapshot."""
    path = store.current_path(f"marts/{name}")
    if path is None:
        raise FileNotFoundError(f"{name} has not been built in {store.root}")
    return path


def write_mart(store: Store, name: str, df: DataFrame) -> str:
    """Replace a mart as a whole; readers see the old one until the new one is complete."""
    if name in MART_ORDER:
        order = [_sort_key(c, d) for c, d in MART_ORDER[name]]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return store.write_snapshot(f"marts/{name}", df, MART_PARTITIONS.get(name))


def read_mart(spark: SparkSession, store: Store, name: str, schema: StructType) -> DataFrame:
    """Read a written mart, also an empty one, in its declared column order."""
    return spark.read.schema(schema).parquet(mart_path(store, name)).select(*schema.names)


def rebuild_marts(spark: SparkSession, store: Store, layers: tuple[str, ...] = MART_NAMES) -> DataFrame:
    """Register staging views and fully replace the chosen marts; one summary row per mart."""
    register_staging(spark, store)
    features = store_features(store)
    if len({"mart_readmission_analysis", "mart_patient_summary"} & set(layers)) > 1:
        features = stored(features.select(marts.MART_FEATURES), "features")
    rows = []
    for name, df in build_marts(store, features, layers).items():
        write_mart(store, name, df)
        written = read_mart(spark, store, name, df.schema)
        written.createOrReplaceTempView(name)
        rows.append((name, mart_path(store, name), written.count()))
    return spark.createDataFrame(rows, "mart string, path string, rows bigint")


def read_marts(spark: SparkSession, store: Store) -> dict[str, DataFrame]:
    """All marts as last written."""
    return {name: read_mart(spark, store, name, df.schema)
            for name, df in build_marts(store, store_features(store)).items()}


def mart_report(spark: SparkSession, store: Store) -> DataFrame:
    """Quality assertions on the store's tables and the marts as last written."""
    written = read_marts(spark, store)
    return quality.quality_report({t: store.read(t) for t in RAW_TABLES}, *(written[name] for name in MART_NAMES))


def daily_refresh(spark: SparkSession, store: Store, feeds: dict[str, DataFrame], strict: bool = True) -> DataFrame:
    """Load feeds, gate on row counts, rebuild staging and marts, run the assertions, log the run.

    The gate stops the job before the marts when any table is under its
    minimum; a failed assertion fails the run after the marts are written and
    raises, unless ``strict`` is off.  Returns the quality report.
    """
    start = utc_now()
    rows = 0
    try:
        loaded = ingest_all(store, feeds).collect()
        rows = sum(r["input_rows"] or 0 for r in loaded)
        failed = [r["table_name"] for r in loaded if r["status"] != "loaded"]
        if failed:
            raise ValueError(f"feeds failed to load: {failed}")
        tables = {t: store.read(t) for t in RAW_TABLES}
        quality.raise_if_failed(quality.row_count_gate(tables), "row count gate")
        rebuild_marts(spark, store)
        report = materialize(mart_report(spark, store))
        failures = report.filter(~F.col("passed")).count()
        status = "success" if failures == 0 else "failed"
        error = None if failures == 0 else f"{failures} quality assertions failed"
    except Exception as exc:
        log_run(store, REFRESH_DAG, start, rows, "failed", f"{type(exc).__name__}: {exc}", run_type="refresh")
        raise
    log_run(store, REFRESH_DAG, start, rows, status, error, run_type="refresh")
    if strict and error:
        raise ValueError(error)
    return report


# Tests of the stored marts: (mart, column, test, condition that a wrong row meets).
MART_TESTS = [
    ("mart_readmission_analysis", "hospital_id", "not_null", "hospital_id IS NULL"),
    ("mart_readmission_analysis", "readmission_rate_pct", "not_null", "readmission_rate_pct IS NULL"),
    ("mart_readmission_analysis", "readmission_rate_pct", "accepted_range", "readmission_rate_pct NOT BETWEEN 0 AND 100"),
    ("mart_cost_analysis", "hospital_id", "not_null", "hospital_id IS NULL"),
    ("mart_cost_analysis", "drg_code", "not_null", "drg_code IS NULL"),
    ("mart_patient_summary", "patient_id", "not_null", "patient_id IS NULL"),
    ("mart_patient_summary", "total_admissions", "accepted_range", "total_admissions < 1"),
]


def mart_tests(written: dict[str, DataFrame]) -> DataFrame:
    """One row per test of the marts, with the number of wrong rows."""
    out = []
    for mart in MART_NAMES:
        own = [(column, test, F.count_if(F.expr(wrong))) for name, column, test, wrong in MART_TESTS if name == mart]
        counts = written[mart].agg(F.count(F.lit(1)).alias("mart_rows"), F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(test).alias("test"), failures.alias("failures"))
            for column, test, failures in own]).alias("tests"))
        out.append(counts.select(F.lit(mart).alias("table_name"), "mart_rows", F.explode("tests").alias("t")).select(
            "table_name", "t.column_name", "t.test", "mart_rows", "t.failures"))
    patients = written["mart_patient_summary"].groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = F.coalesce(F.sum(F.expr("CASE WHEN patient_id IS NOT NULL AND n > 1 THEN n ELSE 0 END")), F.lit(0))
    out.append(patients.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("mart_rows"), repeated.alias("failures")).select(
        F.lit("mart_patient_summary").alias("table_name"), F.lit("patient_id").alias("column_name"),
        F.lit("unique").alias("test"), "mart_rows", "failures"))
    return reduce(DataFrame.unionByName, out).withColumn("passed", F.col("failures") == 0)


def rebuild_and_test(spark: SparkSession, store: Store, strict: bool = True) -> DataFrame:
    """Rebuild all marts from the store's current tables and test them as written.

    A failed test is logged as a failed run and raises, unless ``strict`` is
    off; the new marts stay in place either way.  Returns all tests.
    """
    start = utc_now()
    rows = rebuild_marts(spark, store).agg(F.sum("rows")).first()[0]
    report = materialize(mart_tests(read_marts(spark, store)))
    failed = report.filter("NOT passed").count()
    error = f"{failed} mart tests failed" if failed else None
    log_run(store, "rebuild_marts", start, rows, "failed" if failed else "success", error, run_type="rebuild")
    if strict and error:
        raise ValueError(error)
    return report
