"""Data-quality checks.

Each check returns a DataFrame of violation counts or offending rows; all
per-table counts of one check are unioned into a single plan, so a check is
one Spark job however many tables it covers, and each table is read once
per check.  ``raise_if_failed`` turns a
report into a gate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.schemas import TABLE_KEYS, TEXT_LENGTHS

# Minimum row count of each raw table for a load to be trusted.
ROW_MINIMUMS = {
    "hospitals": 10,
    "patients": 100,
    "admissions": 500,
    "diagnoses": 500,
    "medicare_costs": 10,
}

# Columns each raw table must fill.
REQUIRED_COLUMNS = {
    "hospitals": ["hospital_id", "hospital_name", "state"],
    "patients": ["patient_id"],
    "admissions": ["admission_id", "admit_date"],
    "diagnoses": ["diagnosis_id", "admission_id", "icd_code"],
    "medicare_costs": ["cost_id"],
}

# (child table, child column, parent table, parent column)
REFERENCES = [
    ("admissions", "patient_id", "patients", "patient_id"),
    ("admissions", "hospital_id", "hospitals", "hospital_id"),
    ("diagnoses", "admission_id", "admissions", "admission_id"),
    ("medicare_costs", "hospital_id", "hospitals", "hospital_id"),
]

GENDER_CODES = ("M", "F", "U")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count_gate(tables: dict[str, DataFrame], minimums: dict[str, int] | None = None) -> DataFrame:
    """One row per table: row_count, minimum, passed."""
    minimums = minimums or ROW_MINIMUMS
    return _union([
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(minimum).cast("bigint").alias("minimum"),
            (F.col("row_count") >= minimum).alias("passed"))
        for name, minimum in minimums.items()
    ])


def raise_if_failed(report: DataFrame, what: str, passed_col: str = "passed") -> None:
    """Raise when any row of a check report has ``passed`` false, naming every failure."""
    failures = report.filter(~F.col(passed_col)).collect()
    if failures:
        lines = "\n".join(str(r.asDict()) for r in failures)
        raise ValueError(f"{what} failed:\n{lines}")


def not_null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """One row per column: NULLs (empty text is not NULL)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot(agg, table, cols, "nulls")


def _unpivot(one_row: DataFrame, table: str, cols: list[str], value_name: str) -> DataFrame:
    """Turn a one-row frame of per-column counts into one row per column."""
    out = one_row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias(value_name)) for c in cols
    ])).alias("r")).select(F.lit(table).alias("table_name"), "r.column_name", f"r.{value_name}")
    return out


def null_key_check(tables: dict[str, DataFrame], required: dict[str, list[str]] | None = None) -> DataFrame:
    required = required or REQUIRED_COLUMNS
    return _union([not_null_counts(tables[t], t, cols) for t, cols in required.items()])


def duplicate_key_check(tables: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """Key values occurring more than once, per table (partial counts before the shuffle)."""
    keys = keys or {t: TABLE_KEYS[t] for t in ROW_MINIMUMS}
    return _union([
        tables[t].filter(F.col(k).isNotNull()).groupBy(F.col(k).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
        .select(F.lit(t).alias("table_name"), F.col("key_value").cast("string"), "occurrences")
        for t, k in keys.items()
    ])


def orphan_reference_check(tables: dict[str, DataFrame], references=None) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row, per reference.

    References and the keys they point to are counted together, in one
    aggregation over all tables: a value that only children hold is missing.
    """
    def keys(table: str, column: str, reference: int, is_parent: bool) -> DataFrame:
        return tables[table].select(F.lit(reference).alias("reference"), F.col(column).alias("value"),
                                    F.lit(is_parent).alias("is_parent")).where("value IS NOT NULL")

    references = references or REFERENCES
    found = _union([keys(table, column, i, is_parent) for i, (child, own, parent, key) in enumerate(references)
                    for table, column, is_parent in ((child, own, False), (parent, key, True))])
    missing = (found.groupBy("reference", "value")
               .agg(F.count_if(~F.col("is_parent")).alias("n"), F.bool_or("is_parent").alias("known"))
               .where("NOT known").groupBy("reference")
               .agg(F.sum("n").alias("orphans"), F.count(F.lit(1)).alias("distinct_missing")))
    named = found.sparkSession.createDataFrame([(i, r[0], r[1]) for i, r in enumerate(references)],
                                               "reference int, child_table string, child_column string")
    return named.join(missing, "reference", "left").select(
        "child_table", "child_column", F.coalesce("orphans", F.lit(0)).alias("orphans"),
        F.coalesce("distinct_missing", F.lit(0)).alias("distinct_missing"))


def range_violations(df: DataFrame, table: str, col: str, low=None, high=None) -> DataFrame:
    """Rows outside an inclusive range; NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if low is not None:
        bad = bad | (c < F.lit(low))
    if high is not None:
        bad = bad | (c > F.lit(high))
    return df.agg(F.count_if(bad).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "violations")


def value_range_check(patients: DataFrame, m1: DataFrame, m3: DataFrame) -> DataFrame:
    return _union([
        range_violations(patients, "patients", "age", 0, 120),
        range_violations(m1, "mart_readmission_analysis", "readmission_rate_pct", 0, 100),
        range_violations(m3, "mart_patient_summary", "total_admissions", 1, None),
    ])


def domain_length_check(tables: dict[str, DataFrame], lengths: dict | None = None) -> DataFrame:
    """Gender codes outside M/F/U and text longer than its declared length (characters)."""
    lengths = lengths or TEXT_LENGTHS
    frames = []
    for table, cols in lengths.items():
        df = tables[table]
        exprs: list[Column] = []
        names: list[tuple[str, str, str]] = []
        if table == "patients":
            exprs.append(F.count_if(~F.col("gender").isin(*GENDER_CODES)).alias("gender__domain"))
            names.append(("gender", "domain", "gender__domain"))
        for col, n in cols:
            alias = f"{col}__length"
            exprs.append(F.count_if(F.length(col) > n).alias(alias))
            names.append((col, "length", alias))
        agg = df.agg(*exprs)
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(alias).cast("bigint").alias("violations"))
            for c, rule, alias in names])).alias("r")).select(
            F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.violations"))
    return _union(frames)


def _table_assertions(df: DataFrame, table: str, key: str | None, not_null: list[str],
                      ranges: list[tuple[str, str]]) -> DataFrame:
    """All assertions on one table from a single scan.

    Rows are grouped by the key (partial counts before the shuffle), which
    gives the key's repeats and its NULLs together; the other NULL and range
    counts are summed through the same grouping.  ``ranges`` holds
    (column, SQL condition that fails).
    """
    checks: list[tuple[str, str, str]] = []
    inner = [F.count(F.lit(1)).alias("_n")]
    for c in not_null:
        inner.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
        checks.append((c, "not_null", f"_null_{c}"))
    for c, failing in ranges:
        inner.append(F.count_if(F.expr(failing)).alias(f"_range_{c}"))
        checks.append((c, "accepted_range", f"_range_{c}"))
    if key is not None:
        grouped = df.groupBy(key).agg(*inner)
        outer = [F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))).alias("_unique")]
        checks.insert(0, (key, "unique", "_unique"))
    else:
        grouped = df.agg(*inner)
        outer = []
    outer += [F.sum(F.col(alias)).alias(alias) for _, _, alias in checks if alias != "_unique"]
    totals = grouped.agg(*outer)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(test).alias("test"),
                 F.coalesce(F.col(alias), F.lit(0)).cast("bigint").alias("failures"))
        for c, test, alias in checks]))
    return totals.select(rows.alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", "r.test", "r.failures",
        (F.col("r.failures") == 0).alias("passed"))


# Extra NOT NULL assertions on raw tables beyond their keys.
SOURCE_NOT_NULL = {
    "hospitals": ["state"],
    "admissions": ["patient_id", "admit_date"],
}


def quality_report(tables: dict[str, DataFrame], m1: DataFrame, m2: DataFrame, m3: DataFrame) -> DataFrame:
    """The source and mart assertions, one violation count per assertion.

    Each table and mart is read once; one row per (table, column, test).
    """
    checks: list[DataFrame] = []
    for t in ("hospitals", "patients", "admissions", "diagnoses", "medicare_costs"):
        key = TABLE_KEYS[t]
        checks.append(_table_assertions(tables[t], t, key, [key] + SOURCE_NOT_NULL.get(t, []), []))
    checks += [
        _table_assertions(m1, "mart_readmission_analysis", None, ["hospital_id", "readmission_rate_pct"],
                          [("readmission_rate_pct", "readmission_rate_pct < 0 OR readmission_rate_pct > 100")]),
        _table_assertions(m2, "mart_cost_analysis", None, ["hospital_id", "drg_code"], []),
        _table_assertions(m3, "mart_patient_summary", "patient_id", ["patient_id"],
                          [("total_admissions", "total_admissions < 1")]),
    ]
    return _union(checks)
