"""Admissions for research: no identities, yet each patient's stays stay linked."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.sequences import running_sum
from carelake.session import materialize

EXTRACT_COLUMNS = ["patient_key", "stay_no", "days_since_first", "first_year", "age_group", "gender", "patient_state",
                   "admission_type", "primary_diagnosis_code", "los_days", "discharge_disposition", "readmitted_30_days"]


def keyed_digest(column: str, secret: str) -> Column:
    """HMAC-SHA256 of a text column, in hexadecimal.

    The secret travels inside the function, so neither plans nor event logs
    show it, as they would a literal.
    """
    if not secret:
        raise ValueError("patient keys need a secret")
    key = secret.encode()

    def digest(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest()
                         for v in values.to_pylist()], pa.string())

    return F.arrow_udf(digest, "string")(column)


def _shared_traits(patients: DataFrame, k: int) -> DataFrame:
    """(traits, shown): what may be shown of each combination of traits; those still too rare are absent.

    Works on counts per combination, of which there are few.
    """
    sizes = patients.groupBy("traits").agg(F.count("*").alias("n")).withColumn(
        "shown", F.when(F.col("n") >= k, F.col("traits"))
        .otherwise(F.col("traits").withField("patient_state", F.lit(None).cast("string"))))
    enough = sizes.groupBy("shown").agg(F.sum("n").alias("n")).filter(F.col("n") >= k).select("shown")
    return sizes.join(enough, "shown").select("traits", "shown")


def deidentified_research_extract(admissions: DataFrame, secret: str, k: int = 11) -> DataFrame:
    """One row per stay, of patients whose traits at least ``k`` patients share.

    ``admissions`` are admissions with their patients. Traits are age group,
    gender, state and the year of the first admission. Where fewer than ``k``
    patients share all four, the state is hidden; patients whose traits are
    rare even then are left out, as are admissions of unknown patients.
    ``patient_key`` depends on patient and ``secret`` only. Dates become days
    since the patient's first admission.
    """
    known = materialize(admissions.filter("patient_id IS NOT NULL").select(
        "patient_id", "admission_id", "admit_date", "age_group", "gender", "patient_state", "admission_type",
        "primary_diagnosis_code", "los_days", "discharge_disposition", "readmitted_30_days"))
    patients = known.groupBy("patient_id").agg(
        F.min("admit_date").alias("first_day"),
        F.expr("min(struct(age_group, trim(gender) AS gender, trim(patient_state) AS patient_state)) AS t")).selectExpr(
        "patient_id", "first_day",
        "struct(year(first_day) AS first_year, t.age_group, t.gender, t.patient_state) AS traits")
    shown = patients.join(_shared_traits(patients, k), "traits").select(
        "patient_id", keyed_digest("patient_id", secret).alias("patient_key"), "first_day", "shown.*")
    stays = running_sum(known.drop("age_group", "gender", "patient_state"), F.lit(1), "stay_no")
    return stays.join(shown, "patient_id").withColumns({
        "stay_no": F.col("stay_no").cast("int"),
        "days_since_first": F.datediff("admit_date", "first_day")}).select(*EXTRACT_COLUMNS)


def write_research_extract(admissions: DataFrame, secret: str, path: str, k: int = 11) -> DataFrame:
    """Write the extract to the new folder ``path`` and return it as stored.

    Rows are ordered by patient key, so that their place in the files tells
    nothing about the patient ids either.
    """
    extract = deidentified_research_extract(admissions, secret, k)
    extract.repartition("patient_key").sortWithinPartitions("patient_key", "stay_no").write.parquet(path)
    return extract.sparkSession.read.schema(extract.schema).parquet(path)
