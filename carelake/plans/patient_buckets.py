"""Cleaned admissions, patients and diagnoses as catalog tables in buckets of patients.

The risk features join all three and count a patient's history.  In buckets of
the same patients, each task reads what it needs of all tables, and no row is
shuffled.  Writing the buckets costs one shuffle of each table, so they are for
tables that several jobs read between two loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.features import features_by_patient, patient_admissions, readmission_features
from carelake.operators.staging import clean_admissions, clean_diagnoses, clean_hospitals, clean_patients


class PatientBuckets:
    """Catalog tables whose names start with ``name``, under a shared folder.

    Choose ``buckets`` so that one of the admissions is a few hundred MB.
    Admissions without a patient, and their diagnoses, have tables of their
    own, as they would all fall in one bucket.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, buckets: int):
        self.spark, self.name, self.folder, self.buckets = spark, name, folder, buckets

    def _save(self, table: str, rows: DataFrame) -> None:
        # One task writes each bucket, so a bucket is one sorted file.
        (rows.where("patient_id IS NOT NULL").repartition(self.buckets, "patient_id")
         .write.bucketBy(self.buckets, "patient_id").sortBy("patient_id")
         .option("path", f"{self.folder}/{table}").saveAsTable(f"{self.name}_{table}"))

    def _save_others(self, table: str, rows: DataFrame) -> None:
        (rows.where("patient_id IS NULL").write.option("path", f"{self.folder}/other_{table}")
         .saveAsTable(f"{self.name}_other_{table}"))

    def build(self, admissions: DataFrame, patients: DataFrame, diagnoses: DataFrame) -> None:
        """Clean and write the raw tables; diagnoses get the patient of their admission."""
        stays = clean_admissions(admissions)
        found = clean_diagnoses(diagnoses).join(stays.select("admission_id", "patient_id"), "admission_id")
        self._save("patients", clean_patients(patients))
        for table, rows in (("admissions", stays), ("diagnoses", found)):
            self._save(table, rows)
            self._save_others(table, rows)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}_{table}")

    def features(self, hospitals: DataFrame) -> DataFrame:
        """``readmission_features`` of the stored tables.

        Buckets of patients also serve joins by patient and one more column,
        which Spark allows only with the setting made here.
        """
        self.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        patients, hospitals = self.read("patients"), clean_hospitals(hospitals)
        others = self.read("other_admissions")
        return features_by_patient(self.read("admissions"), patients, hospitals, self.read("diagnoses")).unionByName(
            readmission_features(patient_admissions(others, patients, hospitals), self.read("other_diagnoses"), stays=others))
