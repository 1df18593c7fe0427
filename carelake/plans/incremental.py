"""Marts that follow loads of the admissions feed without being rebuilt.

A corrected admission changes the risk features of all admissions of its
patient, and with them the figures of every hospital and quarter that saw the
patient.  So a load recomputes the features of the patients it touches, as they
were and as they are now.  The readmission mart is kept as sums per hospital
and quarter, from which the old features are taken away and to which the new
ones are added; the summaries of the touched patients are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators import marts
from carelake.operators.features import features_from_raw
from carelake.operators.staging import clean_patients
from carelake.plans.ingest import load_admission_feed
from carelake.plans.refresh import store_features, write_mart
from carelake.schemas import ADMISSION_VALUE_COLUMNS
from carelake.session import materialize, stored
from carelake.sources.keyed_table import KeyedTable
from carelake.sources.store import Store

SUMS = "hospital_quarter_sums"
READMISSIONS, PATIENTS = "mart_readmission_analysis", "mart_patient_summary"


def changed_admissions(before: DataFrame, after: DataFrame, loaded: DataFrame) -> DataFrame:
    """Admissions among the ``loaded`` ids whose row is new or differs: (admission_id, patients).

    ``patients`` are the patient ids before and after.
    """
    row = F.struct(*ADMISSION_VALUE_COLUMNS)
    ids = loaded.select("admission_id").distinct()
    now = after.join(ids, "admission_id", "left_semi").select("admission_id", row.alias("now"))
    was = before.join(ids, "admission_id", "left_semi").select("admission_id", row.alias("was"))
    return now.join(was, "admission_id", "left").where(~F.col("now").eqNullSafe(F.col("was"))).select(
        "admission_id", F.when(F.col("was").isNull(), F.array("now.patient_id"))
        .otherwise(F.array("now.patient_id", "was.patient_id")).alias("patients"))


class MaintainedMarts:
    """The readmission and patient marts of a store, kept up to date with its admissions."""

    def __init__(self, store: Store, parts: int = 64):
        self.store = store
        features = marts.mart_patient_summary(store_features(store))
        self.patients = KeyedTable(store.spark, f"{store.root}/marts/{PATIENTS}/by_patient", features.schema,
                                   "patient_id", parts)

    def build(self) -> None:
        """Build both marts from the store's current tables."""
        features = stored(store_features(self.store).select(marts.MART_FEATURES), "features")
        self._write_sums(marts.hospital_quarter_sums(features))
        self.patients.fill(marts.mart_patient_summary(features))

    def _write_sums(self, sums: DataFrame) -> None:
        self.store.write_snapshot(f"marts/{SUMS}", sums)
        write_mart(self.store, READMISSIONS, marts.readmission_mart(self.store.read(f"marts/{SUMS}")))

    def _features(self, admissions: DataFrame) -> DataFrame:
        """Features of some admissions, which hold all of their patients' admissions."""
        read = self.store.read
        diagnoses = read("diagnoses").join(admissions.select("admission_id"), "admission_id", "left_semi")
        return features_from_raw(admissions, read("patients"), read("hospitals"), diagnoses)

    def _without_patient(self, admissions: DataFrame) -> DataFrame:
        """Admissions that the patient mart pools in its row without a patient."""
        known = clean_patients(self.store.read("patients")).select("patient_id")
        return admissions.join(known, "patient_id", "left_anti")

    def follow(self, before: DataFrame, after: DataFrame, loaded: DataFrame) -> DataFrame:
        """Bring the marts from the admissions ``before`` a load to those ``after`` it.

        ``loaded`` has the admission ids of the load.  Returns the patient
        summaries that changed: ``change`` is 'added', 'updated' or 'removed',
        the other columns are the new row, or the old one of a removed patient.
        """
        changed = materialize(changed_admissions(before, after, loaded))
        patients = changed.select(F.explode("patients").alias("patient_id")).where("patient_id IS NOT NULL").distinct()

        def touched(admissions: DataFrame) -> DataFrame:
            alone = admissions.where("patient_id IS NULL").join(changed, "admission_id", "left_semi")
            return admissions.join(patients, "patient_id", "left_semi").select(admissions.columns).unionByName(alone)

        gone, come = (stored(self._features(touched(admissions)), "features") for admissions in (before, after))
        self._write_sums(marts.changed_quarter_sums(self.store.read(f"marts/{SUMS}"), gone, come))

        new = marts.mart_patient_summary(come.where("patient_id IS NOT NULL"))
        keys = patients
        if not gone.unionByName(come).where("patient_id IS NULL").isEmpty():
            pooled = self._features(self._without_patient(after).select(after.columns))
            new = new.unionByName(marts.mart_patient_summary(pooled))
            keys = patients.unionByName(patients.sparkSession.createDataFrame([(None,)], patients.schema))
        return self._replace_patients(keys, new)

    def _replace_patients(self, keys: DataFrame, new: DataFrame) -> DataFrame:
        key, names = F.col("patient_id"), self.patients.schema.names
        keyed = keys.select(key.alias("of"))
        old = self.patients.read().join(keyed, key.eqNullSafe(F.col("of")), "left_semi")
        now, was = (rows.select(key.alias(f"{name}_key"), F.struct(*names).alias(name))
                    for name, rows in (("now", new), ("was", old)))
        both = now.join(was, F.col("now_key").eqNullSafe(F.col("was_key")), "full_outer").where(
            ~F.col("now").eqNullSafe(F.col("was")))
        change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("updated")
        rows = materialize(both.select(change.alias("change"), F.coalesce("now", "was").alias("row"))
                           .select("change", "row.*"))
        self.patients.replace(rows, rows.where("change <> 'removed'"))
        return rows


def refresh_after_feed(marts_of: MaintainedMarts, feed_lines: DataFrame) -> DataFrame:
    """Load the admissions feed into the store, bring the marts up to date, and return the changed patient summaries."""
    store = marts_of.store
    before = store.read("admissions")
    result = load_admission_feed(store, feed_lines)
    if result.error:
        raise RuntimeError(result.error)
    return marts_of.follow(before, store.read("admissions"), feed_lines)
