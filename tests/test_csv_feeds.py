"""Delivered CSV feeds: header matching, quoting, typing rules, defaults and loading (made-up files)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carelake.plans import ingest
from carelake.session import shared_dir
from carelake.sources.csv_feeds import read_csv_feed
from carelake.sources.store import Store

# Made-up hospital rows: CRLF line ends, a quoted name with a comma and doubled quotes,
# columns in a different order from the table, and flags spelled several ways.
HOSPITALS_CSV = (
    'state,hospital_id,hospital_name,city,bed_count,hospital_type,teaching_flag\r\n'
    'MA,H0001,"General, ""North"" Campus",Boston, 250 ,Acute Care, YES \r\n'
    'ny,H0002,Small Clinic,,40,Critical Access,t\r\n'
    'TX,H0003,Plain,Austin,,Teaching,\r\n'
)

# Made-up admissions without an icu_hours column (it defaults to 0).
ADMISSIONS_CSV = (
    "admission_id,patient_id,hospital_id,admit_date,discharge_date,admission_type,primary_diagnosis_code,"
    "primary_diagnosis_desc,los_days,readmitted_30_days,discharge_disposition,total_charges\n"
    "A1,P1,H0001,2024-01-02, 2024-01-05 ,Emergency,I10,desc,3,1,Home,1234.5\n"
    "A2,P2,H0002,2024-02-01,,Elective,J18,,,no,SNF,\n"
)


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_bytes(text.encode())
    return str(path)


def test_typing_by_header(spark, tmp_path):
    rows = {r["hospital_id"]: r for r in read_csv_feed(spark, _write(tmp_path, "hospitals.csv", HOSPITALS_CSV),
                                                       "hospitals").collect()}
    assert rows["H0001"]["hospital_name"] == 'General, "North" Campus'
    assert rows["H0001"]["bed_count"] == 250 and rows["H0001"]["teaching_flag"] is True
    assert rows["H0002"]["teaching_flag"] is False and rows["H0002"]["city"] == ""
    assert rows["H0003"]["bed_count"] is None and rows["H0003"]["teaching_flag"] is False
    assert rows["H0002"]["state"] == "ny"


def test_absent_column_default_and_dates(spark, tmp_path):
    rows = {r["admission_id"]: r for r in read_csv_feed(spark, _write(tmp_path, "admissions.csv", ADMISSIONS_CSV),
                                                        "admissions").collect()}
    a1, a2 = rows["A1"], rows["A2"]
    assert a1["discharge_date"] == dt.date(2024, 1, 5) and a1["total_charges"] == Decimal("1234.50")
    assert a1["readmitted_30_days"] is True and a1["icu_hours"] == 0
    assert a2["discharge_date"] is None and a2["los_days"] is None and a2["readmitted_30_days"] is False


def test_folder_load_commits_each_table(spark, tmp_path):
    folder = tmp_path / "feeds"
    folder.mkdir()
    _write(folder, "hospitals.csv", HOSPITALS_CSV)
    _write(folder, "admissions.csv", ADMISSIONS_CSV)
    store = Store(spark, shared_dir(spark, "csv-load"))
    summary = {r["table_name"]: r for r in ingest.ingest_csv_folder(store, str(folder)).collect()}
    assert summary["hospitals"]["stored_rows"] == 3 and summary["admissions"]["stored_rows"] == 2
    assert store.read("load_runs").collect()[0]["status"] == "success"
    again = ingest.ingest_csv_folder(store, str(folder))
    assert {r["table_name"]: r["stored_rows"] for r in again.collect()} == {"hospitals": 3, "admissions": 2}


# Made-up patients with an age that is not a number: the patients load fails.
BAD_PATIENTS_CSV = "patient_id,age,gender\nP1,forty,F\n"


def test_failed_table_keeps_earlier_tables_and_logs_failure(spark, tmp_path):
    folder = tmp_path / "feeds"
    folder.mkdir()
    _write(folder, "hospitals.csv", HOSPITALS_CSV)
    _write(folder, "patients.csv", BAD_PATIENTS_CSV)
    _write(folder, "admissions.csv", ADMISSIONS_CSV)
    store = Store(spark, shared_dir(spark, "csv-fail"))
    summary = {r["table_name"]: r["status"] for r in ingest.ingest_csv_folder(store, str(folder)).collect()}
    assert summary == {"hospitals": "loaded", "patients": "failed"}
    assert store.read("hospitals").count() == 3
    assert store.versions("patients") == [] and store.versions("admissions") == []
    run = store.read("load_runs").collect()[0]
    assert run["status"] == "failed" and "patients" in run["error_message"]
