"""Streams over plain delivered files, written the way a hospital system writes them."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest

from carelake.schemas import ADMISSIONS, FEED_COLUMNS
from carelake.session import shared_dir
from carelake.sources.feed import read_feed_files
from carelake.sources.keyed_table import KeyedTable
from carelake.sources.store import Store
from carelake.streaming import feed_stream

NOW = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def deliver(folder, name: str, rows: list[list[str]], days_old: int = 0, header=FEED_COLUMNS) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    stamp = (NOW - dt.timedelta(days=days_old)).timestamp()
    os.utime(path, (stamp, stamp))


def line(admission: str, **changed: str) -> list[str]:
    """A made-up feed line."""
    own = dict.fromkeys(FEED_COLUMNS, "") | {"admission_id": admission, "hospital_id": "H1", "admit_date": "2024-05-20"}
    return list((own | changed).values())


@pytest.fixture
def store(spark):
    return KeyedTable(spark, f"{shared_dir(spark, 'plain-files')}/admissions", ADMISSIONS, "admission_id", parts=4)


def admissions(store: KeyedTable) -> dict:
    return {row.admission_id: row for row in store.read().collect()}


def test_plain_files_load_with_empty_text_and_short_lines(spark, store, tmp_path):
    land = str(tmp_path / "landing")
    short = line("c", patient_id="P3", primary_diagnosis_desc='said "ouch", left')[:10]
    deliver(land, "admissions_1.csv", [line("a", patient_id="P1"), line("b"), line(""), short])
    deliver(f"{land}/file_name=named", "part-1.csv", [line("d", total_charges="12.50")])
    feed_stream.upsert_feed_stream(spark, land, store, str(tmp_path / "state"))
    found = admissions(store)
    assert set(found) == {"a", "b", "c", "d", ""}
    assert found["b"].patient_id == "" and found["c"].primary_diagnosis_desc == 'said "ouch", left'
    assert found["c"].discharge_disposition is None and found["b"].discharge_disposition == ""
    deliver(land, "admissions_0.csv", [line("old"), line("a", patient_id="older")], days_old=400)
    feed_stream.upsert_feed_stream(spark, land, store, str(tmp_path / "state"))
    assert "old" in admissions(store) and admissions(store)["a"].patient_id == "P1"
    batch = {row.admission_id: row for row in read_feed_files(spark, land).collect()}
    assert batch["c"].total_charges is None and batch["b"].patient_id == "" and batch["d"].file_name == "named"


def test_a_wrong_header_is_refused(spark, store, tmp_path):
    land = str(tmp_path / "landing")
    deliver(land, "admissions_1.csv", [line("a")], header=[*FEED_COLUMNS[:-1], "something_else"])
    with pytest.raises(Exception, match="(?i)header"):
        feed_stream.upsert_feed_stream(spark, land, store, str(tmp_path / "state"))
    assert store.read().schema == ADMISSIONS and store.read().isEmpty()


def test_every_file_is_read_by_its_own_header(spark, store, tmp_path):
    land = str(tmp_path / "landing")
    rows = [line(name, patient_id=f"P{name}", hospital_id=f"H{name}", total_charges="1.50") for name in "abc"]
    turned = list(reversed(FEED_COLUMNS))
    deliver(land, "admissions_1.csv", rows[:1])
    deliver(land, "admissions_2.csv", [rows[1][::-1]], header=turned, days_old=1)
    deliver(land, "admissions_3.csv", [["new", *rows[2][::-1], "x"]], header=["\ufeffextra", *turned, "note"], days_old=2)
    batch = {row.admission_id: row for row in read_feed_files(spark, land).collect()}
    feed_stream.upsert_feed_stream(spark, land, store, str(tmp_path / "state"))
    for found in (batch, admissions(store)):
        assert set(found) == set("abc")
        for name, row in found.items():
            assert (row.patient_id, row.hospital_id, float(row.total_charges)) == (f"P{name}", f"H{name}", 1.5)
    deliver(land, "admissions_4.csv", [rows[0][:-1]], header=FEED_COLUMNS[:-1])
    with pytest.raises(Exception, match="admissions_4.csv lacks icu_hours"):
        read_feed_files(spark, land).collect()


def test_counts_survive_batches_without_keys_and_replays(spark, tmp_path):
    land = str(tmp_path / "landing")
    state = KeyedTable(spark, f"{shared_dir(spark, 'counts')}/counted", feed_stream.COUNTED_ADMISSIONS, "admission_id")
    deliver(land, "admissions_1.csv", [[]], days_old=9)
    for step in range(3):
        feed_stream.hospital_month_count_stream(spark, land, state, str(tmp_path / "counts"))
        deliver(land, f"admissions_{step + 2}.csv", [line("a"), line(f"b{step}")], days_old=8 - step)
    feed_stream.hospital_month_count_stream(spark, land, state, str(tmp_path / "counts"))
    assert [tuple(row) for row in feed_stream.hospital_month_counts(state).collect()] == [("H1", "2024-05", 4, 0)]


def test_a_replayed_batch_is_not_counted_again(spark, tmp_path):
    land = str(tmp_path / "landing")
    state = Store(spark, shared_dir(spark, "late"))
    deliver(land, "admissions_1.csv", [line("a"), line("b", admit_date="2024-01-01")])
    for checkpoint in ("first", "lost"):  # a lost checkpoint starts again from batch 0
        feed_stream.late_drop_stream(spark, land, state, str(tmp_path / checkpoint))
        assert [tuple(row) for row in feed_stream.arrival_day_counts(state).collect()] == [(NOW.date(), 2, 0)]
    deliver(land, "admissions_2.csv", [line("c"), line("d", admit_date="2024-01-01")], days_old=-1)
    feed_stream.late_drop_stream(spark, land, state, str(tmp_path / "first"))
    assert {tuple(row) for row in feed_stream.arrival_day_counts(state).collect()} == {
        (NOW.date(), 2, 0), (NOW.date() + dt.timedelta(days=1), 1, 1)}
