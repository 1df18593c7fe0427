"""Overlapping stays and drifting feed files, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from support_data import data_dir

from carelake.plans import jobs
from carelake.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overlapping_stays(spark, scale):
    stays = defaultdict(list)
    for row in jobs.clean_admissions(spark, data_dir(scale)).collect():
        until = row.discharge_date or row.admit_date + dt.timedelta(days=row.los_days or 0)
        if row.patient_id is not None and until > row.admit_date:
            stays[row.patient_id].append((row.admit_date, until, row.hospital_id, row.total_charges))
    want = set()
    for patient, own in stays.items():
        chains = []
        for stay in sorted(own, key=lambda stay: stay[:2]):
            if chains and stay[0] < max(other[1] for other in chains[-1]):
                chains[-1].append(stay)
            else:
                chains.append([stay])
        for chain in chains:
            if len(chain) > 1:
                nights = [start + dt.timedelta(days=n) for start, until, *_ in chain for n in range((until - start).days)]
                charges = [stay[3] for stay in chain if stay[3] is not None]
                want.add((patient, chain[0][0], max(stay[1] for stay in chain), len(chain),
                          len({stay[2] for stay in chain} - {None}), len(nights), len(nights) - len(set(nights)),
                          sum(charges) if charges else None))
    got = jobs.overlapping_stays(spark, data_dir(scale)).collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_drift(spark, scale):
    columns = ["patient_id", "hospital_id", "primary_diagnosis_code", "admission_type", "discharge_disposition", "los_days",
               "readmitted_30_days"]

    def text(value) -> str | None:
        return None if value is None else str(value).strip(" ").lower() or None

    stored = read_table(spark, data_dir(scale), "admissions").collect()
    files = defaultdict(list)
    for row in jobs.feed_typed_lines(spark, data_dir(scale)).collect():
        files[row.file_name].append(row)
    got = {(row.file_name, row.column_name): row for row in jobs.feed_drift_report(spark, data_dir(scale)).collect()}
    assert len(got) == len(files) * len(columns)
    for column in columns:
        known = Counter(text(row[column]) for row in stored)
        empty = known.pop(None, 0)
        for name, lines in files.items():
            own = Counter(text(row[column]) for row in lines)
            missing = own.pop(None, 0)
            row, filled, held = got[name, column], sum(own.values()), sum(known.values())
            assert row.lines == len(lines)
            assert row.missing_pct == pytest.approx(100 * missing / len(lines))
            assert row.stored_missing_pct == pytest.approx(100 * empty / len(stored))
            assert row.unseen_pct == (pytest.approx(100 * sum(n for value, n in own.items() if value not in known) / filled)
                                      if filled else None)
            distance = sum(abs(own[v] / filled - known[v] / held) for v in {*own, *known}) / 2 if filled and held else None
            assert row.distance == (None if column in columns[:3] or distance is None else pytest.approx(distance, abs=1e-9))


def test_drift_from_an_empty_store(spark):
    from carelake.operators.feed_checks import feed_drift_report

    stored, feed = (read_table(spark, data_dir("sf0.001"), name) for name in ("admissions", "admission_feed"))
    rows = feed_drift_report(stored.limit(0), feed).collect()
    assert rows and all((row.stored_missing_pct, row.distance) == (None, None) for row in rows)
    assert {row.unseen_pct for row in rows} <= {100.0, None}
