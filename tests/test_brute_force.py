"""Queries without an expected-result SQL statement, checked against direct pandas computations on the odd tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest

from carelake.plans import jobs

from support_data import data_dir

SCALE = "odd"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SCALE)


@pytest.fixture(scope="module")
def clean_adm(spark, folder):
    return jobs.clean_admissions(spark, folder).toPandas()


def _ordered(adm: pd.DataFrame) -> pd.DataFrame:
    known = adm[adm.patient_id.notna()].copy()
    return known.sort_values(["patient_id", "admit_date", "admission_id"])


def test_gap_days_and_episodes(spark, folder, clean_adm):
    known = _ordered(clean_adm)
    want_gap = {}
    want_eps = []
    for pid, g in known.groupby("patient_id", sort=False):
        rows = g.to_dict("records")
        ep = 0
        for i, r in enumerate(rows):
            nxt = rows[i + 1] if i + 1 < len(rows) else None
            gap = None
            if nxt is not None and r["discharge_date"] is not None and not pd.isna(r["discharge_date"]):
                gap = (nxt["admit_date"] - r["discharge_date"]).days
            want_gap[r["admission_id"]] = (nxt["admission_id"] if nxt else None, gap)
            prev = rows[i - 1] if i else None
            if prev is None or pd.isna(prev["discharge_date"]) or (r["admit_date"] - prev["discharge_date"]).days > 30:
                ep += 1
                want_eps.append([pid, ep, r["admission_id"], 0])
            want_eps[-1][3] += 1
    got = {r["admission_id"]: (r["next_admission_id"], r["gap_days"]) for r in jobs.readmission_gap_days(spark, folder).collect()}
    assert got == want_gap
    got_eps = sorted((r["patient_id"], r["episode_no"], r["first_admission_id"], r["admissions"])
                     for r in jobs.readmission_episodes(spark, folder).collect())
    assert got_eps == sorted(tuple(e) for e in want_eps)


def test_sharing_components(spark, folder, clean_adm):
    links = clean_adm.dropna(subset=["patient_id", "hospital_id"])[["patient_id", "hospital_id"]].drop_duplicates()
    parent = {h: h for h in links.hospital_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in links.groupby("patient_id"):
        hs = list(g.hospital_id)
        for h in hs[1:]:
            a, b = find(hs[0]), find(h)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for h in parent:
        members[find(h)].append(h)
    want = {h: (min(m), len(m)) for m in members.values() for h in m}
    got = {r["hospital_id"]: (r["component_id"], r["component_size"])
           for r in jobs.hospital_sharing_components(spark, folder).collect()}
    assert got == want


def test_transfer_rank(spark, folder, clean_adm):
    known = _ordered(clean_adm)
    w = defaultdict(int)
    for _, g in known.groupby("patient_id", sort=False):
        hs = list(g.hospital_id)
        for a, b in zip(hs, hs[1:]):
            if a is not None and b is not None and not pd.isna(a) and not pd.isna(b) and a != b:
                w[(a, b)] += 1
    nodes = sorted({x for e in w for x in e})
    n = len(nodes)
    out = defaultdict(int)
    for (a, _), c in w.items():
        out[a] += c
    rank = {v: 1 / n for v in nodes}
    for _ in range(500):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: (1 - 0.85) / n + 0.85 * dangling / n for v in nodes}
        for (a, b), c in w.items():
            new[b] += 0.85 * rank[a] * c / out[a]
        rank = new
    got = {r["hospital_id"]: r["score"] for r in jobs.hospital_transfer_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert math.isclose(got[v], rank[v], rel_tol=1e-6)


def test_auc_and_calibration(spark, folder):
    f = jobs.readmission_features_one_row(spark, folder).toPandas()
    f = f[f.readmitted_30_days.notna()]
    pos = f[f.readmitted_30_days].readmission_risk_score.astype(float).tolist()
    neg = f[~f.readmitted_30_days.astype(bool)].readmission_risk_score.astype(float).tolist()
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    got = jobs.risk_score_auc(spark, folder).collect()[0]
    assert got["positives"] == len(pos) and got["negatives"] == len(neg)
    assert math.isclose(got["auc"], wins / (len(pos) * len(neg)), rel_tol=1e-12)
    s = f.sort_values(["readmission_risk_score", "admission_id"]).reset_index(drop=True)
    n = len(s)
    s["decile"] = [math.ceil(10 * (i + 1) / n) for i in range(n)]
    want = s.groupby("decile").agg(admissions=("admission_id", "count")).admissions.to_dict()
    got_c = {r["decile"]: r["admissions"] for r in jobs.risk_score_calibration(spark, folder).collect()}
    assert got_c == want


def test_percent_rank(spark, folder):
    costs = jobs.clean_costs(spark, folder).toPandas()
    got = {r["cost_id"]: (r["percent_rank"], r["peer_rows"]) for r in jobs.drg_charge_percentile(spark, folder).collect()}
    for (_, _), g in costs.groupby(["drg_code", "year"], dropna=False):
        vals = list(g.avg_covered_charges)
        for cid, v in zip(g.cost_id, vals):
            smaller = sum(x < v for x in vals)
            want = 0.0 if len(vals) == 1 else smaller / (len(vals) - 1)
            assert math.isclose(got[cid][0], want) and got[cid][1] == len(vals)


def test_top_pairs_and_repeats(spark, folder):
    dx = jobs.clean_diagnoses(spark, folder).toPandas()
    dx = dx[dx.admission_id.notna()]
    pairs = defaultdict(int)
    for _, g in dx.groupby("admission_id"):
        codes = sorted(set(g.icd_code))
        for i, a in enumerate(codes):
            for b in codes[i + 1:]:
                pairs[(a, b)] += 1
    want = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [((r["code_a"], r["code_b"]), r["admissions"]) for r in jobs.top_diagnosis_pairs(spark, folder).collect()]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == want
    rep = dx.groupby(["admission_id", "icd_code"]).diagnosis_id.apply(sorted)
    rep = {k: v for k, v in rep.items() if len(v) > 1}
    got_rep = {(r["admission_id"], r["icd_code"]): list(r["diagnosis_ids"])
               for r in jobs.repeated_diagnosis_codes(spark, folder).collect()}
    assert got_rep == rep


def test_approximations_within_bounds(spark, folder, clean_adm):
    a = clean_adm.dropna(subset=["hospital_id", "patient_id"])
    exact = a.groupby(["hospital_id", "admit_year"]).patient_id.nunique().to_dict()
    for r in jobs.approx_distinct_patients(spark, folder).collect():
        e = exact[(r["hospital_id"], r["admit_year"])]
        assert abs(r["patients_estimate"] - e) <= max(5, 0.05 * e)
    c = clean_adm.dropna(subset=["hospital_id", "total_charges"])
    groups = {k: sorted(g.total_charges) for k, g in c.groupby(["hospital_id", "admit_year"])}
    for r in jobs.approx_charge_quantiles(spark, folder).collect():
        vals = groups[(r["hospital_id"], r["admit_year"])]
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
