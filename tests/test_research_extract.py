"""The research extract against a plain computation, and what it must not reveal."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from support_data import data_dir

from carelake.operators import research
from carelake.plans import jobs
from carelake.session import shared_dir

SECRET = "made up for this test"


def _expected(rows, k: int) -> Counter:
    """Every stay of the extract without its patient key."""
    stays = defaultdict(list)
    for r in rows:
        if r.patient_id is not None:
            stays[r.patient_id].append(r)
    traits = {}
    for patient, own in stays.items():
        own.sort(key=lambda r: (r.admit_date, r.admission_id))
        strip = [None if x is None else x.strip(" ") for x in (own[0].gender, own[0].patient_state)]
        traits[patient] = (own[0].admit_date.year, own[0].age_group, *strip)
    sizes = Counter(traits.values())
    traits = {p: t if sizes[t] >= k else (*t[:3], None) for p, t in traits.items()}
    sizes = Counter(traits.values())
    return Counter((i, (r.admit_date - own[0].admit_date).days, *traits[p], r.admission_type, r.primary_diagnosis_code,
                    r.los_days, r.discharge_disposition, r.readmitted_30_days)
                   for p, own in stays.items() if sizes[traits[p]] >= k for i, r in enumerate(own, 1))


@pytest.mark.parametrize(("scale", "k"), [("sf0.01", 11), ("sf0.01", 40), ("odd", 3)])
def test_extract_by_brute_force(spark, scale, k):
    admissions = jobs.patient_admissions(spark, data_dir(scale))
    found = research.deidentified_research_extract(admissions, SECRET, k).collect()
    assert found and Counter(tuple(r)[1:] for r in found) == _expected(admissions.collect(), k)
    patients = defaultdict(set)
    for r in found:
        patients[r.first_year, r.age_group, r.gender, r.patient_state].add(r.patient_key)
    assert min(map(len, patients.values())) >= k
    assert len({(r.patient_key, r.stay_no) for r in found}) == len(found)


def test_patient_keys_depend_on_the_secret_and_hide_it(spark, capfd):
    admissions = jobs.patient_admissions(spark, data_dir("sf0.001"))
    first, again, other = (research.write_research_extract(admissions, secret, shared_dir(spark, "extract"), k=2)
                           for secret in (SECRET, SECRET, SECRET + "!"))
    keys = [{r.patient_key for r in df.select("patient_key").collect()} for df in (first, again, other)]
    assert keys[0] == keys[1] and not keys[0] & keys[2]
    assert not keys[0] & {r.patient_id for r in admissions.select("patient_id").collect()}
    research.deidentified_research_extract(admissions, SECRET, 2).explain("extended")
    printed = capfd.readouterr()
    assert "patient_id" in printed.out and SECRET not in printed.out + printed.err
    with pytest.raises(ValueError, match="secret"):
        research.deidentified_research_extract(admissions, "")


def test_rare_states_are_hidden_and_rare_patients_left_out(spark):
    people = [("a", "TX"), ("b", " TX"), ("c", "NY"), ("d", None), ("e", "CA")]
    rows = [(p, f"{p}{n}", dt.date(2023, 1, n), "65+" if p != "e" else "0-17", "F", state, None, None, 1, None, None)
            for p, state in people for n in (2, 1)]
    admissions = spark.createDataFrame(
        rows, "patient_id string, admission_id string, admit_date date, age_group string, gender string, "
        "patient_state string, admission_type string, primary_diagnosis_code string, los_days int, "
        "discharge_disposition string, readmitted_30_days boolean")
    found = research.deidentified_research_extract(admissions, SECRET, k=2)
    assert Counter((r.patient_state, r.stay_no, r.days_since_first) for r in found.collect()) == {
        ("TX", 1, 0): 2, ("TX", 2, 1): 2, (None, 1, 0): 2, (None, 2, 1): 2}
    assert research.deidentified_research_extract(admissions.limit(0), SECRET).count() == 0
