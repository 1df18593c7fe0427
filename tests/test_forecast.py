"""The admission forecast against a plain computation, last year's figures, and odd input."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from support_data import data_dir

from carelake.operators.forecast import hospital_admission_forecast
from carelake.plans import jobs


def _counts(spark, folder) -> pd.DataFrame:
    """Hospitals by months, months without admissions included."""
    adm = jobs.clean_admissions(spark, folder).select("hospital_id", "admit_date").toPandas().dropna()
    month = pd.to_datetime(adm.admit_date).dt.to_period("M")
    table = pd.crosstab(adm.hospital_id, month)
    return table.reindex(columns=pd.period_range(month.min(), month.max(), freq="M"), fill_value=0)


def _forecast(known: pd.DataFrame, months: pd.PeriodIndex, recent: int = 24) -> pd.DataFrame:
    total = known.sum()
    season = total.groupby(total.index.month).mean() / total.mean()
    last = known.iloc[:, -recent:]
    level = (last / season.reindex(last.columns.month).to_numpy()).fillna(0).mean(axis=1)
    return pd.DataFrame({m: level * season.get(m.month, 1.0) for m in months})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_by_brute_force(spark, scale):
    folder = data_dir(scale)
    counts = _counts(spark, folder)
    test, future = counts.columns[-6:], pd.period_range(counts.columns[-1] + 1, periods=6, freq="M")
    expected = {"test": _forecast(counts.iloc[:, :-6], test), "future": _forecast(counts, future)}
    rows = jobs.hospital_admission_forecast(spark, folder).collect()
    assert len(rows) == len({(r.hospital_id, r.month) for r in rows}) == 12 * len(counts)
    for r in rows:
        month = pd.Period(r.month, "M")
        assert r.month.day == 1
        assert r.predicted == pytest.approx(expected[r.split].loc[r.hospital_id, month])
        assert r.admissions == (counts.loc[r.hospital_id, month] if r.split == "test" else None)


def test_forecast_beats_last_years_figures(spark):
    folder = data_dir("sf0.01")
    counts = _counts(spark, folder)
    rows = jobs.hospital_admission_forecast(spark, folder).filter("split = 'test'").collect()
    error = sum(abs(r.predicted - r.admissions) for r in rows)
    last_year = sum(abs(counts.loc[r.hospital_id, pd.Period(r.month, "M") - 12] - r.admissions) for r in rows)
    assert error < 0.9 * last_year


def test_forecast_of_short_or_no_history(spark):
    columns = "hospital_id string, admit_date date"
    assert hospital_admission_forecast(spark.createDataFrame([], columns)).count() == 0
    rows = [("a", dt.date(2024, 1, 31)), ("a", dt.date(2024, 2, 1)), (None, dt.date(2020, 1, 1))]
    found = {(r.split, r.month.month): (r.admissions, r.predicted) for r in
             hospital_admission_forecast(spark.createDataFrame(rows, columns), horizon=3).collect()}
    assert found == {("test", 1): (1, 0), ("test", 2): (1, 0), ("future", 3): (None, 1), ("future", 4): (None, 1),
                     ("future", 5): (None, 1)}
