"""Every query with an SQL statement of its expected result returns exactly those rows, on clean and odd tables."""

from __future__ import annotations

import pytest

from carelake.operators.expected_sql import ORACLE_SQL
from carelake.plans import jobs

from support_data import assert_same_rows, data_dir, duck_for

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_expected_sql(spark, scale, name):
    folder = data_dir(scale)
    con = duck_for(folder)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, con, ORACLE_SQL[name])
