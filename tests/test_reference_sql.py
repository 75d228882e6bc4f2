"""Every job that has an SQL statement returns exactly the rows of that statement."""

from __future__ import annotations

import pytest

from labaudit import jobs
from labaudit.plans import reference_sql, reference_sql_names

from compare import assert_same


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_sql(name, spark, sf001, duck_sf001):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck_sf001, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_sql_on_odd_rows(name, spark, odd, duck_odd):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck_odd, reference_sql(name))
