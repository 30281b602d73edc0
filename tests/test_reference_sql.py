"""Every job that has reference SQL returns the same rows as DuckDB on it."""

from __future__ import annotations

import os

import pytest
from tests.frames import duck_rows, same_rows
from tidewater.plans import jobs
from tidewater.plans.oracle import reference_sql

SQL = reference_sql()
JOB_NAMES = sorted(n for n in SQL if hasattr(jobs, n))


def test_every_reference_sql_names_a_job():
    helpers = {n for n in SQL if n.startswith("_")} | {"calendar_days"}
    assert set(SQL) - helpers <= set(JOB_NAMES)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(SQL[name], sf_small)
    assert list(df.columns) == cols
    assert same_rows(got, expected) is None, same_rows(got, expected)
