"""The same DuckDB comparisons over the small odd tables, which carry
nulls, repeated rows and repeated keys."""

import pytest

import tillroll.jobs as jobs
import tillroll.plans.worksheet as worksheet
from tests.oracle import assert_matches_duckdb
from tillroll.plans.sql import available

NAMES = [n for n in available() if hasattr(jobs, n) or hasattr(worksheet, n)]


def job(name):
    return getattr(jobs, name, None) or getattr(worksheet, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_sql_on_odd_rows(spark, odd_dir, name):
    df = job(name)(spark, odd_dir)
    assert_matches_duckdb(df, odd_dir, name)
