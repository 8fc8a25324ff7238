"""Every job with DuckDB SQL returns what DuckDB computes from the same
landing tables (row count, column names and values, order aside)."""

import pytest

import tillroll.jobs as jobs
import tillroll.plans.worksheet as worksheet
from tests.oracle import assert_matches_duckdb
from tillroll.plans.sql import available

NAMES = [n for n in available() if hasattr(jobs, n) or hasattr(worksheet, n)]


def job(name):
    return getattr(jobs, name, None) or getattr(worksheet, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_sql(spark, sf_small, name):
    df = job(name)(spark, sf_small)
    assert_matches_duckdb(df, sf_small, name)
