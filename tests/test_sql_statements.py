"""Tests that each job with an equivalent SQL statement returns exactly the same rows as that statement."""

import pytest

from casewatch.catalog import discover_jobs
from casewatch.plans.sql import load_statements
from tests.support.datasets import assert_same_rows

JOBS = {name: discover_jobs()[name] for name in load_statements()}


@pytest.fixture(scope="module")
def results(spark, data):
    return data.run(spark, list(JOBS.values()))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_statement(results, data, name):
    assert_same_rows(results[JOBS[name]], data.sql(load_statements()[name]))
