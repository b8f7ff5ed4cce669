"""Tests that every job with a reference SQL statement returns exactly the same result as that statement."""

import pytest

from starwright import jobs
from starwright.statements import get_statements
from tests.support.compare import assert_matches_sql

pytestmark = pytest.mark.parametrize("job", get_statements())


def test_matches_sql_on_sample_tables(spark, sample, job):
    assert_matches_sql(job, getattr(jobs, job)(spark, sample), sample)


def test_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, awkward, nothing_is_small, job
):
    assert_matches_sql(job, getattr(jobs, job)(spark, awkward), awkward)


def test_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql(job, getattr(jobs, job)(spark, empty), empty)
