"""Every job with a SQL statement matches it on the small and the odd tables."""

import pytest

import recordsync.jobs as jobs
from recordsync.jobs.expected_sql import statements
from tests.compare import assert_same

SQL = statements()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_odd(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, SQL[name])
