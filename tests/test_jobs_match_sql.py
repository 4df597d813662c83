"""Compare every job that has a SQL equivalent against its reference query."""

import pytest

from farestage.cli import discover_jobs
from farestage.plans import sql
from tests.comparison import assert_matches_sql
from tests.side_by_side import run_cases_concurrently

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(set(JOBS) & set(sql.names()))


def make_sql_check(spark, data_dir):
    return lambda name: assert_matches_sql(JOBS[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(request, spark, sample_dir, name):
    run_cases_concurrently(request, make_sql_check(spark, sample_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    request, large_spark, awkward_dir, name
):
    run_cases_concurrently(request, make_sql_check(large_spark, awkward_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(request, spark, empty_dir, name):
    run_cases_concurrently(request, make_sql_check(spark, empty_dir))
