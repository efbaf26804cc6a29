"""Check every job that has an exact SQL equivalent against its DuckDB reference query."""

from importlib import import_module

import pytest

from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    run_sql,
    run_cases_concurrently,
)
from wearline.cli import available_jobs
from wearline.runtime import settings

JOBS = available_jobs()
SQL_QUERIES = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, small_dir):
        yield from run_cases_concurrently(
            request, lambda name: JOBS[name](spark, small_dir).toArrow()
        )

    @pytest.mark.parametrize("name", SQL_QUERIES)
    def test_job(self, runs, small_dir, name):
        assert_same_rows(runs[name].result(), run_sql(SQL_QUERIES[name], small_dir))


class TestAwkwardFleetAsIfLarge:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, awkward_dir):
        with settings(spark, LARGE_INPUT_CONF):
            yield from run_cases_concurrently(
                request, lambda name: JOBS[name](spark, awkward_dir).toArrow()
            )

    @pytest.mark.parametrize("name", SQL_QUERIES)
    def test_job(self, runs, awkward_dir, name):
        assert_same_rows(runs[name].result(), run_sql(SQL_QUERIES[name], awkward_dir))
