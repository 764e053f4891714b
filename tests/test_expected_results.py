"""Test that every job with a reference SQL query returns the same result as that query."""

import re

import pytest

from rollcall.catalog import JOBS
from tests import made_up
from tests.support import (
    assert_matches_sql,
    run_checks_in_background,
    get_physical_plan,
    get_reference_sql,
)

EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]


def comparisons(spark, data_dir, request):
    def check_job(job):
        result = JOBS[job](spark, str(data_dir))
        assert_matches_sql(result, data_dir, get_reference_sql(job))
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_physical_plan(result)
        )

    yield from run_checks_in_background(spark, check_job, request)


@pytest.fixture(scope="module")
def on_sample_tables(spark, sample_data, request):
    yield from comparisons(spark, sample_data / "sf0.001", request)


@pytest.fixture(scope="module")
def on_messy_tables(skewed_spark, messy_data, request):
    yield from comparisons(skewed_spark, messy_data, request)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory, request):
    headers_only = {"csv_files": list(made_up.CSV_HEADERS.items())}
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("empty"), headers_only)
    yield from comparisons(spark, data_dir, request)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_reference_sql_on_sample_tables(on_sample_tables, job):
    on_sample_tables[job].result()


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_reference_sql_on_messy_tables_with_hot_keys(on_messy_tables, job):
    on_messy_tables[job].result()
