"""Check that every job with a SQL spec matches its result on typical, edge-case and empty inputs."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import funnelmill
from funnelmill.sql_specs import has_sql_spec, load_sql_spec
from tests.comparison import assert_matches_sql
from tests.scale import as_if_huge


def find_jobs_with_sql_specs() -> list:
    module_names = [
        module.name
        for module in pkgutil.walk_packages(funnelmill.__path__, "funnelmill.")
    ]
    return [
        function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and has_sql_spec(name)
    ]


parametrize_jobs = pytest.mark.parametrize(
    "job", find_jobs_with_sql_specs(), ids=lambda job: job.__name__
)


def compare_selected_jobs(request, spark, source_dir: str) -> dict:
    """Compare the jobs of all tests using the calling fixture to their SQL specs, returning a future per job.

    Comparisons run concurrently because small jobs spend most of their time waiting.
    """

    def compare(job) -> None:
        assert_matches_sql(
            job(spark, source_dir), load_sql_spec(job.__name__), source_dir
        )

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(compare, job)
            for job in (test.callspec.params["job"] for test in tests)
        }


@pytest.fixture(scope="module")
def typical_comparisons(request, spark, small_crm):
    return compare_selected_jobs(request, spark, small_crm)


@pytest.fixture(scope="module")
def odd_comparisons(request, spark, odd_crm):
    with as_if_huge(spark):
        return compare_selected_jobs(request, spark, odd_crm)


@pytest.fixture(scope="module")
def empty_comparisons(request, spark, empty_crm):
    return compare_selected_jobs(request, spark, empty_crm)


@parametrize_jobs
def test_typical_tables(job, typical_comparisons):
    typical_comparisons[job].result()


@parametrize_jobs
def test_edge_case_rows_with_skew_handling(job, odd_comparisons):
    odd_comparisons[job].result()


@parametrize_jobs
def test_empty_tables(job, empty_comparisons):
    empty_comparisons[job].result()
