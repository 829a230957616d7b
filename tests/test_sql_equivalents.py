"""Verify that each job with an equivalent SQL query returns exactly the same result as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cardsift.catalog import get_all_jobs, get_equivalent_sql
from cardsift.ml.training import InsufficientTrainingDataError
from tests.comparison import assert_matches_sql
from tests.scenarios import disable_lookup_broadcast

JOBS = {name: job for name, job in get_all_jobs().items() if get_equivalent_sql(job)}


def get_selected_jobs(request) -> list[str]:
    """Return the job names for this module's selected tests that use the requesting fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return [
        test.callspec.params["name"] for test in tests if test.module is request.module
    ]


def compare_all(spark, job_names, input_dir) -> dict[str, Future]:
    """Compare jobs with their SQL equivalents concurrently, since a single comparison leaves most cores idle."""

    def compare(job):
        assert_matches_sql(job(spark, input_dir), get_equivalent_sql(job), input_dir)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, JOBS[name]) for name in job_names}


@pytest.fixture(scope="module")
def on_typical(request, spark, medium_dir):
    return compare_all(spark, get_selected_jobs(request), medium_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    return compare_all(spark, get_selected_jobs(request), awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return compare_all(spark, get_selected_jobs(request), empty_dir)


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, awkward_dir):
    with disable_lookup_broadcast(spark):
        return compare_all(spark, get_selected_jobs(request), awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_typical_tables(on_typical, name):
    on_typical[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_case_tables(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_empty_tables(on_empty, name):
    if name == "imputer_frames":
        assert isinstance(on_empty[name].exception(), InsufficientTrainingDataError)
    else:
        on_empty[name].result()
