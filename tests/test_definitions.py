"""Tests that every job with an exact result matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lodgelens.catalog import jobs
from tests import sessions
from tests.comparing import DEFINITIONS, assert_matches_sql

DEFINED_JOBS = {name: job for name, job in jobs().items() if name in DEFINITIONS}


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def data_dir(request, spark):
    if request.param == "ordinary":
        yield request.getfixturevalue("small_dir")
    else:
        with sessions.as_if_large(spark):
            yield request.getfixturevalue("awkward_dir")


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare(name):
        assert_matches_sql(
            DEFINED_JOBS[name](spark, data_dir), data_dir, DEFINITIONS[name]
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
