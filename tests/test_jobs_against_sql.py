"""Test that each job with a reference SQL query exactly matches DuckDB's result for that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from holdfast.catalog import get_all_jobs
from holdfast.expected_sql import has_expected_sql
from tests.support.results import assert_same_rows, get_expected_result

JOBS = {name: job for name, job in get_all_jobs().items() if has_expected_sql(name)}

# Maps each dataset fixture to the SparkSession fixture used to process it.
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "spread_spark",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since one small job leaves most cores idle."""

    def run_job(job_name, session, data_dir):
        return JOBS[job_name](session, data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (job_name, dataset): pool.submit(
            run_job,
            job_name,
            request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[dataset]),
            request.getfixturevalue(dataset),
        )
        for job_name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", SESSION_FIXTURE_BY_DATASET)
def test_job_matches_reference_sql(request, results, name, data):
    expected = get_expected_result(request.getfixturevalue(data), name)
    assert expected.num_rows > 0 or data == "empty_dir"
    assert_same_rows(results[name, data].result(), expected)
