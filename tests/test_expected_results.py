"""Check every job that has a reference SQL query against that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.expected import load_expected_sql
from orderloom.jobs import SOURCE_JOBS
from tests.helpers import (
    assert_tables_equal,
    compute_expected,
    make_messy_tables,
    write_source_tables,
)

JOBS = [
    job for group in SOURCE_JOBS.values() for job in group if load_expected_sql(job)
]


@pytest.fixture(scope="module", params=["sample", "messy", "messy_as_if_huge", "empty"])
def runs(request, tmp_path_factory):
    """Run the selected jobs on one dataset, concurrently because each is too small to saturate Spark."""
    session = request.getfixturevalue(
        "as_if_huge" if request.param == "messy_as_if_huge" else "spark"
    )
    if request.param == "sample":
        source_dir = request.getfixturevalue("shop")
    else:
        tables = {} if request.param == "empty" else make_messy_tables()
        source_dir = write_source_tables(
            tmp_path_factory.mktemp("shop"), files_per_table=2, **tables
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        selected_jobs = [case["job"] for case in cases if case["runs"] == request.param]
        yield source_dir, {
            job: pool.submit(lambda job: job(session, source_dir).toArrow(), job)
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_output_matches_reference_sql(runs, job):
    source_dir, futures = runs
    assert_tables_equal(futures[job].result(), compute_expected(job, source_dir))
