"""Every job with a reference SQL query matches it exactly on realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from rolodisc.jobs import all_jobs, expected_sql
from tests.support import assert_matches_sql

JOBS = all_jobs()
SUMMARY_ROW_COUNTS = {
    "catalog_report_run": 14,
    "catalog_load_and_report": 22,
    "directory_session": 6,
}


@pytest.fixture(scope="module")
def run_all(spark):
    """Run jobs on a folder concurrently, since each spends most of its time waiting on small tables."""

    @cache
    def run_jobs(folder, job_names):
        with ThreadPoolExecutor(6) as pool:
            return {
                n: pool.submit(lambda n: JOBS[n](spark, folder).toArrow(), n)
                for n in job_names
            }

    return run_jobs


@pytest.fixture
def result_of(request, run_all):
    """Get a job's result, running the jobs for all selected cases of this test in one batch."""
    cases = [
        item for item in request.session.items if item.function is request.function
    ]
    job_names = frozenset(case.callspec.params["job"] for case in cases)
    return lambda job, folder: run_all(folder, job_names)[job].result()


@pytest.mark.parametrize("job", sorted(JOBS.keys() & expected_sql()))
def test_job_matches_reference_sql(result_of, data_dir, job):
    assert_matches_sql(result_of(job, data_dir), data_dir, job)


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_handles_empty_tables(result_of, empty_dir, job):
    if job in expected_sql():
        assert_matches_sql(result_of(job, empty_dir), empty_dir, job)
    else:
        assert result_of(job, empty_dir).num_rows == SUMMARY_ROW_COUNTS.get(job, 0)
