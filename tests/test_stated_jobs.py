"""Compare each job with its reference SQL on the supplied, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from martline.session import configured
from tests.stated_jobs import REFERENCE_SQL_BY_JOB
from tests.support import LARGE_DATA_SETTINGS, NON_UTC_SETTINGS, assert_matches_sql

SETTINGS_BY_DATASET = {
    "medium_tables": {},
    "awkward_tables": LARGE_DATA_SETTINGS | NON_UTC_SETTINGS,
    "empty_tables": {},
}


@pytest.fixture(scope="module", params=list(SETTINGS_BY_DATASET))
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]

    @inheritable_thread_target(spark)
    def compare(job):
        assert_matches_sql(job(spark, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)

    with configured(spark, SETTINGS_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        jobs = [case["job"] for case in cases if case["comparisons"] == request.param]
        return {job: pool.submit(compare, job) for job in jobs}


@pytest.mark.parametrize(
    "job", list(REFERENCE_SQL_BY_JOB), ids=lambda job: job.__name__
)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
