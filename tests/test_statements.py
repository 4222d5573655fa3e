"""Tests that each job with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stipple.jobs import JOBS
from stipple.statements import get_job_sql
from tests.support import assert_matches_reference_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark) -> dict[str, Future]:
    """Run all comparisons for one dataset concurrently, as each is too small to saturate a core.

    Automatic broadcast joins are disabled for the edge-case ("odd") dataset, so that joins use
    the same strategies as they do on large tables.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def compare(name: str) -> None:
        assert_matches_reference_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)

    if request.param == "odd":
        spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(compare, name) for name in JOBS_WITH_SQL}
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)
    return futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
