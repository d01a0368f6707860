"""Tests that each job with a reference query in its sibling ``*_sql`` module returns the same result as that query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import compare_with_sql, plan_of, get_reference_sql
from tidystay.registry import get_all_jobs

JOBS_WITH_REFERENCE_SQL = [
    job for job in get_all_jobs().values() if get_reference_sql(job)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each is too small to use all cores.

    Streaming jobs run sequentially because PySpark's setup for the first stream is not thread-safe.
    """
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            job = item.callspec.params["job"]
            data = item.callspec.params["data"]
            pool = stream_pool if job.__name__.startswith("stream_") else batch_pool
            futures[job, data] = pool.submit(
                compare_with_sql, spark, job, request.getfixturevalue(data)
            )
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_job_matches_reference_sql_without_cross_joins_or_row_wise_udfs(
    comparisons, job, data
):
    result_df = comparisons[job, data].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(result_df)
    )
