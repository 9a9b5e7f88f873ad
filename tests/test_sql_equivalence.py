"""Check that every job with an equivalent SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.registry import all_jobs, load_equivalent_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if load_equivalent_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Yield a future per selected comparison. They run concurrently because small Spark jobs are mostly idle."""
    input_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare_with_sql(name, tables):
        assert_matches_sql(
            JOBS_WITH_SQL[name](spark, input_dirs[tables]),
            JOBS_WITH_SQL[name],
            input_dirs[tables],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()
