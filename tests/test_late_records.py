"""Check that a rerun either ingests late-arriving records (``seq`` below those already loaded) or raises an error."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tallyhouse.registry import all_jobs
from tallyhouse.sources.tables import (
    CUSTOMERS,
    FEED_FILES,
    ORDERS,
    PRODUCTS,
    READINGS,
    RETURNS,
    SCHEMAS,
    SHIPMENTS,
    table_path,
)
from tests.support import assert_matches_sql

# Jobs that accept arbitrarily late records, mapped to the table whose earlier half is withheld from the first run.
LATE_TOLERANT_JOBS = {
    "customer_master_upsert": CUSTOMERS,
    "daily_category_revenue": ORDERS,
    "stream_carrier_performance": SHIPMENTS,
    "stream_customer_spend": ORDERS,
    "stream_drop_completion": FEED_FILES,
    "stream_reading_sessions": READINGS,
    "stream_repriced_revenue": PRODUCTS,
    "stream_resource_windows": READINGS,
    "stream_return_reasons": RETURNS,
}
ORDER_SENSITIVE_JOBS = {
    "product_catalog_upsert": PRODUCTS,
    "stream_order_dedup": ORDERS,
}


@pytest.fixture(scope="module")
def reruns(request, spark, awkward_dir, tmp_path_factory):
    def rerun_with_late_records(job_name, work_dir):
        for table in SCHEMAS:
            rows = pq.read_table(table_path(awkward_dir, table))
            if table == (LATE_TOLERANT_JOBS | ORDER_SENSITIVE_JOBS)[job_name]:
                rows = rows.sort_by(rows.column_names[0])[len(rows) // 2 :]
            pq.write_table(rows, table_path(work_dir, table))
        job = all_jobs()[job_name]
        job(spark, str(work_dir), f"{work_dir}/out")
        assert_matches_sql(job(spark, awkward_dir, f"{work_dir}/out"), job, awkward_dir)

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(rerun_with_late_records, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ORDER_SENSITIVE_JOBS)
def test_order_sensitive_job_rejects_late_records(reruns, name):
    with pytest.raises(ValueError, match="came after later ones"):
        reruns[name].result()
