"""Test query plans for scalability: skew handling, column pruning, predicate pushdown and no row-wise Python UDFs."""

import multiprocessing
import re
from concurrent.futures import ProcessPoolExecutor

import pytest

from tallyhouse.plans.report.integrity import missing_fields
from tallyhouse.plans.report.sales import top_customers, top_products
from tallyhouse.plans.telemetry.readings import adaptive_downsample
from tallyhouse.session import setting
from tallyhouse.sources.feeds import scan_json
from tests.hot_keys import trace_jobs

# Together, these jobs cover every operator that must handle hot keys.
JOBS = [
    "business_report",
    "customer_spend",
    "order_fulfilment",
    "revenue_reconciliation",
    "repeated_record_audit",
    "tracking_conflicts",
    "refund_audit",
    "carrier_return_rates",
    "customer_rfm_scores",
    "monthly_top_lists",
    "incremental_report_refresh",
    "products_bought_together",
    "run_monitor_log",
    "memory_growth",
    "stream_order_dedup",
    "stream_order_shipment_match",
    "stream_adaptive_downsample",
    "stream_resource_windows",
]


@pytest.fixture(scope="module")
def traces(large_dir, tmp_path_factory):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(
            trace_jobs,
            [*JOBS, "plain_window"],
            large_dir,
            tmp_path_factory.mktemp("hot"),
        ).result()


def get_max_task_read_fraction(trace):
    """Return the largest fraction of a stage's input read by a single task, ignoring small stages."""
    return max(
        max(rows_per_task) / sum(rows_per_task)
        for rows_per_task in trace.stages
        if sum(rows_per_task) > 15_000
    )


def test_plain_window_sends_over_a_third_of_rows_to_one_task(traces):
    assert get_max_task_read_fraction(traces["plain_window"]) > 1 / 3


@pytest.mark.parametrize("name", JOBS)
def test_hot_keys_are_distributed_across_tasks(traces, name):
    assert get_max_task_read_fraction(traces[name]) < 1 / 4


@pytest.mark.parametrize("name", JOBS)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(traces, name):
    assert traces[name].plans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(traces[name].plans)
    )


def count_file_scans(trace):
    return "".join(trace.plans).count("FileScan")


def test_incremental_refresh_limits_file_scans_across_four_batches(traces):
    assert 0 < count_file_scans(traces["incremental_report_refresh"]) <= 4 * 33


def test_monthly_top_lists_limits_shuffle_bytes_per_input_row(traces):
    totals = traces["monthly_top_lists"].totals
    assert 0 < totals["shuffled_bytes"] < 55 * totals["read"]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_top_customers_avoids_global_sort_and_prunes_columns(spark, sample_dir, capsys):
    plan = get_query_plan(top_customers(spark, sample_dir), capsys)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "ReadSchema" in plan and not re.search(
        "ReadSchema.*(address|order_date|category)", plan
    )


def test_top_products_aggregates_before_catalog_join(spark, sample_dir, capsys):
    plan = get_query_plan(top_products(spark, sample_dir), capsys)
    assert (
        plan.index("Join") < plan.index("HashAggregate") and "customer_id" not in plan
    )


def test_missing_fields_pushes_down_null_filter(spark, sample_dir, capsys):
    assert "PushedFilters: [IsNull(refund)]" in get_query_plan(
        missing_fields(spark, sample_dir), capsys
    )


def test_adaptive_downsample_pushes_down_run_id_filter(spark, large_dir, capsys):
    assert re.search(
        r"PushedFilters.*(EqualTo|In)\(run_id",
        get_query_plan(adaptive_downsample(spark, large_dir), capsys),
    )


def test_scan_json_does_not_broadcast_or_shuffle_parsed_records(
    spark, tmp_path, capsys
):
    (tmp_path / "orders.json").write_text('[{"id": "a"}]')
    plan = get_query_plan(scan_json(spark, "orders", str(tmp_path)), capsys)
    assert (
        "BuildRight" in plan
        and "BuildLeft" not in plan
        and "hashpartitioning" not in plan
    )


def test_scan_json_avoids_shuffle_when_file_listing_exceeds_broadcast_threshold(
    spark, tmp_path, capsys
):
    (tmp_path / "orders.json").write_text('[{"id": "a"}]')
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1):
        assert "hashpartitioning" not in get_query_plan(
            scan_json(spark, "orders", str(tmp_path)), capsys
        )
