"""Test the output written by batch jobs. The malformed files and lines are synthetic test data."""

import datetime
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, pmod

from tallyhouse.cli import main
from tallyhouse.operators.ranking import get_latest_records
from tallyhouse.plans.analytics.orders import order_fulfilment
from tallyhouse.plans.analytics.revenue import TOP_LIST_COLUMNS, monthly_top_lists
from tallyhouse.plans.drops import ingest
from tallyhouse.plans.drops.reports import drop_reports
from tallyhouse.plans.report.layout import SECTIONS
from tallyhouse.plans.telemetry.monitor import monitor_runs, run_monitor_log
from tallyhouse.plans.telemetry.run_log import load_run_log, run_log_load
from tallyhouse.plans.upkeep import customer_master, product_catalog
from tallyhouse.plans.upkeep.daily_revenue import daily_category_revenue
from tallyhouse.sources.tables import (
    CUSTOMERS,
    FEED_FILES,
    FEED_TABLES,
    LOG_LINES,
    PRODUCTS,
    READINGS,
    RUNS,
    read_table,
)
from tallyhouse.storage.store import Store
from tallyhouse.storage.versions import (
    current_version_path,
    read_partitions,
    read_published,
)
from tests.support import (
    assert_matches_sql,
    at,
    read_visible_files,
    create_dataframe,
    read_json_lines,
    collect_sorted_rows,
    write_tables,
)


def get_changed_partitions(before, after):
    return {Path(name).parent.name for name in before.keys() ^ after.keys()}


def test_incremental_ingest_stores_each_loaded_file_exactly_once(
    spark, awkward_dir, out
):
    files_df = read_table(spark, awkward_dir, FEED_FILES)
    ingest.ingest_files(
        ingest.open_ingest(spark, out), files_df.filter(col("file_id") % 2 == 0)
    )
    for _ in range(2):
        manifest_df = ingest.feed_ingest(spark, awkward_dir, out)
    assert_matches_sql(manifest_df, ingest.feed_ingest, awkward_dir)
    store = ingest.open_ingest(spark, out)
    manifest_rows = manifest_df.collect()
    assert len(store.batches) == 2
    for kind in FEED_TABLES:
        expected_counts = Counter(
            {
                row.file_id: row.records
                for row in manifest_rows
                if (row.kind, row.outcome) == (kind, "loaded")
            }
        )
        assert (
            Counter(
                file_id
                for (file_id,) in collect_sorted_rows(
                    ingest.read_loaded_records(store, kind), "file_id"
                )
            )
            == expected_counts
        )
    bodies = dict(collect_sorted_rows(files_df, "file_id", "body"))
    malformed = {
        (row.file_id, bodies[row.file_id])
        for row in manifest_rows
        if row.outcome == "malformed"
    }
    assert malformed and malformed <= set(
        collect_sorted_rows(store.read(ingest.QUARANTINE), "file_id", "body")
    )


def test_ingest_nulls_type_mismatches_and_preserves_late_flag_as_json(spark, out):
    files = [
        (
            1,
            7,
            "products",
            at(0),
            '[{"id": "1", "name": 5, "price": 2, "stock": 3, "extra": 1}]',
        ),
        (2, 7, "shipments", at(0), '[{"late": "false"}, {"late": false}, {}]'),
    ]
    store = ingest.open_ingest(spark, out)
    ingest.ingest_files(store, create_dataframe(spark, FEED_FILES, files))
    assert collect_sorted_rows(ingest.read_loaded_records(store, "products")) == [
        (1, 1, 7, None, None, None, 2, 3)
    ]
    late_flags = collect_sorted_rows(
        ingest.read_loaded_records(store, "shipments"), "pos", "late"
    )
    assert late_flags == [(1, '"false"'), (2, "false"), (3, None)]


def test_writes_one_report_per_successful_drop(spark, tmp_path, out):
    huge_refunds = (
        '[{"refund": 1e30}, {"reason": "b", "refund": 0.1}, {"refund": 1e30}]'
    )
    drops = enumerate([{}, {"orders": "[{}]"}, {"returns": huge_refunds}])
    files = [
        (drop_id, kind, at(0), bodies.get(kind, "[]"))
        for drop_id, bodies in drops
        for kind in FEED_TABLES
    ]
    drop_reports(
        spark,
        write_tables(
            tmp_path,
            feed_files=[(file_id, *file) for file_id, file in enumerate(files)],
        ),
        out,
    )
    empty_sections = {section.title: [] for section in SECTIONS.values()}
    reasons = [
        {"reason": None, "total_returns": 2, "total_refund_amount": 2e30},
        {"reason": "b", "total_returns": 1, "total_refund_amount": 0.1},
    ]
    assert sorted(
        read_json_lines(current_version_path(spark, f"{out}/reports")),
        key=lambda report: report["drop_id"],
    ) == [
        {"drop_id": 0, **empty_sections},
        {"drop_id": 2, **empty_sections, "return_reason_analysis": reasons},
    ]


def test_customer_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, out
):
    customers_df = read_table(spark, awkward_dir, CUSTOMERS)
    store = Store(spark, out, customer_master.TABLES)
    for part in (2, 0, 2, 1):
        batch_df = customers_df.filter(pmod("seq", lit(3)) == part)
        store.apply(
            f"part_{part}", partial(customer_master.upsert_customers, store, batch_df)
        )
    assert_matches_sql(
        store.read(customer_master.MASTER),
        customer_master.customer_master_upsert,
        awkward_dir,
    )
    assert collect_sorted_rows(
        store.read(customer_master.QUARANTINE)
    ) == collect_sorted_rows(customers_df.filter("id IS NULL"))


def test_catalog_upsert_stores_latest_record_per_product(spark, awkward_dir, out):
    log_df = product_catalog.product_catalog_upsert(spark, awkward_dir, out, batches=2)
    assert_matches_sql(log_df, product_catalog.product_catalog_upsert, awkward_dir)
    stored_df = Store(spark, out, product_catalog.TABLES).read(product_catalog.CATALOG)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        get_latest_records(read_table(spark, awkward_dir, PRODUCTS))
    )


def test_order_and_price_updates_rewrite_only_affected_partitions(spark, tmp_path, out):
    orders = [
        (1, "a", None, 1, 1, "2025-01-30"),
        (2, "b", None, 1, 2, "2025-02-05"),
        (3, "c", None, 2, 1, "2025-05-15"),
    ]
    products = [{"id": 1, "price": 10}, {"id": 2, "price": 1}]

    def run_and_get_rewritten_months(run_name):
        before = read_visible_files(f"{out}/daily_revenue")
        data_dir = write_tables(
            tmp_path / run_name, shop_orders=orders, shop_products=products
        )
        assert_matches_sql(
            daily_category_revenue(spark, data_dir, out, batches=1),
            daily_category_revenue,
            data_dir,
        )
        rewritten = get_changed_partitions(
            before, read_visible_files(f"{out}/daily_revenue")
        )
        return {partition.removeprefix("order_month=") for partition in rewritten}

    assert run_and_get_rewritten_months("first") == {"2025-01", "2025-02", "2025-05"}
    orders.append((4, "a", None, 1, 1, "2025-03-10"))
    assert run_and_get_rewritten_months("amended") == {"2025-01", "2025-02", "2025-03"}
    products.append({"id": 2, "price": 3, "category": "Moved"})
    assert run_and_get_rewritten_months("repriced") == {"2025-05"}


def test_month_rerun_overwrites_only_its_partition(spark, awkward_dir, out):
    top_lists_df = monthly_top_lists(spark, awkward_dir, out)
    before = read_visible_files(out)
    main(
        [
            "run",
            "monthly_top_lists",
            awkward_dir,
            "--output-dir",
            out,
            "--months",
            "2025-06",
        ]
    )
    assert get_changed_partitions(before, read_visible_files(out)) == {
        "order_month=2025-06"
    }
    stored_df = read_partitions(spark, f"{out}/top_lists", TOP_LIST_COLUMNS)
    assert collect_sorted_rows(stored_df, *top_lists_df.columns) == collect_sorted_rows(
        top_lists_df
    )


@pytest.mark.parametrize("months", [["2025-02"], []])
def test_rerun_clears_partition_with_no_remaining_orders(spark, tmp_path, out, months):
    dimension_tables = {
        "shop_customers": [{"id": "k"}],
        "shop_products": [{"id": 1, "price": 1}],
    }
    orders = [(month, None, "k", 1, 1, f"2025-0{month}-01") for month in (1, 2)]
    monthly_top_lists(
        spark,
        write_tables(tmp_path / "both", shop_orders=orders, **dimension_tables),
        out,
    )
    monthly_top_lists(
        spark,
        write_tables(tmp_path / "one", shop_orders=orders[:1], **dimension_tables),
        out,
        months,
    )
    assert set(
        collect_sorted_rows(
            read_partitions(spark, f"{out}/top_lists", TOP_LIST_COLUMNS), "order_month"
        )
    ) == {("2025-01",)}


def test_resent_file_replaces_previously_ingested_rows(spark, out):
    files = [
        (1, 7, "orders", at(0), '[{"id": "a"}, {"id": "b"}]'),
        (2, 7, "orders", at(1), '[{"id": "c"}]'),
    ]
    store = ingest.open_ingest(spark, out)
    for available_files in (files[:1], files):
        ingest.ingest_files(store, create_dataframe(spark, FEED_FILES, available_files))
    assert collect_sorted_rows(
        store.read(ingest.RECORD_TABLES["orders"]), "file_id", "id"
    ) == [(2, "c")]


def test_monitor_skips_write_without_output_dir(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        "tallyhouse.plans.telemetry.monitor.append_json_lines", pytest.fail
    )
    assert run_monitor_log(spark, awkward_dir).count()


def test_order_fulfilment_overwrites_entire_table(spark, tmp_path, out):
    for order_id in "ab":
        order_fulfilment(
            spark,
            write_tables(tmp_path / order_id, shop_orders=[{"id": order_id}]),
            out,
        )
    assert collect_sorted_rows(
        read_published(spark, f"{out}/order_fulfilment"), "order_id"
    ) == [("b",)]


def test_monitor_logs_each_run_once_and_preserves_existing_lines(
    spark, awkward_dir, out
):
    runs_df, readings_df = (
        read_table(spark, awkward_dir, table) for table in (RUNS, READINGS)
    )
    monitor_runs(runs_df.filter(col("run_id") < 30), readings_df, f"{out}/run_log")
    Path(out, "run_log", "older.json").write_text('{"function": "old"}\n{"torn')
    before = read_visible_files(out)
    records = [
        row.asDict()
        for row in run_monitor_log(spark, awkward_dir, out).orderBy("run_id").collect()
    ]
    assert before.items() <= read_visible_files(out).items()
    assert (
        sorted(read_json_lines(f"{out}/run_log"), key=lambda line: line["run_id"])
        == records
    )


def test_reloading_appended_log_creates_no_duplicates(spark, awkward_dir, out):
    lines_df = read_table(spark, awkward_dir, LOG_LINES)
    load_run_log(lines_df.filter(col("seq") < 40_000), out)
    loaded_df = run_log_load(spark, awkward_dir, out)
    assert_matches_sql(loaded_df, run_log_load, awkward_dir)
    lines_by_seq = dict(collect_sorted_rows(lines_df))
    valid_lines = {
        lines_by_seq[seq] for (seq,) in collect_sorted_rows(loaded_df, "seq")
    }
    assert collect_sorted_rows(spark.read.parquet(f"{out}/quarantine")) == [
        line for line in lines_by_seq.items() if line[1] not in valid_lines
    ]
    assert Path(out, "runs", f"run_day={datetime.date(2025, 3, 9)}").is_dir()


def test_cli_passes_options_and_saves_result(spark, sample_dir, out):
    assert main(["run", "top_products", sample_dir, "--k", "2", "--save-as", out]) == 0
    assert collect_sorted_rows(spark.read.parquet(out), "pos") == [(1,), (2,)]
