"""Test consistency between jobs that process the same data in different ways."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc

from tallyhouse.functions.sampling import DEFAULT_POLICY
from tallyhouse.plans.audits.reconciliation import (
    reconcile_revenue,
    revenue_reconciliation,
)
from tallyhouse.plans.report.business import build_report, report_rejects
from tallyhouse.plans.report.integrity import validate_orders
from tallyhouse.plans.report.sales import customer_spend, revenue_by_product
from tallyhouse.plans.telemetry.collection import reading_lateness
from tallyhouse.plans.telemetry.policies import compare_policies
from tallyhouse.plans.telemetry.readings import adaptive_downsample
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import READINGS, read_table, table_path
from tallyhouse.streaming.sampling import AdaptiveDownsample
from tests.support import collect_sorted_rows, write_tables


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_every_order_is_rejected_or_counted_in_spend_and_revenue(spark, sample_dir):
    feeds = Feeds.from_folder(spark, sample_dir)
    spend_df = customer_spend(spark, sample_dir)
    rejected_df = report_rejects(spark, sample_dir).filter(col("feed") == "orders")
    assert (
        rejected_df.count() + total(spend_df, "order_records") == feeds.orders.count()
    )
    revenue = total(
        revenue_by_product(
            validate_orders(feeds).filter("cause IS NULL"), feeds.products
        ),
        "total_revenue",
    )
    assert total(reconcile_revenue(feeds), "reported") == revenue
    assert total(spend_df, "total_spent") == pytest.approx(float(revenue), rel=1e-12)


def test_report_is_independent_of_input_partitioning(spark, awkward_dir):
    feeds = Feeds.from_folder(spark, awkward_dir)
    repartitioned_feeds = Feeds(
        *[
            feed.repartition(5, "seq").sortWithinPartitions(desc("seq"))
            for feed in feeds
        ]
    )
    assert collect_sorted_rows(
        build_report(repartitioned_feeds)
    ) == collect_sorted_rows(build_report(feeds))


def test_streaming_and_batch_downsampling_match_without_late_data(
    spark, awkward_dir, tmp_path
):
    readings_df = read_table(spark, awkward_dir, READINGS)
    time_ordered_df = readings_df.withColumn(
        "seq", dense_rank().over(Window.orderBy("ts", "seq")).cast("long")
    )
    data_dir = str(tmp_path)
    time_ordered_df.write.parquet(table_path(data_dir, READINGS))
    assert total(reading_lateness(spark, data_dir), "late") == 0
    batch_rows = collect_sorted_rows(adaptive_downsample(spark, data_dir), "seq")
    assert (
        collect_sorted_rows(
            AdaptiveDownsample(spark).replay(data_dir, batches=5), "seq"
        )
        == batch_rows
    )
    assert total(
        compare_policies(readings_df, {"default": DEFAULT_POLICY}), "kept"
    ) == len(batch_rows)


def test_reconciliation_handles_resent_amended_and_refunded_order(spark, tmp_path):
    order = {
        "id": "a",
        "customer_id": "k",
        "product_id": 1,
        "quantity": 2,
        "order_date": "2025-01-31",
    }
    data_dir = write_tables(
        tmp_path,
        shop_customers=[{"id": "k"}],
        shop_products=[{"id": 1, "price": 10}],
        shop_orders=[order, order, order | {"quantity": 3, "order_date": "2025-02-01"}],
        shop_returns=[
            {"id": "r", "order_id": "a", "refund": refund} for refund in (99, 4)
        ],
    )
    expected = [
        ("2025-01", 40.0, 20.0, 20.0, 0.0, 0.0),
        ("2025-02", 30.0, 0.0, 0.0, 4.0, 26.0),
    ]
    assert collect_sorted_rows(revenue_reconciliation(spark, data_dir)) == expected
