"""Check job input and shuffle volumes using the event log of a Spark session run in a separate process."""

import json
import multiprocessing
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from tallyhouse.cli import STREAMS
from tallyhouse.operators.basket_graph import BasketGraph
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.plans.report.business import business_report, strict_report_gate
from tallyhouse.plans.upkeep import rankings
from tallyhouse.plans.upkeep.daily_revenue import DailyRevenue
from tallyhouse.session import build_session
from tallyhouse.sources.tables import (
    CUSTOMERS,
    FEED_FILES,
    ORDERS,
    PRODUCTS,
    READINGS,
    RETURNS,
    SHIPMENTS,
    read_tables,
    table_path,
)
from tallyhouse.storage.store import Store

SHORT_HISTORY, LONG_HISTORY = 10_240, 102_400

# SQL expressions that generate row i of each table. Some of the last rows update records from the middle of the history.
RECORD_SQL_BY_TABLE = {
    ORDERS: "i AS seq, printf('o%07d', key) AS id, 'c' || i % 200 AS customer_id, i // 200 % 300 AS product_id, "
    "1 + i % 200 AS quantity, '2025-01-01' AS order_date",
    SHIPMENTS: "i AS seq, printf('s%07d', key) AS id, printf('o%07d', key * 2) AS order_id, 'Gull' AS carrier",
    FEED_FILES: "i AS file_id, key // 5 AS drop_id, to_timestamp(i) AS received_at, "
    "['customers', 'products', 'orders', 'shipments', 'returns'][1 + i % 5] AS kind",
    READINGS: "i AS seq, 1::BIGINT AS run_id, to_timestamp(10 * i) AS ts",
    RETURNS: "i AS seq",
    CUSTOMERS: "i AS seq, 'c' || i AS id",
    PRODUCTS: "i AS seq, i AS id, 1::DECIMAL(18, 2) AS price",
}
STATEFUL_JOBS = [
    "stream_carrier_performance",
    "stream_drop_completion",
    "stream_order_dedup",
    "stream_order_shipment_match",
    "stream_reading_sessions",
    "daily_category_revenue",
    "incremental_report_refresh",
]


def write_input_batch(folder, table, start, end):
    Path(table_path(folder, table)).mkdir(parents=True, exist_ok=True)
    key_expr = f"if({start} > 0 AND i % 4 = 0, 5000 + i - {start}, i)"
    query = f"SELECT {RECORD_SQL_BY_TABLE[table]} FROM (SELECT range AS i, {key_expr} AS key FROM range({start}, {end}))"
    with duckdb.connect() as conn:
        conn.sql(query).write_parquet(f"{table_path(folder, table)}/{start}.parquet")


def load(spark, job_name, folder, start, end):
    """Generate one input batch and run a stateful job on it."""
    if job_name in STREAMS:
        for table in STREAMS[job_name].inputs:
            write_input_batch(folder, table, start, end)
        STREAMS[job_name](spark, f"{folder}/out").follow(folder).awaitTermination()
        return
    dimension_range = (
        (start, start + 1)
        if start and job_name == "incremental_report_refresh"
        else (0, 300)
    )
    for table, row_range in [
        (CUSTOMERS, dimension_range),
        (PRODUCTS, dimension_range),
        (ORDERS, (start, end)),
    ]:
        write_input_batch(f"{folder}/{start}", table, *row_range)
    customers_df, products_df, orders_df = read_tables(
        spark, f"{folder}/{start}", CUSTOMERS, PRODUCTS, ORDERS
    )
    if job_name == "daily_category_revenue":
        DailyRevenue(products_df, f"{folder}/out").book(str(start), orders_df)
    else:
        store = Store(spark, f"{folder}/out", rankings.TABLES)
        store.apply(
            str(start),
            partial(
                rankings.refresh_rankings, store, customers_df, products_df, orders_df
            ),
        )


def measure(scratch):
    """Run all trials and return the rows read, rows shuffled and bytes shuffled by each."""
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "2",
        # A lookup reads a page from each file containing one of its keys, so keep file counts equal for both histories.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.dir": str(scratch),
    }
    spark = build_session("local[8]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    set_trial_label = partial(spark.sparkContext.setLocalProperty, "trial")

    def run_incremental_load(job_name, history_size):
        set_trial_label(f"{job_name} first {history_size}")
        load(spark, job_name, f"{scratch}/{job_name}-{history_size}", 0, history_size)
        set_trial_label(f"{job_name} {history_size}")
        load(
            spark,
            job_name,
            f"{scratch}/{job_name}-{history_size}",
            history_size,
            history_size + 20,
        )

    def run_report():
        for table, row_count in {
            ORDERS: LONG_HISTORY,
            CUSTOMERS: 199,
            PRODUCTS: 300,
            SHIPMENTS: 5,
            RETURNS: 5,
        }.items():
            write_input_batch(f"{scratch}/report", table, 0, row_count)
        set_trial_label("report")
        business_report(spark, f"{scratch}/report")
        set_trial_label("gate")
        strict_report_gate(spark, f"{scratch}/report")

    def build_baskets(line_count, basket_size, catalog_size):
        item = pmod(xxhash64("id"), lit(catalog_size)).alias("item")
        owner = floor(col("id") / basket_size).alias("owner")
        return Baskets.gather(
            spark.range(line_count).select(col("id").alias("seq"), owner, item), []
        )

    def compute_degrees():
        graph = BasketGraph(build_baskets(33_000, 33, 100_000))
        set_trial_label("degrees")
        graph.degrees().write.format("noop").mode("append").save()

    def find_frequent_pairs():
        large_baskets = build_baskets(20_000, 500, 4000)
        set_trial_label("pairs")
        next(find_frequent_itemsets(large_baskets, 7))

    def run_trial(trial):
        set_trial_label(None)
        trial()

    incremental_trials = [
        partial(run_incremental_load, job_name, history_size)
        for history_size in (LONG_HISTORY, SHORT_HISTORY)
        for job_name in STATEFUL_JOBS
    ]
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                run_trial,
                [*incremental_trials, run_report, compute_degrees, find_frequent_pairs],
            )
        )
    spark.stop()
    trial_by_stage = {}
    metrics_by_trial = defaultdict(Counter)
    for event in map(
        json.loads, next(Path(scratch).glob("local-*")).read_text().splitlines()
    ):
        if event["Event"] == "SparkListenerStageSubmitted":
            trial_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "trial"
            )
        elif task_metrics := event.get("Task Metrics"):
            shuffle_metrics = task_metrics["Shuffle Write Metrics"]
            metrics_by_trial[trial_by_stage[event["Stage ID"]]].update(
                read=task_metrics["Input Metrics"]["Records Read"],
                shuffled=shuffle_metrics["Shuffle Records Written"],
                shuffled_bytes=shuffle_metrics["Shuffle Bytes Written"],
            )
    return dict(metrics_by_trial)


@pytest.fixture(scope="module")
def costs(tmp_path_factory):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(measure, tmp_path_factory.mktemp("costs")).result()


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_incremental_batch_reads_similar_row_count_with_10x_history(costs, name):
    assert (
        0
        < costs[f"{name} {LONG_HISTORY}"]["read"]
        <= 1.5 * costs[f"{name} {SHORT_HISTORY}"]["read"]
    )


def test_shipment_matching_scans_batch_orders_only_twice(costs):
    """Also allow two scans per stream to load state, two of the shipments and one of their unknown IDs."""
    stream_scans = 4
    order_scans = 2
    shipment_scans = 3
    rows_read = costs[f"stream_order_shipment_match first {LONG_HISTORY}"]["read"]
    assert (
        0
        < rows_read
        < (stream_scans + order_scans + shipment_scans + 0.2) * LONG_HISTORY
    )


def test_report_scans_orders_at_most_twice(costs):
    assert costs["report"]["read"] < 2.2 * LONG_HISTORY


def test_strict_validation_scans_orders_once(costs):
    assert LONG_HISTORY <= costs["gate"]["read"] < 1.1 * LONG_HISTORY


def test_baskets_just_above_size_threshold_do_not_shuffle_bitmaps(costs):
    assert costs["degrees"]["shuffled_bytes"] < 200 * 33_000


def test_infrequent_pairs_of_large_baskets_are_not_shuffled(costs):
    """The 40 baskets contain over four million pairs in total."""
    assert costs["pairs"]["shuffled"] < 400_000
