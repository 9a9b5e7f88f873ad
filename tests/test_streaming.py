"""Test streaming jobs per micro-batch with late, duplicate and out-of-order records, which a replay never produces."""

import itertools
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.sources.tables import CUSTOMERS, PRODUCTS, SCHEMAS, table_path
from tallyhouse.streaming.activity import ReadingSessions, ResourceWindows
from tallyhouse.streaming.alerts import FailureAlerts
from tallyhouse.streaming.drops import DropCompletion
from tallyhouse.streaming.orders import OrderDedup, OrderShipmentMatch
from tallyhouse.streaming.sales import CustomerSpend, RepricedRevenue, ReturnReasons
from tallyhouse.streaming.sampling import AdaptiveDownsample
from tallyhouse.streaming.shipments import CarrierPerformance
from tests.support import create_arrow_table, at, create_dataframe, collect_sorted_rows


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one Parquet file per job input, processes the new data and returns the result."""
    file_counter = itertools.count()

    def run_batch(job, *inputs):
        for table, rows in zip(job.inputs, inputs, strict=True):
            table_dir = Path(table_path(tmp_path, table))
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                create_arrow_table(SCHEMAS[table], rows),
                table_dir / f"{next(file_counter)}.parquet",
            )
        job.follow(str(tmp_path)).awaitTermination()
        return job.result()

    return run_batch


def make_naive_utc_timestamp(seconds):
    return at(seconds).replace(tzinfo=None)


def make_metric_row(seq, seconds, size=100, run_id=1):
    return seq, run_id, at(seconds), 10.0, size


def test_carrier_performance_applies_shipment_updates_and_ignores_stale_records(
    spark, deliver, out
):
    job = CarrierPerformance(spark, out)
    deliver(job, [(5, "s", None, "Slow", None, "lost", "true")])
    deliver(job, [(9, "s", None, "Swift", None, "delivered", None)])
    result_df = deliver(
        job,
        [
            (7, "s", None, "Slow", None, "lost", None),
            (8, None, None, "Swift", None, None, None),
        ],
    )
    assert collect_sorted_rows(result_df) == [("Swift", 2, 1, 0, 1)]


def test_price_update_recomputes_revenue_and_stale_price_is_ignored(
    spark, deliver, out
):
    job = RepricedRevenue(spark, out)
    assert collect_sorted_rows(
        deliver(job, [{"product_id": 1, "quantity": 3}], [])
    ) == [(1, 3, False, None, None)]
    assert collect_sorted_rows(deliver(job, [], [{"seq": 9, "id": 1, "price": 5}])) == [
        (1, 3, True, 5, 15)
    ]
    assert collect_sorted_rows(deliver(job, [], [{"seq": 2, "id": 1, "price": 7}])) == [
        (1, 3, True, 5, 15)
    ]


def test_rejected_orders_are_quarantined_with_cause(spark, deliver, out):
    job = CustomerSpend(
        create_dataframe(spark, CUSTOMERS, [{"id": "k"}]),
        create_dataframe(spark, PRODUCTS, [{"id": 1, "price": 2}]),
        out,
    )
    result_df = deliver(
        job,
        [
            (1, "a", "k", 1, 4, None),
            (2, "b", "k", 2, 1, None),
            (3, "c", None, 1, 1, None),
        ],
    )
    assert collect_sorted_rows(result_df, "customer_id", "total_spent", "top_pos") == [
        ("k", 8, 1)
    ]
    quarantined_rows = collect_sorted_rows(
        job.store.read(job.QUARANTINE), "id", "cause"
    )
    assert quarantined_rows == [
        ("b", "unknown_product"),
        ("c", "order_without_customer"),
    ]


def test_returns_without_refund_are_quarantined_and_cli_resumes_from_checkpoint(
    spark, deliver, out, tmp_path, capsys
):
    job = ReturnReasons(spark, out)
    deliver(job, [{"reason": "worn"}, {"reason": "worn", "refund": "1.25"}])
    assert collect_sorted_rows(job.store.read(job.QUARANTINE), "seq") == [(1,)]
    new_returns = create_arrow_table(
        SCHEMAS["shop_returns"], [{"seq": 3, "reason": "worn", "refund": 2}]
    )
    pq.write_table(new_returns, tmp_path / "shop_returns.parquet" / "later.parquet")
    main(
        [
            "follow",
            "stream_return_reasons",
            str(tmp_path),
            "--output-dir",
            out,
            "--files-per-batch",
            "1",
        ]
    )
    assert "3.25" in capsys.readouterr().out


def test_deduplicates_orders_across_batches_but_keeps_reverting_updates(
    spark, deliver, out
):
    job = OrderDedup(spark, out)
    for seq, quantity in enumerate([None, None, 2, None], 1):
        result_df = deliver(job, [{"seq": seq, "id": "a", "quantity": quantity}])
    assert collect_sorted_rows(result_df, "seq") == [(1,), (3,), (4,)]


def test_unmatched_shipment_is_buffered_until_order_arrives(spark, deliver, out):
    job = OrderShipmentMatch(spark, out)
    initial_df = deliver(job, [{"id": "other"}], [{"order_id": "a"}])
    assert collect_sorted_rows(initial_df, "order_id", "match_state") == [
        ("a", "no_order"),
        ("other", "unshipped"),
    ]
    deliver(job, [{"seq": 2, "id": "a"}], [])
    final_df = deliver(job, [{"seq": 3, "id": "a"}], [{"seq": 2, "order_id": "a"}])
    expected = [(1, None, "unshipped"), (2, 1, "matched"), (2, 2, "matched")]
    assert (
        collect_sorted_rows(final_df, "order_seq", "shipment_seq", "match_state")
        == expected
    )
    assert job.store.read(job.WAITING).isEmpty()


def test_shipments_with_null_empty_or_duplicate_join_keys_appear_once(
    spark, deliver, out
):
    def make_records(key_column, first_seq, *keys):
        return [
            {"seq": seq, key_column: key} for seq, key in enumerate(keys, first_seq)
        ]

    job = OrderShipmentMatch(spark, out)
    special_char_id = 'é"\n📦'
    deliver(
        job,
        make_records("id", 1, None, "a", "a"),
        make_records("order_id", 1, None, "", "", "a", special_char_id),
    )
    result_df = deliver(
        job,
        make_records("id", 4, "", "", "a"),
        make_records("order_id", 6, None, "", "a", special_char_id),
    )
    expected_matches = [(2, 4), (2, 8), (4, 2), (4, 3), (4, 7)]
    assert (
        collect_sorted_rows(job.store.read(job.MATCHES), "order_seq", "shipment_seq")
        == expected_matches
    )
    assert collect_sorted_rows(job.store.read(job.PLACED), "order_id", "order_seq") == [
        ("", 4),
        ("a", 2),
    ]
    unmatched_rows = collect_sorted_rows(
        result_df.filter("match_state != 'matched'"), "shipment_seq", "order_id"
    )
    assert unmatched_rows == [
        (1, None),
        (5, special_char_id),
        (6, None),
        (9, special_char_id),
    ]


def test_file_drop_is_marked_ready_once_when_completion_time_is_corrected(
    spark, deliver, out
):
    job = DropCompletion(spark, out)
    initial_arrivals = [
        (seq, 1, feed_name, at(seq), None)
        for seq, feed_name in enumerate(["orders", "products", "returns"])
    ]
    assert collect_sorted_rows(
        deliver(job, initial_arrivals), "missing_kinds", "complete_at"
    ) == [("customers,shipments", None)]
    deliver(job, [(3, 1, "customers", at(3), None), (4, 1, "shipments", at(9), None)])
    assert collect_sorted_rows(deliver(job, [(5, 1, "shipments", at(1), None)])) == [
        (1, 6, make_naive_utc_timestamp(0), "", make_naive_utc_timestamp(3), 1)
    ]
    assert collect_sorted_rows(job.store.read(job.READY), "drop_id") == [(1,)]


def test_downsampling_drops_late_and_duplicate_readings_and_retains_state_across_gaps(
    spark, deliver, out
):
    job = AdaptiveDownsample(spark, out)
    deliver(
        job, [make_metric_row(1, 0), make_metric_row(2, 100), make_metric_row(3, 109)]
    )
    deliver(
        job,
        [
            make_metric_row(2, 100),
            make_metric_row(3, 109),
            make_metric_row(4, 108, size=900),
            make_metric_row(5, -500, run_id=2),
        ],
    )
    result_df = deliver(
        job,
        [
            make_metric_row(6, 90_000),
            make_metric_row(7, 90_001),
            make_metric_row(8, 90_005, size=111),
        ],
    )
    assert collect_sorted_rows(result_df, "seq") == [(1,), (2,), (5,), (6,), (8,)]


@pytest.mark.parametrize(("max_delay", "counted"), [(None, 2), ("1 minute", 1)])
def test_late_reading_updates_windows_unless_watermark_is_set(
    spark, deliver, out, max_delay, counted
):
    job = ResourceWindows(spark, out, max_delay)
    deliver(job, [make_metric_row(1, 30), make_metric_row(2, 9000)])
    result_df = deliver(job, [make_metric_row(1, 30), make_metric_row(3, 59.999999)])
    assert collect_sorted_rows(result_df, "window_start", "readings")[:2] == [
        (make_naive_utc_timestamp(0), counted),
        (make_naive_utc_timestamp(30), counted),
    ]


def test_late_reading_merges_adjacent_sessions(spark, deliver, out):
    job = ReadingSessions(spark, out)
    assert (
        deliver(
            job,
            [
                make_metric_row(1, 0),
                make_metric_row(2, 10),
                make_metric_row(3, 15.000001),
            ],
        ).count()
        == 3
    )
    result_df = deliver(
        job, [make_metric_row(2, 10), make_metric_row(4, 5), make_metric_row(5, -5)]
    )
    assert collect_sorted_rows(result_df) == [
        (1, make_naive_utc_timestamp(-5), make_naive_utc_timestamp(10), 4),
        (
            1,
            make_naive_utc_timestamp(15.000001),
            make_naive_utc_timestamp(15.000001),
            1,
        ),
    ]


def test_emits_one_alert_per_failure_streak_across_batches(spark, deliver, out):
    def make_log_row(seq, status):
        return seq, json.dumps({"function": "tidy", "status": status})

    job = FailureAlerts(spark, out)
    # The truncated log line is synthetic test data.
    deliver(
        job,
        [
            make_log_row(1, "failed: a"),
            make_log_row(2, "failed: b"),
            (3, '{"function": "tidy", "status": "succ'),
        ],
    )
    assert deliver(job, [make_log_row(4, "failed: a")]).isEmpty()
    deliver(job, [make_log_row(5, "failed: c")])
    deliver(
        job,
        [
            make_log_row(6, "failed: d"),
            make_log_row(7, "success"),
            make_log_row(8, "x"),
        ],
    )
    result_df = deliver(job, [make_log_row(9, "y"), make_log_row(10, "z")])
    assert collect_sorted_rows(result_df) == [
        (5, "tidy", 1, "failed: c"),
        (10, "tidy", 8, "z"),
    ]


def test_duplicate_log_lines_across_batches_do_not_affect_failure_streaks(
    spark, deliver, out
):
    def make_log_rows(first_seq, *statuses):
        return list(
            enumerate(
                [
                    json.dumps({"function": "tidy", "status": status})
                    for status in statuses
                ],
                first_seq,
            )
        )

    job = FailureAlerts(spark, out)
    deliver(job, make_log_rows(1, "a", "b", "c", "d", "e"))
    deliver(job, make_log_rows(6, "success", "d", "e", "f"))
    result_df = deliver(job, make_log_rows(10, "success", "e", "g", "h"))
    assert collect_sorted_rows(result_df) == [(3, "tidy", 1, "c"), (13, "tidy", 9, "h")]


def test_uses_rocksdb_state_store_without_changing_session_config(spark, deliver, out):
    deliver(ResourceWindows(spark, out), [make_metric_row(1, 0)])
    assert (
        "RocksDBStateStoreProvider"
        in Path(out, "checkpoint", "offsets", "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
