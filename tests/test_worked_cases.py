"""Boundary tests for each business rule, with hand-calculated expected results. All test data is synthetic."""

import datetime
import json

from tallyhouse.functions.numbers import MIB
from tallyhouse.plans.analytics.allocation import stock_allocation
from tallyhouse.plans.analytics.carriers import carrier_return_rates
from tallyhouse.plans.analytics.customers import customer_rfm_scores
from tallyhouse.plans.analytics.orders import open_order_backlog
from tallyhouse.plans.analytics.products import revenue_concentration
from tallyhouse.plans.analytics.revenue import monthly_top_lists
from tallyhouse.plans.audits.consistency import refund_audit
from tallyhouse.plans.drops.drift import feed_schema_drift
from tallyhouse.plans.drops.reports import drop_verdicts
from tallyhouse.plans.report.business import business_report
from tallyhouse.plans.report.layout import SECTIONS
from tallyhouse.plans.telemetry.readings import memory_growth
from tallyhouse.plans.telemetry.run_log import function_daily_health
from tallyhouse.plans.telemetry.runs import peak_concurrency
from tallyhouse.plans.telemetry.shifts import performance_shifts
from tallyhouse.plans.upkeep.price_history import product_price_history
from tallyhouse.plans.upkeep.rankings import incremental_report_refresh
from tallyhouse.sources.tables import FEED_TABLES
from tallyhouse.storage.versions import read_published
from tests.support import assert_same_rows, at, collect_sorted_rows, write_tables


def products(*prices):
    return [
        {"id": product_id, "price": price} for product_id, price in enumerate(prices, 1)
    ]


def orders(*rows):
    """Build orders from (customer, product, quantity[, date]) tuples, with IDs ``o1``, ``o2`` and so on."""
    columns = ("id", "customer_id", "product_id", "quantity", "order_date")
    return [
        dict(zip(columns, (f"o{index}", *row))) for index, row in enumerate(rows, 1)
    ]


def test_business_report_on_small_dataset(spark, tmp_path):
    shipments = [
        ("Gull", "packing", None),
        ("Hare", "delivered", "true"),
        ("Gull", "lost", "1"),
        ("Gull", "lost", "0"),
    ]
    tables = write_tables(
        tmp_path,
        shop_customers=[{"id": key, "name": key.upper()} for key in "abc"],
        shop_products=products("19.99", "0.10", None),
        shop_orders=orders(
            ("b", 2, 3),
            ("a", 1, 2),
            ("c", 2, 1),
            ("c", 2, 2),
            ("x", 2, 9),
            ("a", 3, 1),
            ("a", 1, -1),
        ),
        shop_shipments=[
            dict(zip(("carrier", "status", "late"), row)) for row in shipments
        ],
        shop_returns=[
            {"reason": "late"},
            *[{"reason": r, "refund": "0.10"} for r in "worn late worn worn".split()],
        ],
    )
    top_customers, top_products, carriers, reasons = (
        section.title for section in SECTIONS.values()
    )
    assert set(collect_sorted_rows(business_report(spark, tables))) == {
        (top_customers, 1, "a", "A", 19.99, None, None, None, None),
        (top_customers, 2, "b", "B", 0.3, None, None, None, None),
        (top_customers, 3, "c", "C", 0.3, None, None, None, None),
        (top_products, 1, "1", None, 19.99, None, None, None, None),
        (top_products, 2, "2", None, 0.6, None, None, None, None),
        (carriers, 1, "Gull", None, None, 3, 0, 1, 2),
        (carriers, 2, "Hare", None, None, 1, 1, 0, 0),
        (reasons, 1, "worn", None, 0.3, 3, None, None, None),
        (reasons, 2, "late", None, 0.1, 1, None, None, None),
    }


def test_abc_class_boundaries_at_80_and_95_percent(spark, tmp_path):
    order_rows = orders(*[("a", product_id, 1) for product_id in (1, 2, 3)])
    tables = write_tables(
        tmp_path, shop_products=products("0.80", "0.15", "0.05"), shop_orders=order_rows
    )
    classes = collect_sorted_rows(
        revenue_concentration(spark, tables), "cumulative_share", "abc_class"
    )
    assert classes == [(0.8, "A"), (0.95, "B"), (1, "C")]


def test_age_bands_end_at_7_and_30_days(spark, tmp_path):
    ages = [-1, 0, 7, 8, 30, 31]
    order_dates = [datetime.date(2025, 6, 30) - datetime.timedelta(age) for age in ages]
    rows = [
        ("a", 1, 2**index, str(order_date))
        for index, order_date in enumerate(order_dates)
    ]
    backlog_df = open_order_backlog(
        spark,
        write_tables(tmp_path, shop_products=products(1), shop_orders=orders(*rows)),
    )
    assert dict(collect_sorted_rows(backlog_df, "age_band", "amount")) == {
        "unknown": 1,
        "0-7": 2 + 4,
        "8-30": 8 + 16,
        "31+": 32,
    }


def test_back_to_back_runs_are_not_concurrent(spark, tmp_path):
    intervals = [(-1, 4000), (0, 10), (10, 20), (15, 15), (3600, 3601), (3600, 3602)]
    runs = [
        (run_id, "tidy", at(start), at(end), None)
        for run_id, (start, end) in enumerate(intervals)
    ]
    peaks_df = peak_concurrency(spark, write_tables(tmp_path, job_runs=runs))
    expected = [
        (at(start).replace(tzinfo=None), *counts)
        for start, *counts in [(-1, 1, 1), (0, 2, 2), (3600, 2, 3)]
    ]
    assert (
        collect_sorted_rows(peaks_df, "peak_at", "runs_started", "peak_open")
        == expected
    )


def test_cumulative_refunds_may_equal_but_not_exceed_order_value(spark, tmp_path):
    returns = [
        ("o1", 1, 6),
        ("o1", None, 4),
        ("o1", 2, "0.01"),
        ("o1", 1, -1),
        ("o1", 1, "0.99"),
        ("O1", 1, 99),
    ]
    tables = write_tables(
        tmp_path,
        shop_products=products(5),
        shop_orders=orders(("a", 1, 2)),
        shop_returns=[
            dict(zip(("order_id", "product_id", "refund"), row)) for row in returns
        ],
    )
    expected = [
        (3, "other_product"),
        (3, "over_refund"),
        (4, "negative_refund"),
        (6, "unknown_order"),
    ]
    assert (
        collect_sorted_rows(refund_audit(spark, tables), "seq", "finding") == expected
    )


def test_tied_customers_get_equal_rfm_scores(spark, tmp_path):
    purchases = [
        ("a", 1, 30),
        ("a", 1, 29),
        ("b", 2, 30),
        ("c", 2, 20),
        ("d", 1, 10),
        ("e", 4, 10),
        ("e", 5, 10),
    ]
    order_rows = orders(
        *[(key, 1, qty, f"2025-06-{day}") for key, qty, day in purchases],
        ("d", 1, 50, "2025-07-01"),
    )
    assert collect_sorted_rows(
        customer_rfm_scores(
            spark,
            write_tables(tmp_path, shop_products=products(1), shop_orders=order_rows),
        )
    ) == [
        ("a", 0, 2, 2, 4, 5, 2),
        ("b", 0, 1, 2, 4, 1, 2),
        ("c", 10, 1, 2, 3, 1, 2),
        ("d", 20, 1, 1, 1, 1, 1),
        ("e", 20, 1, 9, 1, 1, 5),
    ]


def test_refund_is_split_across_distinct_carriers_of_order(spark, tmp_path):
    shipments = [
        ("a", "o1", "Old"),
        ("a", "o1", "Gull"),
        ("b", "o1", "Gull"),
        ("c", "o1", None),
        ("d", "o2", "Gull"),
    ]
    tables = write_tables(
        tmp_path,
        shop_shipments=[
            dict(zip(("id", "order_id", "carrier"), row)) for row in shipments
        ],
        shop_returns=[
            {"id": "r", "order_id": "o1", "refund": refund} for refund in (70, 7)
        ],
    )
    assert collect_sorted_rows(carrier_return_rates(spark, tables)) == [
        (None, 1, 1, 1, 3.5),
        ("Gull", 2, 1, 0.5, 3.5),
    ]


def build_log_lines(runs):
    """Build numbered JSON log lines from (day of June, duration in seconds[, status]) tuples.

    Memory is constant, CPU values are far outside the normal range, and the first line is duplicated at the end.
    """

    def build_line(index, day, seconds, status="success"):
        run = {
            "timestamp": f"2025-06-{day:02d}T00:00:00.{index:06d}",
            "function": "tidy",
            "status": status,
        }
        metrics = dict(
            duration_sec=seconds,
            cpu_avg=seconds * 1e300,
            cpu_max=1,
            memory_avg=0.1,
            memory_max=1,
        )
        return json.dumps({**run, **metrics, "sample_count": 1})

    lines = [build_line(index, *run) for index, run in enumerate(runs)]
    return list(enumerate([*lines, lines[0]]))


def test_slowdown_uses_seven_day_lookback_window(spark, tmp_path):
    runs = [(1, 100), (2, 2), (9, 1), (9, 2, "failed: x"), (9, 3), (9, 10)]
    health_rows = collect_sorted_rows(
        function_daily_health(
            spark, write_tables(tmp_path, run_log_lines=build_log_lines(runs))
        )
    )
    assert [row[2:] for row in health_rows] == [
        (1, 0, 100, 100, None),
        (1, 0, 2, 2, 0.02),
        (4, 0.25, 2, 10, 2),
    ]


def test_tied_change_points_resolve_to_earliest_with_ten_runs_per_side(
    spark, tmp_path, empty_dir
):
    runs = (
        [(1, 1)] * 9
        + [(2, 1)]
        + [(3, 2)] * 10
        + [(4, 3)] * 10
        + [(4, 500, "failed: x")]
    )
    shifts = collect_sorted_rows(
        performance_shifts(
            spark, write_tables(tmp_path, run_log_lines=build_log_lines(runs))
        )
    )
    split = (datetime.date(2025, 6, 3), 10, 20)
    expected = [
        ("tidy", "cpu_avg", *split, 1e300, 2.5e300, 0.75),
        ("tidy", "duration_sec", *split, 1.0, 2.5, 0.75),
    ]
    assert_same_rows(shifts, expected)
    assert performance_shifts(spark, empty_dir).isEmpty()


def test_memory_increase_of_exactly_10_percent_is_not_a_spike(spark, tmp_path):
    readings = [
        (second, 1, at(second), None, size_mib * MIB)
        for second, size_mib in enumerate([100, 110, 122, 0])
    ]
    tables = write_tables(
        tmp_path, run_readings=[*readings, readings[1], (9, 2, at(0), None, MIB)]
    )
    assert collect_sorted_rows(memory_growth(spark, tables)) == [
        (1, 3, 100, 122, 1, 11)
    ]


def test_drop_verdict_reports_highest_priority_error(spark, tmp_path):
    defaults = {
        "customers": '[{"id": 7}]',
        "products": '[{"id": 1, "price": "1"}, {"id": 1, "price": 1}, {"id": 2}]',
    }
    order_template = '[{"customer_id": %s, "product_id": %s, "quantity": 1}]'
    cases = [
        ({"returns": None, "orders": "["}, "missing_file", None),
        ({"returns": "{}", "customers": "[{}]"}, "malformed_file", None),
        (
            {"customers": '[{"id": null}]', "orders": order_template % (7, 1)},
            "missing_id",
            5,
        ),
        ({"orders": order_template % ('"7"', 2)}, "unknown_key", 5),
        ({"orders": order_template % (7, 2)}, "bad_number", 5),
        ({"orders": order_template % (7.0, 1)}, "success", 5),
    ]
    drops = [defaults | overrides for overrides, *_ in cases]
    files = [
        (drop_id, kind, at(0), drop.get(kind, "[]"))
        for drop_id, drop in enumerate(drops)
        for kind in FEED_TABLES
    ]
    tables = write_tables(
        tmp_path,
        feed_files=[(file_id, *file) for file_id, file in enumerate(files) if file[3]],
    )
    assert collect_sorted_rows(drop_verdicts(spark, tables)) == [
        (drop_id, *case[1:]) for drop_id, case in enumerate(cases)
    ]


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark, tmp_path):
    bodies = [
        '[{"n": 1, "n": "1"}, {}]',
        '[{"n": 1}',
        '[{"n": "2", "N": null}, {"n": 1.5}]',
    ]
    tables = write_tables(
        tmp_path,
        feed_files=[(key, 1, "orders", at(0), body) for key, body in enumerate(bodies)],
    )
    expected = [
        ("N", "null", 1, 1, 2, 0.25),
        ("n", "number", 1, 1, 2, 0.25),
        ("n", "string", 2, 2, 0, 0.5),
    ]
    assert (
        collect_sorted_rows(feed_schema_drift(spark, tables).drop("kind")) == expected
    )


def test_reverted_price_starts_new_validity_period(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        shop_products=[{"id": 1, "price": price} for price in (5, 5, 5, None, None, 5)],
    )
    expected = [(1, 1, 5, 1, 4, 3), (1, 2, None, 4, 6, 2), (1, 3, 5, 6, None, 1)]
    assert collect_sorted_rows(product_price_history(spark, tables)) == expected


def test_order_is_deferred_for_late_arriving_customer_and_restated_on_price_change(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path,
        shop_customers=[{"id": key} for key in "abbb"],
        shop_products=[{"id": 1, "price": price} for price in (1, 1, 3, None)],
        shop_orders=[
            {"seq": seq, **row}
            for seq, row in zip(
                (1, 2, 8), orders(("b", 1, 2), ("a", 1, 2), ("a", 1, 1))
            )
        ],
    )
    top_customers_df = incremental_report_refresh(spark, tables).filter(
        "section = 'customers'"
    )
    expected = [
        (1, 1, "a", 2),
        (2, 1, "b", 2),
        (2, 2, "a", 2),
        (3, 1, "b", 6),
        (3, 2, "a", 6),
    ]
    assert (
        collect_sorted_rows(top_customers_df, "batch", "pos", "item", "amount")
        == expected
    )


def test_tie_at_top_n_cutoff_is_broken_by_earliest_valid_order(spark, tmp_path):
    invalid_orders = [
        ("a", 2, 1),
        ("b", 1, None),
        ("c", None, 1),
        (None, 1, 9),
        ("stranger", 1, 9),
    ]
    tables = write_tables(
        tmp_path,
        shop_customers=[
            *[{"id": key, "name": "Old"} for key in [*"abcdefghi", None]],
            {"id": "h"},
        ],
        shop_products=[*products(1, 7), {"id": 2}, {"price": 3}],
        shop_orders=orders(*invalid_orders, *[(key, 1, 1) for key in "ihgfedcbaa"]),
    )
    last_batch_df = incremental_report_refresh(spark, tables, batches=2).filter(
        "batch = 2"
    )
    top_customers = [
        (1, "a", "Old", 2),
        (2, "i", "Old", 1),
        (3, "h", None, 1),
        (4, "g", "Old", 1),
        (5, "f", "Old", 1),
    ]
    assert collect_sorted_rows(last_batch_df, "pos", "item", "name", "amount") == [
        (1, "1", None, 10),
        *top_customers,
    ]


def test_monthly_top_lists_use_latest_name_from_matching_feed_even_if_null(
    spark, tmp_path
):
    may, june = "2025-05-31", "2025-06-01"
    invalid_orders = [
        (None, 1, 9, june),
        ("x", 1, 9, june),
        ("b", None, 9, june),
        ("b", 1, None, june),
        ("b", 1, 9, None),
    ]
    tables = write_tables(
        tmp_path,
        shop_customers=[
            {"id": "1", "name": "Old"},
            {"id": "b", "name": "Bo"},
            {"id": "1"},
            {"name": "Nobody"},
        ],
        shop_products=[{"id": 1, "name": name, "price": 2} for name in ("Old", "Lamp")],
        shop_orders=orders(
            *invalid_orders,
            ("b", 1, 1, may),
            ("1", 1, 1, may),
            ("1", 1, 1, june),
            ("1", 1, 1, june),
        ),
    )
    assert collect_sorted_rows(monthly_top_lists(spark, tables)) == [
        ("2025-05", "customers", 1, "b", "Bo", 2, None),
        ("2025-05", "customers", 2, "1", None, 2, None),
        ("2025-05", "products", 1, "1", "Lamp", 4, None),
        ("2025-06", "customers", 1, "1", None, 4, 2),
        ("2025-06", "products", 1, "1", "Lamp", 4, 1),
    ]


def test_updated_order_keeps_its_stock_allocation_priority(
    spark, tmp_path, out, awkward_dir
):
    tables = write_tables(
        tmp_path,
        shop_products=[{"id": 1, "stock": 5}, {"id": 2, "stock": -3}],
        shop_orders=[
            *orders(("a", 1, 1), ("a", 1, 9), ("a", 1, 4), ("a", 1, 1), ("a", 2, 1)),
            *orders(("a", 1, 3)),
        ],
        shop_shipments=[{"id": "s", "order_id": "o3"}, {"id": "s", "order_id": "o2"}],
    )
    stock_allocation(spark, awkward_dir, out)
    expected = [
        ("o1", 1, 3, 1, 3, 0),
        ("o3", 1, 4, 2, 2, 2),
        ("o4", 1, 1, 3, 0, 1),
        ("o5", 2, 1, 1, 0, 1),
    ]
    assert collect_sorted_rows(stock_allocation(spark, tables, out)) == expected
    assert (
        collect_sorted_rows(read_published(spark, f"{out}/allocation", "pick_list"))
        == expected[:2]
    )
    assert (
        collect_sorted_rows(read_published(spark, f"{out}/allocation", "backorders"))
        == expected[1:]
    )
