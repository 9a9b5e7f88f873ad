"""Check that approximate aggregations stay within their error bounds and report exact row counts."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.plans.analytics.estimates import (
    approx_best_sellers,
    approx_distinct_buyers,
    approx_order_value_quantiles,
    estimate_buyers,
)
from tallyhouse.plans.audits.feeds import approx_feed_profile
from tallyhouse.plans.telemetry.capacity import approx_resource_percentiles
from tallyhouse.sources.tables import FEED_TABLES, SCHEMAS
from tallyhouse.storage.versions import read_published
from tests.support import collect_sorted_rows, run_sql

ORDER_PRODUCT_JOIN_SQL = """
    shop_orders o JOIN (FROM shop_products QUALIFY seq = max(seq) OVER (PARTITION BY id)) p ON p.id = o.product_id
"""


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_percentiles(estimates, quantiles, sorted_values):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert upper_rank > lower_rank, "the estimate is not one of the values"
        assert lower_rank <= (quantile + 0.002) * len(sorted_values) + 1
        assert upper_rank >= (quantile - 0.002) * len(sorted_values) - 1


def test_distinct_buyer_estimates_are_reproducible_from_stored_sketches(
    spark, data_dir, out
):
    exact = run_sql(
        data_dir,
        rf"""
        SELECT category, period, count(*), count(DISTINCT customer_id)
        FROM {ORDER_PRODUCT_JOIN_SQL}, unnest([order_date[:7], 'all']) AS periods (period)
        WHERE customer_id IS NOT NULL AND regexp_full_match(order_date, '\d{{4}}-\d\d-\d\d')
            AND try_cast(order_date AS DATE) IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimated = collect_sorted_rows(approx_distinct_buyers(spark, data_dir, out))
    buyers_by_group = {row[:3]: row[3] for row in estimated}
    assert set(buyers_by_group) == {row[:3] for row in exact}
    for *group, count in exact:
        assert_close_count(buyers_by_group[tuple(group)], count)
    assert (
        collect_sorted_rows(
            estimate_buyers(read_published(spark, f"{out}/buyer_sketches"))
        )
        == estimated
    )


def test_order_value_percentiles(spark, data_dir):
    query = f"""
        SELECT category, list(amount ORDER BY amount)
        FROM (SELECT category, (quantity::DECIMAL(19, 0) * price)::VARCHAR::DOUBLE AS amount FROM {ORDER_PRODUCT_JOIN_SQL})
        WHERE amount IS NOT NULL GROUP BY category
    """
    amounts = dict(run_sql(data_dir, query))
    estimated = collect_sorted_rows(approx_order_value_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimated} == {
        category: len(values) for category, values in amounts.items()
    }
    for category, _, *percentiles in estimated:
        assert_percentiles(percentiles, (0.5, 0.9, 0.99), amounts[category])


def test_resource_percentiles(spark, data_dir):
    query = """
        SELECT (function_name, metric), list(reading ORDER BY reading)
        FROM (SELECT DISTINCT seq, run_id, cpu_pct, rss_bytes / 1048576 AS mem_mb FROM run_readings)
            UNPIVOT (reading FOR metric IN (cpu_pct, mem_mb)) JOIN job_runs USING (run_id)
        WHERE isfinite(reading) GROUP BY 1
    """
    readings = dict(run_sql(data_dir, query))
    estimated = collect_sorted_rows(approx_resource_percentiles(spark, data_dir))
    assert {row[:2] for row in estimated} == set(readings)
    for function, metric, count, *percentiles, peak in estimated:
        assert (count, peak) == (
            len(readings[function, metric]),
            readings[function, metric][-1],
        )
        assert_percentiles(percentiles, (0.5, 0.95, 0.99), readings[function, metric])


def test_best_sellers(spark, data_dir):
    counts = dict(
        run_sql(
            data_dir,
            "SELECT product_id, count(*) FROM shop_orders WHERE product_id NOTNULL GROUP BY 1",
        )
    )
    total = sum(counts.values())
    estimated = collect_sorted_rows(approx_best_sellers(spark, data_dir))
    assert {product for product, count in counts.items() if count >= 0.003 * total} <= {
        row[0] for row in estimated
    }
    for product, estimate, reported_total in estimated:
        assert reported_total == total
        assert abs(estimate - counts[product]) <= 0.001 * total <= counts[product]


def test_feed_profile(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_feed_profile(spark, data_dir))
    }
    for table in FEED_TABLES.values():
        for name, dtype in (
            column.split() for column in SCHEMAS[table].split(", ")[1:]
        ):
            max_length_expr = f"max(length({name}))" if dtype == "string" else "NULL"
            query = f"SELECT count(*), count(*) - count({name}), {max_length_expr}, count(DISTINCT {name}) FROM {table}"
            (exact,) = run_sql(data_dir, query)
            actual = profile.pop((table, name))
            assert actual[:3] == exact[:3]
            assert_close_count(actual[3], exact[3])
    assert not profile
