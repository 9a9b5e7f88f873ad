"""Approximate sales metrics from mergeable sketches that tasks build in a single pass."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from tallyhouse.functions.dates import format_month
from tallyhouse.functions.sketches import distinct_sketch, approx_percentiles
from tallyhouse.operators.frames import summarise
from tallyhouse.plans.report.sales import (
    filter_dated_orders,
    price_orders,
    get_valid_sales,
)
from tallyhouse.registry import job
from tallyhouse.sources.tables import ORDERS, PRODUCTS, read_table, read_tables
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.versions import publish_table

# A frequent-items sketch tracking n items has a count error of at most (this factor / n) * total records.
_FREQUENT_ITEMS_ERROR = 2.625


def buyer_sketches(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the order record count and a mergeable HyperLogLog sketch of customer ids per category and month."""
    return summarise(
        price_orders(
            filter_dated_orders(orders).filter(col("customer_id").isNotNull()), products
        ),
        ["category", format_month(col("order_day")).alias("order_month")],
        order_records=count("*"),
        sketch=distinct_sketch(col("customer_id")),
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, plus an ``all`` months rollup, using only the sketches."""
    periods = sketches.withColumn(
        "order_month", explode(array("order_month", lit("all")))
    )
    return summarise(
        periods,
        ["category", "order_month"],
        order_records=F.sum("order_records"),
        buyers=hll_sketch_estimate(hll_union_agg("sketch")),
    )


def estimate_order_value_percentiles(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    percentiles = approx_percentiles(col("amount").cast("double"), 50, 90, 99)
    return summarise(
        get_valid_sales(orders, products),
        ["category"],
        order_records=count("*"),
        **percentiles,
    )


def find_heavy_hitter_products(
    orders: DataFrame, min_share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Return products with at least ``min_share`` of order records, estimated to within an absolute ``tolerance``."""
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    summary = summarise(
        orders.filter(col("product_id").isNotNull()),
        [],
        all_records=count("*"),
        counts=call_function(
            "approx_top_k",
            col("product_id"),
            lit(max_items_tracked),
            lit(max_items_tracked),
        ),
    )
    counts = summary.select(
        inline("counts").alias("product_id", "estimated_records"), "all_records"
    )
    return counts.filter(col("estimated_records") >= min_share * col("all_records"))


@job("category string, order_month string, order_records bigint, buyers bigint")
def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish buyer sketches per category and month, and estimate distinct buyer counts from them.

    The ``all`` months rows come from merging the sketches, which does not double-count buyers. Estimates are
    typically within 1%; ``order_records`` is exact.
    """
    sketches = buyer_sketches(*read_tables(spark, data_dir, ORDERS, PRODUCTS))
    path = f"{resolve_output_folder(spark, output_dir, 'buyers')}/buyer_sketches"
    return estimate_buyers(publish_table(sketches, path))


@job("category string, order_records bigint, p50 double, p90 double, p99 double")
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of order value in each category.

    Each estimate is an actual order value with a rank error of at most 0.02%.
    """
    return estimate_order_value_percentiles(
        *read_tables(spark, data_dir, ORDERS, PRODUCTS)
    )


@job("product_id bigint, estimated_records bigint, all_records bigint")
def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products in the order feed without an exact count per product.

    Returns products with about 0.2% or more of the order records. The error in each count is at most 0.1% of
    ``all_records``.
    """
    return find_heavy_hitter_products(read_table(spark, data_dir, ORDERS))
