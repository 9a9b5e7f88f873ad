"""Consistency checks across feeds and within each feed's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    max_by,
    min_by,
    struct,
)

from tallyhouse.operators.frames import matching_labels, summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import scan, sum_before, with_row_number
from tallyhouse.plans.report.sales import get_latest_orders, price_orders
from tallyhouse.registry import job
from tallyhouse.sources.tables import (
    ORDERS,
    PRODUCTS,
    RETURNS,
    SHIPMENTS,
    read_table,
    read_tables,
)


def audit_refunds(
    returns: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Validate returns against their orders, producing one row per return record and ``finding``.

    ``over_refund`` flags a positive refund when the order's cumulative refunds, including it, exceed the order amount.
    """
    returned_orders = join_dimension(
        orders,
        returns.select(col("order_id").alias("id")).distinct(),
        "id",
        "left_semi",
    )
    priced_orders = price_orders(
        get_latest_orders(returned_orders), products, "left"
    ).select("order_id", struct("product_id", "amount").alias("order"))
    refund = col("refund")
    checks = {
        "unknown_order": col("order").isNull(),
        "other_product": col("product_id") != col("order.product_id"),
        "negative_refund": refund < 0,
        "over_refund": (refund > 0)
        & (col("refunded_before") + refund > col("order.amount")),
    }
    running_refunds = scan(
        returns, ["order_id"], ["seq"], refunded_before=sum_before(refund)
    )
    return join_dimension(running_refunds, priced_orders, "order_id", "left").select(
        "seq", explode(matching_labels(checks)).alias("finding"), "order_id", "refund"
    )


def find_shared_tracking(shipments: DataFrame) -> DataFrame:
    """Find tracking codes used by multiple orders. The expensive distinct counts run only on those codes."""
    tracked_shipments = shipments.dropna(subset=["tracking", "order_id"])
    shared_codes = summarise(
        tracked_shipments, ["tracking"], shared=F.min("order_id") != F.max("order_id")
    ).filter("shared")
    return summarise(
        join_dimension(tracked_shipments, shared_codes, "tracking", "left_semi"),
        ["tracking"],
        order_count=count_distinct("order_id"),
        carrier_count=count_distinct("carrier"),
        records=count("*"),
        first_order_id=min_by("order_id", "seq"),
    )


def compute_restated_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each ordered product's revenue change from first to latest price, ranked by descending magnitude."""
    prices = summarise(
        products.filter(col("id").isNotNull()),
        [col("id").alias("product_id")],
        first_price=min_by("price", "seq"),
        last_price=max_by("price", "seq"),
    )
    units = summarise(
        orders.filter(col("quantity").isNotNull()),
        ["product_id"],
        units=F.sum("quantity"),
    )
    price_delta = col("last_price") - col("first_price")
    restated = units.join(prices.filter(price_delta != 0), "product_id").withColumn(
        "restated", col("units") * price_delta
    )
    return with_row_number(restated, [-F.abs("restated"), "product_id"])


@job("seq bigint, finding string, order_id string, refund double")
def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag returns with an unknown order, a mismatched product, or a negative or excessive refund.

    The findings are ``unknown_order``, ``other_product``, ``negative_refund`` and ``over_refund``. Each return record
    produces one row per failed check, so valid records produce none.
    """
    return audit_refunds(*read_tables(spark, data_dir, RETURNS, ORDERS, PRODUCTS))


@job(
    "tracking string, order_count bigint, carrier_count bigint, records bigint, first_order_id string"
)
def tracking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracking codes that were used for more than one order.

    Duplicates and updates of the same shipment are not conflicts. ``first_order_id`` is the first order with the code.
    """
    return find_shared_tracking(read_table(spark, data_dir, SHIPMENTS))


@job(
    "product_id bigint, first_price double, last_price double, units bigint, restated double, pos bigint"
)
def repricing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much historical revenue was restated by catalogue price changes.

    Orders do not store a price, so a price change revalues every unit already sold. ``restated`` is the units
    times the difference between the product's last and first price, and ``pos`` ranks it by absolute value.
    """
    return compute_restated_revenue(*read_tables(spark, data_dir, ORDERS, PRODUCTS))
