"""Carrier performance by month, region and return rate. These metrics use the latest record for each id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import format_month, month_start, strict_date
from tallyhouse.functions.numbers import ratio, sum_or_zero
from tallyhouse.functions.shipping import DELAYED, ON_TIME
from tallyhouse.functions.text import region_code
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import previous_row, scan
from tallyhouse.operators.ranking import get_latest_records
from tallyhouse.plans.analytics.returns import refunds_by_order
from tallyhouse.plans.report.fulfilment import classify_shipments, count_class
from tallyhouse.plans.report.sales import get_latest_orders, directory
from tallyhouse.registry import job
from tallyhouse.sources.tables import (
    CUSTOMERS,
    ORDERS,
    RETURNS,
    SHIPMENTS,
    read_table,
    read_tables,
)
from tallyhouse.storage.scratch import materialize, materialize_table


def with_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the ``region_code`` of the customer's address; null if it has none or the customer is unknown."""
    regions = directory(customers.withColumn("region_code", region_code("address")))
    return join_dimension(
        orders, regions.select("customer_id", "region_code"), "customer_id", "left"
    )


def compute_monthly_trend(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate shipments by carrier and order month. ``delivered_late`` shipments also count as ``on_time``."""
    months = get_latest_orders(orders).select(
        "order_id", month_start(strict_date(col("order_date"))).alias("month")
    )
    counts = summarise(
        join_dimension(
            get_latest_records(classify_shipments(shipments)),
            months,
            "order_id",
            "left",
        ),
        ["carrier", "month"],
        total=count("*"),
        on_time=count_class(ON_TIME),
        delivered_late=count_if(col("is_late") & (col("shipment_class") == ON_TIME)),
        delayed=count_class(DELAYED),
        on_time_rate=ratio(count_class(ON_TIME), count("*")),
    )
    # Each window partition has at most one row per calendar month.
    carrier_window = Window.partitionBy("carrier").orderBy("month")
    is_consecutive_month = add_months(lag("month").over(carrier_window), 1) == col(
        "month"
    )
    previous_rate = when(is_consecutive_month, lag("on_time_rate").over(carrier_window))
    return counts.withColumns(
        {"order_month": format_month(col("month")), "previous_rate": previous_rate}
    )


def compute_performance_by_region(
    shipments: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each carrier's on-time rate by destination region, along with the region's overall rate."""
    destinations = with_region(get_latest_orders(orders), customers).select(
        "order_id", "region_code"
    )
    enriched = join_dimension(
        get_latest_records(classify_shipments(shipments)),
        destinations,
        "order_id",
        "left",
    )
    counts = summarise(
        enriched,
        ["region_code", "carrier"],
        total=count("*"),
        on_time=count_class(ON_TIME),
    )
    counts = materialize(counts.withColumn("on_time_rate", ratio("on_time", "total")))
    region_rates = summarise(
        counts, ["region_code"], region_rate=ratio(F.sum("on_time"), F.sum("total"))
    )
    return join_dimension(counts, region_rates, "region_code", match_nulls=True)


def compute_return_rates(shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the order return rate for each carrier. An order's refunds are split evenly among its carriers."""
    order_carriers = (
        get_latest_records(shipments)
        .filter(col("order_id").isNotNull())
        .select("order_id", "carrier")
        .distinct()
    )
    order_carriers = materialize_table(
        join_dimension(order_carriers, refunds_by_order(returns), "order_id", "left")
    )
    carrier_counts = summarise(
        order_carriers.filter(col("return_count").isNotNull()),
        ["order_id"],
        carriers=count("*"),
    )
    multi_carrier_orders = materialize_table(carrier_counts.filter(col("carriers") > 1))
    # Group by carrier count so that refunds with the same divisor are summed exactly and divided only once.
    by_carrier_count = summarise(
        join_dimension(order_carriers, multi_carrier_orders, "order_id", "left"),
        ["carrier", coalesce("carriers", lit(1)).alias("carriers")],
        orders=count("*"),
        returned=count("return_count"),
        refunded=sum_or_zero("refunded"),
    )
    return summarise(
        by_carrier_count,
        ["carrier"],
        order_count=F.sum("orders"),
        returned_orders=F.sum("returned"),
        return_rate=ratio(F.sum("returned"), F.sum("orders")),
        refund_share=F.sum(ratio("refunded", "carriers")),
    )


def count_status_transitions(shipments: DataFrame) -> DataFrame:
    """Count status transitions per carrier, with each one's share of all transitions from the same status."""
    records = shipments.filter(col("id").isNotNull()).select(
        "seq", "id", "carrier", "status"
    )
    lagged = scan(records, ["id"], ["seq"], previous=previous_row("status"))
    transition_keys = [
        "carrier",
        col("previous.status").alias("from_status"),
        col("status").alias("to_status"),
    ]
    counts = materialize(
        summarise(
            lagged.filter(col("previous") != struct("status")),
            transition_keys,
            changes=count("*"),
        )
    )
    source_keys = ["carrier", "from_status"]
    with_totals = join_dimension(
        counts,
        summarise(counts, source_keys, all_changes=F.sum("changes")),
        source_keys,
        match_nulls=True,
    )
    return with_totals.withColumn("share", ratio("changes", "all_changes")).drop(
        "all_changes"
    )


@job(
    "carrier string, order_month string, total bigint, on_time bigint, delivered_late bigint, delayed bigint, "
    "on_time_rate double, previous_rate double"
)
def carrier_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's on-time rate month over month.

    Shipments are grouped by order month, which is null if unknown. ``previous_rate`` is null if the carrier had no
    shipments in the previous calendar month.
    """
    return compute_monthly_trend(*read_tables(spark, data_dir, SHIPMENTS, ORDERS))


@job(
    "region_code string, carrier string, total bigint, on_time bigint, on_time_rate double, region_rate double"
)
def carrier_region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carrier on-time rates within each destination region.

    The region is the two-letter code before the postcode in the customer's address, or null if it is missing.
    ``region_rate`` is the region's on-time rate across all carriers.
    """
    return compute_performance_by_region(
        *read_tables(spark, data_dir, SHIPMENTS, ORDERS, CUSTOMERS)
    )


@job(
    "carrier string, order_count bigint, returned_orders bigint, return_rate double, refund_share double"
)
def carrier_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's return rate and share of refunds.

    An order with multiple carriers counts once for each, but its refunds are split so that ``refund_share``
    sums to the total refunded on shipped orders.
    """
    return compute_return_rates(*read_tables(spark, data_dir, SHIPMENTS, RETURNS))


@job(
    "carrier string, from_status string, to_status string, changes bigint, share double"
)
def shipment_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions per carrier to show how undelivered shipments progress.

    A transition is a record whose status differs from the shipment's previous record, and is attributed to the
    later record's carrier. ``share`` is its fraction of that carrier's transitions from the same status.
    """
    return count_status_transitions(read_table(spark, data_dir, SHIPMENTS))
