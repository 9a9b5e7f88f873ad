"""The current state of each order. Uses the latest record for each order, shipment and return id."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, lit

from tallyhouse.functions.dates import AS_OF, strict_date
from tallyhouse.functions.numbers import or_zero, sum_or_zero
from tallyhouse.functions.shipping import DELAYED, ON_TIME, UNDELIVERED
from tallyhouse.operators.frames import first_matching_label, summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import get_latest_records
from tallyhouse.plans.analytics.returns import refunds_by_order
from tallyhouse.plans.report.fulfilment import classify_shipments, count_class
from tallyhouse.plans.report.sales import get_latest_orders, directory, price_orders
from tallyhouse.registry import job
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import ORDERS, PRODUCTS, SHIPMENTS, read_tables
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.versions import publish_table


def shipments_by_order(shipments: DataFrame) -> DataFrame:
    return summarise(
        get_latest_records(classify_shipments(shipments)),
        ["order_id"],
        shipment_count=count("*"),
        on_time=count_class(ON_TIME),
        delayed=count_class(DELAYED),
    )


def build_order_facts(feeds: Feeds) -> DataFrame:
    """Build a fact table with one row per order. Shipments and returns are pre-aggregated to avoid join fan-out."""
    orders = (
        get_latest_orders(feeds.orders)
        .join(shipments_by_order(feeds.shipments), "order_id", "left")
        .join(refunds_by_order(feeds.returns), "order_id", "left")
    )
    enriched = join_dimension(
        price_orders(orders, feeds.products, "left"),
        directory(feeds.customers),
        "customer_id",
        "left",
    )
    return enriched.select(
        "order_id",
        "customer_name",
        "amount",
        *[
            or_zero(name).alias(name)
            for name in (
                "shipment_count",
                "on_time",
                "delayed",
                "return_count",
                "refunded",
            )
        ],
        (col("amount") - or_zero("refunded")).alias("net_amount"),
    )


def summarise_backlog(
    orders: DataFrame,
    shipments: DataFrame,
    products: DataFrame,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Aggregate orders that are unshipped or not fully delivered by category, backlog state and age band."""
    state_conditions = {
        "unshipped": col("shipment_count").isNull(),
        DELAYED: col("delayed") > 0,
        UNDELIVERED: col("on_time") < col("shipment_count"),
    }
    open_orders = (
        get_latest_orders(orders)
        .join(shipments_by_order(shipments), "order_id", "left")
        .withColumn("backlog_state", first_matching_label(state_conditions))
        .filter(col("backlog_state").isNotNull())
    )
    age = datediff(lit(as_of), strict_date(col("order_date")))
    age_band = first_matching_label(
        {"31+": age > 30, "8-30": age > 7, "0-7": age >= 0}, "unknown"
    ).alias("age_band")
    return summarise(
        price_orders(open_orders, products, "left"),
        ["category", "backlog_state", age_band],
        order_count=count("*"),
        amount=sum_or_zero("amount"),
    )


@job(
    "order_id string, customer_name string, amount double, shipment_count bigint, on_time bigint, delayed bigint, "
    "return_count bigint, refunded double, net_amount double"
)
def order_fulfilment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalised order table, with each order's customer, amount, shipments and refunds.

    ``net_amount`` is ``amount`` minus refunds; both columns are null if the quantity or price is missing. Each
    run publishes a full new version of ``order_fulfilment``.
    """
    facts = build_order_facts(Feeds.from_folder(spark, data_dir))
    return publish_table(
        facts,
        f"{resolve_output_folder(spark, output_dir, 'order-fulfilment')}/order_fulfilment",
    )


@job(
    "category string, backlog_state string, age_band string, order_count bigint, amount double"
)
def open_order_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Compute the count and value of orders that are not fully delivered.

    An order is ``unshipped`` if it has no shipments, ``delayed`` if an undelivered shipment is marked late, and
    otherwise ``undelivered``. Age is measured in days to ``as_of``, and is ``unknown`` for an invalid or later date.
    """
    return summarise_backlog(
        *read_tables(spark, data_dir, ORDERS, SHIPMENTS, PRODUCTS), as_of
    )
