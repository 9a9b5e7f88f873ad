"""Daily revenue by category with a rolling 7-day total. Late or amended orders correct the affected days.

The store tracks each order's contribution so that an amendment can reverse it. The published table is
partitioned by month, and a batch rewrites only the affected partitions. A day with no remaining orders
stays in that table with a count of zero.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    explode,
    lit,
    struct,
    unix_date,
)

from tallyhouse.functions.dates import format_month
from tallyhouse.operators.frames import conform_to_schema, summarise, union_all
from tallyhouse.operators.ranking import keep_first_by_key
from tallyhouse.plans.report.sales import (
    get_latest_orders,
    filter_dated_orders,
    price_orders,
)
from tallyhouse.registry import job
from tallyhouse.sources.batches import DEFAULT_BATCHES, LOADED_RECORDS, load_batches
from tallyhouse.sources.tables import ORDERS, PRODUCTS, read_tables
from tallyhouse.storage.scratch import materialize, resolve_output_folder
from tallyhouse.storage.store import Changes, Store, Table
from tallyhouse.storage.versions import publish_partitions, read_partitions

BOOKED_ORDERS = Table(
    "orders",
    "order_id string, seq bigint, product_id bigint, quantity bigint, order_date string, category string, "
    "amount decimal(38,2)",
    key=("order_id",),
)
DAILY_TOTALS = Table(
    "days",
    "category string, order_day date, order_count bigint, revenue decimal(38,2)",
    key=("category", "order_day"),
)
PUBLISHED_COLUMNS = (
    f"{DAILY_TOTALS.columns}, revenue_7d decimal(38,2), order_month string"
)

_LOOKBACK_DAYS = 6


class DailyRevenue:
    """Maintains the published table under ``daily_revenue`` and its state store under ``state``."""

    def __init__(self, products: DataFrame, output_dir: str):
        self._products = products
        self._published = f"{output_dir}/daily_revenue"
        self.store = Store(
            products.sparkSession,
            f"{output_dir}/state",
            [BOOKED_ORDERS, DAILY_TOTALS, LOADED_RECORDS],
        )

    def load(self, orders: DataFrame, batches: int = DEFAULT_BATCHES) -> None:
        """Restate booked orders whose product has changed since the last run, then load the new records."""
        if self.store.batches and not (stale_orders := self._stale_orders()).isEmpty():
            self.book(f"restate_{len(self.store.batches) + 1}", stale_orders)
        load_batches(self.store, [orders], self._book, batches)

    def book(self, batch_name: str, orders: DataFrame) -> None:
        """Apply a named batch of order records idempotently. Only the orders in the batch are looked up."""
        self.store.apply(batch_name, lambda: self._book(self.store, orders))

    def read(self) -> DataFrame:
        published = read_partitions(
            self.store.spark, self._published, PUBLISHED_COLUMNS
        )
        return published.filter(col("order_count") > 0)

    def _stale_orders(self) -> DataFrame:
        tracked_values = struct("category", "amount")
        booked = (
            self.store.read(BOOKED_ORDERS)
            .withColumn("booked", tracked_values)
            .drop("category", "amount")
        )
        stale_orders = price_orders(booked, self._products, "left").filter(
            col("booked") != tracked_values
        )
        return stale_orders.select(
            col("order_id").alias("id"), "seq", "product_id", "quantity", "order_date"
        )

    def _book(self, store: Store, orders: DataFrame) -> Changes:
        incoming = materialize(
            conform_to_schema(
                price_orders(get_latest_orders(orders), self._products, "left"),
                BOOKED_ORDERS.columns,
            )
        )
        existing = materialize(store.read(BOOKED_ORDERS, incoming.select("order_id")))
        # An incoming record never overwrites a stored record with a higher seq.
        candidates = union_all(incoming.withColumn("is_new", lit(True)), existing)
        latest = materialize(
            keep_first_by_key(candidates, "order_id", [desc("seq"), desc("is_new")])
        )
        entries = union_all(
            latest.withColumn("sign", lit(1)), existing.withColumn("sign", lit(-1))
        )
        entries = filter_dated_orders(entries).filter(col("amount").isNotNull())
        deltas = materialize(
            summarise(
                entries,
                DAILY_TOTALS.key,
                order_count=F.sum("sign"),
                revenue=F.sum(col("sign") * col("amount")),
            )
        )
        aggregations = {
            "order_count": F.sum("order_count"),
            "revenue": F.sum("revenue"),
        }
        # Publish before committing: if the job fails in between, the retry republishes the same rows.
        self._publish(
            summarise(
                union_all(store.read(DAILY_TOTALS), deltas),
                DAILY_TOTALS.key,
                **aggregations,
            ),
            deltas,
        )
        return {
            BOOKED_ORDERS: latest,
            DAILY_TOTALS: store.merged(DAILY_TOTALS, deltas, **aggregations),
        }

    def _publish(self, daily_totals: DataFrame, deltas: DataFrame) -> None:
        day = col("order_day")
        boundary_days = deltas.select(
            explode(array(day, date_add(day, _LOOKBACK_DAYS))).alias("order_day")
        )
        affected_months = boundary_days.select(
            format_month(day).alias("order_month")
        ).distinct()
        # The window holds at most one row per calendar day.
        window_7d = (
            Window.partitionBy("category")
            .orderBy(unix_date(day))
            .rangeBetween(-_LOOKBACK_DAYS, 0)
        )
        metrics = daily_totals.withColumns(
            {
                "revenue_7d": F.sum("revenue").over(window_7d),
                "order_month": format_month(day),
            }
        )
        affected_rows = conform_to_schema(
            metrics.join(affected_months, "order_month", "left_semi"), PUBLISHED_COLUMNS
        )
        publish_partitions(affected_rows, self._published, "order_month")


@job(
    "category string, order_day date, order_count bigint, revenue double, revenue_7d double"
)
def daily_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the stored daily revenue by category from the order feed.

    Each order is counted once, using its latest record and the current price. ``revenue_7d`` covers the day and the
    six preceding calendar days.
    """
    orders, products = read_tables(spark, data_dir, ORDERS, PRODUCTS)
    revenue = DailyRevenue(
        products, resolve_output_folder(spark, output_dir, "daily-revenue")
    )
    revenue.load(orders, batches)
    return revenue.read()
