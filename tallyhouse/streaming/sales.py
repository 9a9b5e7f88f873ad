"""Streaming aggregations of spend, revenue and returns. Records are never dropped for arriving late."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from tallyhouse.functions.numbers import line_amount
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import top_k
from tallyhouse.plans.report.fulfilment import returns_by_reason
from tallyhouse.plans.report.integrity import (
    UNKNOWN_CUSTOMER,
    product_error,
    rejection_reason,
)
from tallyhouse.plans.report.sales import (
    TOP_K,
    catalog,
    directory,
    ranking_order,
    spend_by_customer,
)
from tallyhouse.registry import job
from tallyhouse.session import concurrently
from tallyhouse.sources.tables import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    SCHEMAS,
    read_tables,
)
from tallyhouse.storage.scratch import materialize, materialize_table
from tallyhouse.storage.store import Changes, Table
from tallyhouse.streaming.base import StreamJob


class CustomerSpend(StreamJob):
    """Aggregates spend per customer by joining the order stream to static customer and product dimensions."""

    TOTALS = Table(
        "totals",
        "customer_id string, total_spent decimal(38,2), first_seq bigint",
        key=("customer_id",),
    )
    QUARANTINE = Table("quarantine", f"{SCHEMAS[ORDERS]}, cause string")

    inputs = {
        ORDERS: ("seq", "id", "customer_id", "product_id", "quantity", "order_date")
    }
    tables = (TOTALS, QUARANTINE)

    def __init__(
        self, customers: DataFrame, products: DataFrame, output_dir: str | None = None
    ):
        super().__init__(customers.sparkSession, output_dir)
        # Deduplicate the dimensions by key once here rather than in every micro-batch.
        dimensions = [
            directory(customers).select(
                "customer_id", "customer_name", lit(True).alias("known")
            ),
            catalog(products).select(
                "product_id", "price", col("price").isNotNull().alias("priced")
            ),
        ]
        self._names, self._prices = concurrently(
            self.spark, materialize_table, dimensions
        )

    @classmethod
    def for_folder(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> Self:
        return cls(*read_tables(spark, data_dir, CUSTOMERS, PRODUCTS), output_dir)

    def changes(self, batch: DataFrame) -> Changes:
        enriched = join_dimension(
            join_dimension(batch, self._prices, "product_id", "left"),
            self._names,
            "customer_id",
            "left",
        )
        cause = rejection_reason(
            when(col("known").isNull(), UNKNOWN_CUSTOMER), product_error(col("priced"))
        )
        spend = spend_by_customer(
            enriched.filter(cause.isNull()).withColumn("amount", line_amount())
        )
        merge_aggs = {
            "total_spent": F.sum("total_spent"),
            "first_seq": F.min("first_seq"),
        }
        return {
            self.TOTALS: self.store.merged(
                self.TOTALS, materialize(spend), **merge_aggs
            ),
            self.QUARANTINE: enriched.withColumn("cause", cause).filter(
                cause.isNotNull()
            ),
        }

    def result(self) -> DataFrame:
        totals = self.store.read(self.TOTALS)
        top_customers = top_k(
            totals, TOP_K, ranking_order("total_spent"), position="top_pos"
        )
        with_names = totals.join(self._names.drop("known"), "customer_id", "left")
        return with_names.join(
            top_customers.select("customer_id", "top_pos"), "customer_id", "left"
        )


class RepricedRevenue(StreamJob):
    """Aggregates revenue per product. Units and price are stored separately, so a price change reprices all orders."""

    REVENUE = Table(
        "revenue",
        "product_id bigint, units bigint, in_catalog boolean, price decimal(18,2), total_revenue decimal(38,2)",
        key=("product_id",),
    )

    inputs = {
        ORDERS: ("seq", "product_id", "quantity"),
        PRODUCTS: ("seq", "id", "price"),
    }
    tables = (REVENUE,)
    output_mode = "update"

    def plan(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        events = union_all(
            orders.drop("seq"), products.withColumnRenamed("id", "product_id")
        )
        return summarise(
            events.filter(col("product_id").isNotNull()),
            ["product_id"],
            units=F.sum("quantity"),
            in_catalog=count("seq") > 0,
            price=max_by("price", "seq"),
        )

    def changes(self, batch: DataFrame) -> Changes:
        return {
            self.REVENUE: batch.filter(col("units").isNotNull()).withColumn(
                "total_revenue", line_amount("units")
            )
        }

    def result(self) -> DataFrame:
        return self.store.read(self.REVENUE)


class ReturnReasons(StreamJob):
    """Aggregates return counts and refunds by reason. Returns with a null refund are quarantined."""

    TOTALS = Table(
        "totals",
        "reason string, total_returns bigint, total_refund_amount decimal(38,2), first_seq bigint",
        key=("reason",),
    )
    QUARANTINE = Table("quarantine", SCHEMAS[RETURNS])

    inputs = {RETURNS: ("seq", "id", "order_id", "product_id", "reason", "refund")}
    tables = (TOTALS, QUARANTINE)

    def changes(self, batch: DataFrame) -> Changes:
        totals = self.store.merged(
            self.TOTALS,
            returns_by_reason(batch),
            total_returns=F.sum("total_returns"),
            total_refund_amount=F.sum("total_refund_amount"),
            first_seq=F.min("first_seq"),
        )
        return {
            self.TOTALS: totals,
            self.QUARANTINE: batch.filter(col("refund").isNull()),
        }

    def result(self) -> DataFrame:
        return self.store.read(self.TOTALS)


@job("customer_id string, customer_name string, total_spent double, top_pos bigint")
def stream_customer_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute running spend per customer from the order stream and rank the top five.

    Orders that the batch report would reject are quarantined with their rejection reason. ``top_pos`` is null
    outside the top five.
    """
    return CustomerSpend.for_folder(spark, data_dir, output_dir).replay(data_dir)


@job(
    "product_id bigint, units bigint, in_catalog boolean, price double, total_revenue double"
)
def stream_repriced_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each product's revenue at its latest price from the order and product streams.

    Units are counted even before the product record arrives; until then ``in_catalog`` is false and revenue is null.
    """
    return RepricedRevenue(spark, output_dir).replay(data_dir)


@job(
    "reason string, total_returns bigint, total_refund_amount double, first_seq bigint"
)
def stream_return_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute running totals by reason from the returns stream.

    Sort by ``first_seq`` to match the row order of the batch report.
    """
    return ReturnReasons(spark, output_dir).replay(data_dir)
