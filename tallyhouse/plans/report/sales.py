"""Gross sales by customer and by product.

Orders have no price column, so the amount is the quantity times the product's current catalogue price. Order
records are not deduplicated, and refunds are not subtracted. Ties in the rankings are broken by the earliest
order record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import IntegralType

from tallyhouse.functions.dates import strict_date
from tallyhouse.functions.numbers import line_amount, widen_to_decimal
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.ranking import get_latest_records, top_k
from tallyhouse.registry import job
from tallyhouse.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, read_tables

TOP_K = 5


def catalog(products: DataFrame) -> DataFrame:
    """Return the latest record for each product, with ``product_id`` as the join key."""
    return (
        get_latest_records(products)
        .drop("seq")
        .withColumnsRenamed({"id": "product_id", "name": "product_name"})
    )


def directory(customers: DataFrame) -> DataFrame:
    """Return the latest record for each customer, with ``customer_id`` as the join key."""
    return (
        get_latest_records(customers)
        .drop("seq")
        .withColumnsRenamed({"id": "customer_id", "name": "customer_name"})
    )


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest record for each order, keyed by ``order_id``, for jobs that need deduplicated orders."""
    return get_latest_records(orders).withColumnRenamed("id", "order_id")


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a valid ``order_date`` and add the parsed date as ``order_day``."""
    return orders.withColumn("order_day", strict_date(col("order_date"))).filter(
        col("order_day").isNotNull()
    )


def ranking_order(total_column: str) -> list[Column]:
    """Return the sort keys for sales rankings: total descending, then ``first_seq`` as the tiebreaker."""
    return [-col(total_column), col("first_seq")]


def price_orders(
    orders: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders to the product catalogue and add ``amount``, which is null if the quantity or price is null."""
    return join_dimension(orders, catalog(products), "product_id", how).withColumn(
        "amount", line_amount()
    )


def get_valid_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the priced orders with a non-null quantity and price."""
    return price_orders(orders, products).filter(
        col("quantity").isNotNull() & col("price").isNotNull()
    )


def spend_by_customer(sales: DataFrame) -> DataFrame:
    return summarise(
        sales,
        ["customer_id"],
        total_spent=F.sum("amount"),
        order_records=count("*"),
        first_seq=F.min("seq"),
    )


def with_customer_names(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_name``, dropping unknown customers."""
    return join_dimension(
        totals,
        directory(customers).select("customer_id", "customer_name"),
        "customer_id",
    )


def with_product_details(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add the catalogue columns to per-product totals, dropping unknown products."""
    return totals.join(catalog(products), "product_id")


def revenue_by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units and revenue per ordered product. Orders are pre-aggregated, so only totals join the catalogue."""
    valid_orders = orders.filter(col("quantity").isNotNull())
    quantity = (
        widen_to_decimal("quantity")
        if isinstance(orders.schema["quantity"].dataType, IntegralType)
        else "quantity"
    )
    totals = summarise(
        valid_orders, ["product_id"], units=F.sum(quantity), first_seq=F.min("seq")
    )
    priced_totals = with_product_details(totals, products).filter(
        col("price").isNotNull()
    )
    return priced_totals.withColumn("total_revenue", line_amount("units"))


def get_top_customers(
    orders: DataFrame, products: DataFrame, customers: DataFrame, k: int = TOP_K
) -> DataFrame:
    spend = with_customer_names(
        spend_by_customer(get_valid_sales(orders, products)), customers
    )
    return top_k(spend, k, ranking_order("total_spent"))


def get_top_products(
    orders: DataFrame, products: DataFrame, k: int = TOP_K
) -> DataFrame:
    return top_k(
        revenue_by_product(orders, products), k, ranking_order("total_revenue")
    )


@job(
    "seq bigint, order_id string, customer_id string, product_id bigint, quantity bigint, price double, amount double"
)
def priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order record for a known product, with its catalogue price and line amount.

    ``amount`` is null if the quantity or the current price is null.
    """
    return price_orders(
        *read_tables(spark, data_dir, ORDERS, PRODUCTS)
    ).withColumnRenamed("id", "order_id")


@job(
    "customer_id string, customer_name string, total_spent double, order_records bigint, pos bigint"
)
def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross spend and overall rank for every known customer with orders.

    ``order_records`` counts only the records included in the total: those with a quantity and a price.
    """
    orders, products, customers = read_tables(
        spark, data_dir, ORDERS, PRODUCTS, CUSTOMERS
    )
    spend = with_customer_names(
        spend_by_customer(get_valid_sales(orders, products)), customers
    )
    return with_row_number(spend, ranking_order("total_spent"))


@job(
    "product_id string, product_name string, units bigint, total_revenue double, first_seq bigint"
)
def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue and units for every ordered product.

    Orders are included regardless of customer, but products without a price are excluded. As in the report, the id
    is a string. ``first_seq`` identifies the earliest included order.
    """
    return revenue_by_product(*read_tables(spark, data_dir, ORDERS, PRODUCTS))


@job("pos bigint, customer_id string, customer_name string, total_spent double")
def top_customers(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` customers by total spend.

    This is the report's first section as a standalone job. It is limited to ``k`` rows even if there are ties.
    """
    return get_top_customers(
        *read_tables(spark, data_dir, ORDERS, PRODUCTS, CUSTOMERS), k
    )


@job("pos bigint, product_id string, product_name string, total_revenue double")
def top_products(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` products by revenue.

    Unlike the business report, this includes orders from unknown customers. It is limited to ``k`` rows even with ties.
    """
    return get_top_products(*read_tables(spark, data_dir, ORDERS, PRODUCTS), k)
