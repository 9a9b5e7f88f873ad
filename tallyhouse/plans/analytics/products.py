"""Product revenue rankings, ABC classification and days of stock cover."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.dates import AS_OF
from tallyhouse.functions.numbers import or_zero, ratio, widen_to_decimal
from tallyhouse.operators.frames import first_matching_label, summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import count_before, scan, sum_before
from tallyhouse.operators.ranking import top_k
from tallyhouse.plans.report.sales import (
    TOP_K,
    catalog,
    get_latest_orders,
    filter_dated_orders,
    ranking_order,
    revenue_by_product,
)
from tallyhouse.registry import job
from tallyhouse.sources.tables import ORDERS, PRODUCTS, read_tables
from tallyhouse.storage.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}

COVER_DAYS = 28


def rank_products_by_category(
    orders: DataFrame, products: DataFrame, k: int = TOP_K
) -> DataFrame:
    revenue = materialize(revenue_by_product(orders, products))
    top_products = top_k(revenue, k, ranking_order("total_revenue"), ["category"])
    totals = summarise(revenue, ["category"], category_revenue=F.sum("total_revenue"))
    joined = join_dimension(top_products, totals, "category", match_nulls=True)
    return joined.withColumn(
        "category_share", ratio("total_revenue", "category_revenue")
    )


def assign_abc_classes(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, and add their cumulative share and ABC class."""
    revenue = col("total_revenue")
    sales = revenue_by_product(orders, products).filter(revenue > 0)
    sales = materialize(sales.select("product_id", revenue, "first_seq"))
    ranked = scan(
        sales,
        [],
        ranking_order("total_revenue"),
        ahead=count_before(),
        earned_ahead=sum_before(revenue),
    )
    preceding_revenue = col("earned_ahead")
    total = col("all_revenue")
    classes = {
        name: preceding_revenue * 100 < total * percentage
        for name, percentage in ABC_PERCENTAGES.items()
    }
    return ranked.withColumn("all_revenue", sales.agg(F.sum(revenue)).scalar()).select(
        "product_id",
        (col("ahead") + 1).alias("pos"),
        revenue,
        ratio(preceding_revenue + revenue, total).alias("cumulative_share"),
        first_matching_label(classes, "C").alias("abc_class"),
    )


def days_of_cover(
    orders: DataFrame, products: DataFrame, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Compute each product's days of stock cover from trailing 28-day sales, using the latest record per order."""
    sales = filter_dated_orders(get_latest_orders(orders)).filter(
        (col("quantity") > 0) & (col("order_day") <= as_of)
    )
    is_recent = col("order_day") > as_of - datetime.timedelta(days=COVER_DAYS)
    sales_by_product = summarise(
        sales,
        ["product_id"],
        units_28d=F.sum(when(is_recent, col("quantity"))),
        last_sold=F.max("order_day"),
    )
    on_hand = when(col("stock") < 0, 0).otherwise(col("stock"))
    cover_exprs = {
        "days_of_cover": ratio(widen_to_decimal(on_hand) * COVER_DAYS, "units_28d"),
        "units_28d": or_zero("units_28d"),
    }
    return (
        catalog(products)
        .join(sales_by_product, "product_id", "left")
        .withColumns(cover_exprs)
    )


@job(
    "category string, pos bigint, product_id bigint, product_name string, total_revenue double, category_share double"
)
def top_products_per_category(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return the top products by revenue in each category, with their share of category revenue.

    Products without a category are ranked together. The share is null if the category's revenue nets to zero.
    """
    return rank_products_by_category(*read_tables(spark, data_dir, ORDERS, PRODUCTS), k)


@job(
    "product_id bigint, pos bigint, total_revenue double, cumulative_share double, abc_class string"
)
def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes.

    Class A contains the top products needed to reach 80% of total revenue, B those that bring it to 95%, and C the
    rest. Products with zero or negative revenue are excluded.
    """
    return assign_abc_classes(*read_tables(spark, data_dir, ORDERS, PRODUCTS))


@job(
    "product_id bigint, stock bigint, units_28d bigint, last_sold date, days_of_cover double"
)
def stock_cover(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Compute each product's days of stock cover and last sale date.

    The sales rate is based on the 28 days up to ``as_of``. Negative stock is treated as zero, and ``days_of_cover``
    is null for products with unknown stock or no recent sales.
    """
    return days_of_cover(*read_tables(spark, data_dir, ORDERS, PRODUCTS), as_of)
