"""Revenue by month and category. As in the report, order records are not deduplicated."""

import datetime
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    grouping,
    grouping_id,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import format_month, month_start, strict_date
from tallyhouse.operators.frames import conform_to_schema, summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import keep_last_by_key, top_k
from tallyhouse.plans.report.sales import (
    TOP_K,
    filter_dated_orders,
    ranking_order,
    with_customer_names,
    get_valid_sales,
)
from tallyhouse.registry import job
from tallyhouse.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, read_tables
from tallyhouse.storage.scratch import materialize, resolve_output_folder
from tallyhouse.storage.versions import publish_partitions, list_published_partitions

TOP_LIST_COLUMNS = "order_month string, section string, pos bigint, item string, name string, amount double, previous_pos bigint"


def rank_by_month(
    orders: DataFrame, products: DataFrame, customers: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each month's top ``k`` customers and products, with their overall rank in the previous month.

    The previous rank is computed by counting the totals ranked at or above the entry, which avoids a full sort. Only
    the top entries are joined to names and broadcast: at most ``2 * k`` rows per month, regardless of feed size.
    """
    partition_cols = ["month", "section"]
    totals = materialize(_monthly_totals(orders, products, customers))
    top_items = materialize(top_k(totals, k, ranking_order("amount"), partition_cols))

    sort_key = struct(*ranking_order("amount")).alias("standing")
    prev_totals = totals.select(
        add_months("month", 1).alias("month"), "section", "item", sort_key
    )
    top_item_prev_totals = join_dimension(
        prev_totals, broadcast(top_items), [*partition_cols, "item"], "left_semi"
    )
    top_item_prev_totals = broadcast(
        top_item_prev_totals.withColumnRenamed("standing", "own_standing")
    )
    ranked_at_or_above = join_dimension(
        prev_totals.drop("item"), top_item_prev_totals, partition_cols
    ).filter(col("standing") <= col("own_standing"))
    prev_ranks = summarise(
        ranked_at_or_above, [*partition_cols, "item"], previous_pos=count("*")
    )
    names = broadcast(_names(top_items, customers=customers, products=products))
    rankings = top_items.join(names, ["section", "item"]).join(
        broadcast(prev_ranks), [*partition_cols, "item"], "left"
    )
    return rankings.withColumn("order_month", format_month(col("month"))).drop(
        "month", "first_seq"
    )


def _monthly_totals(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate the amount and first valid order ``seq`` per month for each customer and product, without names."""
    dated_orders = filter_dated_orders(orders).withColumn(
        "month", month_start(col("order_day"))
    )
    sales = with_customer_names(get_valid_sales(dated_orders, products), customers)
    id_cols = ["customer_id", "product_id"]
    grouped = sales.groupingSets([["month", key] for key in id_cols], "month", *id_cols)
    return grouped.agg(
        when(grouping("customer_id") == 0, "customers")
        .otherwise("products")
        .alias("section"),
        coalesce(*[col(key).cast("string") for key in id_cols]).alias("item"),
        F.sum("amount").alias("amount"),
        F.min("seq").alias("first_seq"),
    ).drop(*id_cols)


def _names(top_items: DataFrame, **feeds: DataFrame) -> DataFrame:
    """Look up each top item's latest name in its section's feed, filtering out other ids before the shuffle."""
    join_keys = ["section", "item"]
    item = col("id").cast("string").alias("item")
    name_dfs = [
        feed.select(lit(section).alias("section"), item, "name", "seq")
        for section, feed in feeds.items()
    ]
    return keep_last_by_key(
        join_dimension(
            union_all(*name_dfs), broadcast(top_items), join_keys, "left_semi"
        ),
        join_keys,
    ).drop("seq")


def compute_revenue_subtotals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by category and month, with subtotals and a grand total. Invalid dates get a null month."""
    order_month = format_month(strict_date(col("order_date"))).alias("order_month")
    per_buyer = summarise(
        get_valid_sales(orders, products),
        ["category", order_month, "customer_id"],
        order_records=count("*"),
        units=F.sum("quantity"),
        revenue=F.sum("amount"),
    )
    grains = lit(["category_month", "category", "month", "total"])
    return per_buyer.cube("category", "order_month").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        *[
            F.sum(measure).alias(measure)
            for measure in ("order_records", "units", "revenue")
        ],
        count_distinct("customer_id").alias("buyers"),
    )


def _filter_to_required_months(orders: DataFrame, months: Sequence[str]) -> DataFrame:
    """Filter orders to the given months and the month before each, using a predicate that can be pushed down."""
    prev_month_ends = [
        datetime.date.fromisoformat(f"{month}-01") - datetime.timedelta(days=1)
        for month in months
    ]
    required_months = sorted(
        {*months, *[month_end.isoformat()[:7] for month_end in prev_month_ends]}
    )
    return orders.filter(
        reduce(or_, [col("order_date").startswith(month) for month in required_months])
    )


@job(TOP_LIST_COLUMNS)
def monthly_top_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Write the top customers and products, partitioned by month, for all months or the given ``yyyy-MM`` months.

    ``previous_pos`` is the entry's rank among all customers or products in the previous calendar month, or null if
    it had no sales that month. Rerunning a month that no longer has valid orders leaves its partition empty.
    """
    orders, products, customers = read_tables(
        spark, data_dir, ORDERS, PRODUCTS, CUSTOMERS
    )
    rankings = rank_by_month(
        _filter_to_required_months(orders, months) if months else orders,
        products,
        customers,
    )
    rankings = materialize(
        conform_to_schema(
            rankings.filter(col("order_month").isin(*months)) if months else rankings,
            TOP_LIST_COLUMNS,
        )
    )
    path = f"{resolve_output_folder(spark, output_dir, 'monthly')}/top_lists"
    publish_partitions(
        rankings,
        path,
        "order_month",
        covered=months or list_published_partitions(spark, path),
    )
    return rankings


@job(
    "grain string, category string, order_month string, order_records bigint, units bigint, revenue double, "
    "buyers bigint"
)
def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units and exact buyer counts by category and month, with subtotals and a grand total.

    ``grain`` identifies each row's grouping level, distinguishing subtotals from rows with a null category or month.
    """
    return compute_revenue_subtotals(*read_tables(spark, data_dir, ORDERS, PRODUCTS))
