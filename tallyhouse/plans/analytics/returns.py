"""Return costs by product and category. Each return is attributed to the ``product_id`` on the return record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from tallyhouse.functions.numbers import line_amount, or_zero, ratio, sum_or_zero
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import get_latest_records
from tallyhouse.plans.report.sales import catalog
from tallyhouse.registry import job
from tallyhouse.sources.tables import ORDERS, PRODUCTS, RETURNS, read_tables
from tallyhouse.storage.scratch import materialize


def refunds_by_order(returns: DataFrame) -> DataFrame:
    """Compute the return count and total refund per order, using the latest record for each return id."""
    return summarise(
        get_latest_records(returns),
        ["order_id"],
        return_count=count("*"),
        refunded=sum_or_zero("refund"),
    )


def reasons_by_category(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each reason's share of a category's return records, and its lift relative to its overall share."""
    enriched = join_dimension(returns, catalog(products), "product_id", "left")
    reason_totals = materialize(
        summarise(
            enriched,
            ["category", "reason"],
            total_returns=count("*"),
            total_refund_amount=sum_or_zero("refund"),
        )
    )
    with_totals = reason_totals.withColumn(
        "all_returns", reason_totals.agg(F.sum("total_returns")).scalar()
    )
    for dimension in ("category", "reason"):
        subtotals = summarise(
            reason_totals,
            [dimension],
            **{f"{dimension}_returns": F.sum("total_returns")},
        )
        with_totals = join_dimension(
            with_totals, subtotals, dimension, match_nulls=True
        )
    share = ratio("total_returns", "category_returns")
    return with_totals.withColumns(
        {"reason_share": share, "lift": share / ratio("reason_returns", "all_returns")}
    )


def net_revenue(
    orders: DataFrame, products: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute gross and net revenue and the top return reason per product. Orders and returns are not deduplicated."""
    units = summarise(orders, ["product_id"], units=F.sum("quantity"))
    by_reason = summarise(
        returns,
        ["product_id", "reason"],
        records=count("*"),
        refunded=F.sum("refund"),
        first_seq=F.min("seq"),
    )
    reason_sort_key = when(
        col("reason").isNotNull(), struct(-col("records"), "first_seq")
    )
    return_totals = summarise(
        by_reason,
        ["product_id"],
        return_records=F.sum("records"),
        refunded=F.sum("refunded"),
        top_reason=min_by("reason", reason_sort_key),
    )
    joined = (
        catalog(products)
        .join(units, "product_id", "left")
        .join(return_totals, "product_id", "left")
    )
    gross = or_zero(line_amount("units"))
    refunded = or_zero("refunded")
    return joined.select(
        "product_id",
        gross.alias("gross_revenue"),
        refunded.alias("refunded"),
        (gross - refunded).alias("net_revenue"),
        or_zero("return_records").alias("return_records"),
        "top_reason",
    )


@job(
    "category string, reason string, total_returns bigint, total_refund_amount double, reason_share double, lift double"
)
def return_reasons_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which return reasons are over-represented in each category.

    ``reason_share`` is the reason's share of the category's returns. A ``lift`` above 1 means that this exceeds
    its share of all returns.
    """
    return reasons_by_category(*read_tables(spark, data_dir, RETURNS, PRODUCTS))


@job(
    "product_id bigint, gross_revenue double, refunded double, net_revenue double, return_records bigint, "
    "top_reason string"
)
def product_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue net of refunds and its most common return reason.

    Products with no sales are included. Ties for ``top_reason`` are broken by first occurrence.
    """
    return net_revenue(*read_tables(spark, data_dir, ORDERS, PRODUCTS, RETURNS))
