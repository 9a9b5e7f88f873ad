"""Reconciliation of the report's gross revenue to net revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tallyhouse.functions.dates import format_month, strict_date
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import previous_row, scan
from tallyhouse.plans.analytics.returns import refunds_by_order
from tallyhouse.plans.report.sales import with_customer_names, get_valid_sales
from tallyhouse.registry import job
from tallyhouse.sources.feeds import Feeds


def reconcile_revenue(feeds: Feeds) -> DataFrame:
    """Compute monthly reported revenue and deduct duplicates, amended records and refunds to get net revenue."""
    payload_cols = feeds.orders.drop("seq", "id").columns
    records = scan(
        feeds.orders, ["id"], [-col("seq")], successor=previous_row(*payload_cols)
    )
    is_superseded = col("id").isNotNull() & col("successor").isNotNull()
    is_duplicate = col("successor") == struct(*payload_cols)
    flagged_orders = records.withColumns(
        {
            "resent": is_superseded & is_duplicate,
            "amended": is_superseded & ~is_duplicate,
        }
    )
    # Set the join key only on each order's latest record so that refunds are counted once.
    flagged_orders = flagged_orders.withColumn(
        "order_id", when(~is_superseded, col("id"))
    )
    valid_sales = with_customer_names(
        get_valid_sales(flagged_orders, feeds.products), feeds.customers
    )
    monthly_totals = summarise(
        join_dimension(
            valid_sales, refunds_by_order(feeds.returns), "order_id", "left"
        ),
        [format_month(strict_date(col("order_date"))).alias("order_month")],
        reported=F.sum("amount"),
        **{
            flag: sum_or_zero(when(col(flag), col("amount")))
            for flag in ("resent", "amended")
        },
        refunded=sum_or_zero("refunded"),
    )
    return monthly_totals.withColumn(
        "net_revenue", expr("reported - resent - amended - refunded")
    )


@job(
    "order_month string, reported double, resent double, amended double, refunded double, net_revenue double"
)
def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report's gross revenue to net revenue by month.

    ``reported`` is the report's total. Of that, ``resent`` comes from records duplicated by the order's next record,
    and ``amended`` from records changed by it. ``refunded`` is the total refunded on the remaining orders, and
    ``net_revenue`` is ``reported`` minus all three. Records without a valid date are grouped under a null month.
    """
    return reconcile_revenue(Feeds.from_folder(spark, data_dir))
