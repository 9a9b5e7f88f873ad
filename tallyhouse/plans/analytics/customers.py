"""Customer value, retention and identity resolution."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lit,
    min_by,
    months_between,
    struct,
    when,
)

from tallyhouse.functions.dates import AS_OF, format_month, month_start
from tallyhouse.functions.numbers import or_zero, ratio, sum_or_zero
from tallyhouse.functions.text import email_key, phone_key
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import alias_columns, summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.quantiles import compute_value_distribution
from tallyhouse.plans.analytics.returns import refunds_by_order
from tallyhouse.plans.report.sales import (
    get_latest_orders,
    filter_dated_orders,
    directory,
    ranking_order,
    price_orders,
    get_valid_sales,
    spend_by_customer,
)
from tallyhouse.registry import job
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    read_table,
    read_tables,
)
from tallyhouse.storage.scratch import materialize

RFM_LEVELS = 5


def compute_rfm_metrics(sales: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value from priced orders dated up to ``as_of``."""
    return summarise(
        filter_dated_orders(sales).filter(
            col("customer_id").isNotNull() & (col("order_day") <= as_of)
        ),
        ["customer_id"],
        recency_days=datediff(lit(as_of), F.max("order_day")),
        order_days=count_distinct("order_day"),
        total_spent=F.sum("amount"),
    )


def compute_rfm_scores(
    orders: DataFrame, products: DataFrame, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Score each RFM metric by the fraction of buyers ranked strictly lower, so that ties get the same score."""
    buyers = materialize(compute_rfm_metrics(get_valid_sales(orders, products), as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_days"),
        "m_score": col("total_spent"),
    }
    metrics = {
        name: metric.cast(buyers.schema["total_spent"].dataType)
        for name, metric in metrics.items()
    }
    distribution = compute_value_distribution(
        buyers.select(*alias_columns(metrics)).unpivot([], None, "score", "merit"),
        ["score"],
        "merit",
    )
    level = expr(f"1 + {RFM_LEVELS} * below DIV `rows`").alias("level")
    # Collect the minimum metric value for each score level: at most 15 rows.
    thresholds = summarise(
        distribution, ["score", level], merit=F.min("merit")
    ).collect()

    def build_score_expr(name: str):
        matched_levels = [
            when(metrics[name] >= row.merit, row.level)
            for row in thresholds
            if row.score == name
        ]
        return array_max(array(lit(1), *matched_levels))

    return buyers.withColumns({name: build_score_expr(name) for name in metrics})


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by first order month."""
    valid_orders = filter_dated_orders(orders).filter(col("customer_id").isNotNull())
    active_months = valid_orders.select(
        "customer_id", month_start(col("order_day")).alias("month")
    ).distinct()
    # In both windows, each partition has at most one row per calendar month.
    with_cohort = active_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    group_keys = [
        format_month(col("cohort")).alias("cohort_month"),
        months_between("month", "cohort").cast("long").alias("months_later"),
    ]
    counts = summarise(with_cohort, group_keys, active_customers=count("*"))
    with_size = counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.withColumn("retention", ratio("active_customers", "cohort_size"))


def build_customer_profiles(feeds: Feeds) -> DataFrame:
    """Summarise each known customer's orders, refunds and top category, using the latest record for each id."""
    orders = get_latest_orders(feeds.orders).join(
        refunds_by_order(feeds.returns), "order_id", "left"
    )
    by_category = summarise(
        price_orders(orders, feeds.products, "left"),
        ["customer_id", "category"],
        order_count=count("*"),
        returned_orders=count("return_count"),
        gross_spent=F.sum("amount"),
        refunded=F.sum("refunded"),
        first_seq=F.min(when(col("amount").isNotNull(), col("seq"))),
    )
    measures = ("order_count", "returned_orders", "gross_spent", "refunded")
    is_eligible = col("category").isNotNull() & col("gross_spent").isNotNull()
    profiles = summarise(
        by_category,
        ["customer_id"],
        **{measure: F.sum(measure) for measure in measures},
        top_category=min_by(
            "category", when(is_eligible, struct(*ranking_order("gross_spent")))
        ),
    )
    return (
        directory(feeds.customers)
        .select("customer_id")
        .join(profiles, "customer_id", "left")
        .withColumns({measure: or_zero(measure) for measure in measures})
        .withColumn("net_spent", col("gross_spent") - col("refunded"))
    )


def link_accounts(
    customers: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Cluster accounts by shared emails and phone numbers, and add each cluster's total spend.

    Each account is linked to one representative account per contact key instead of to every match, so the edge
    count grows linearly even when many accounts share a key.
    """
    contact_keys = array_compact(
        array(email_key(col("email")), phone_key(col("phone")))
    )
    accounts = materialize(
        directory(customers).select("customer_id", contact_keys.alias("contacts"))
    )
    contacts = accounts.select(
        col("customer_id").alias("a"), explode("contacts").alias("contact")
    )
    shared_contacts = summarise(
        contacts, ["contact"], b=F.min("a"), holders=count("*")
    ).filter(col("holders") > 1)
    labels = connected_components(
        join_dimension(contacts, shared_contacts, "contact").select("a", "b")
    )
    members = materialize(
        accounts.join(
            labels.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .join(
            spend_by_customer(get_valid_sales(orders, products)), "customer_id", "left"
        )
        .select(
            "customer_id",
            coalesce("label", "customer_id").alias("label"),
            "total_spent",
        )
    )
    clusters = summarise(
        members,
        ["label"],
        cluster_id=F.min("customer_id"),
        cluster_size=count("*"),
        cluster_spent=sum_or_zero("total_spent"),
    )
    return join_dimension(members, clusters, "label").drop("label", "total_spent")


@job(
    "customer_id string, recency_days bigint, order_days bigint, total_spent double, r_score bigint, "
    "f_score bigint, m_score bigint"
)
def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    The metrics are days since the last order, distinct order days and total spend, all up to ``as_of``. A score
    of 5 means that at least 80% of buyers rank lower.
    """
    return compute_rfm_scores(*read_tables(spark, data_dir, ORDERS, PRODUCTS), as_of)


@job(
    "cohort_month string, months_later bigint, active_customers bigint, cohort_size bigint, retention double"
)
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that orders again in each later month.

    Customers are assigned to a cohort by their earliest order date. Months in which a cohort has no orders are
    omitted.
    """
    return compute_cohort_retention(read_table(spark, data_dir, ORDERS))


@job(
    "customer_id string, order_count bigint, returned_orders bigint, gross_spent double, refunded double, "
    "net_spent double, top_category string"
)
def customer_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend net of refunds, returned order count and top category.

    Customers without orders are included with zeros. ``top_category`` is the category with the highest gross spend.
    """
    return build_customer_profiles(Feeds.from_folder(spark, data_dir))


@job("customer_id string, cluster_id string, cluster_size bigint, cluster_spent double")
def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked transitively by shared emails and phone numbers, and total their spend.

    Emails are matched case-insensitively and phone numbers by their digits; placeholder values are ignored. The
    cluster id is its lowest customer id, and an unlinked account forms a singleton cluster.
    """
    return link_accounts(*read_tables(spark, data_dir, CUSTOMERS, ORDERS, PRODUCTS))
