"""Data quality checks for the report's input feeds, and queries for the records that fail them.

Zero and negative numbers and invalid dates are allowed. Shipments are not validated.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    grouping,
    lit,
    max_by,
    when,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.frames import (
    first_matching_label,
    matching_labels,
    alias_columns,
    summarise,
    union_all,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import get_latest_records
from tallyhouse.registry import job
from tallyhouse.session import concurrently
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import (
    CUSTOMERS,
    FEED_TABLES,
    ORDERS,
    PRODUCTS,
    read_tables,
)
from tallyhouse.storage.scratch import materialize, materialize_table

NO_REFUND = "return_without_refund"
UNKNOWN_CUSTOMER = "unknown_customer"
UNKNOWN_PRODUCT = "unknown_product"
UNPRICED_PRODUCT = "unpriced_product"

# For each feed, the fields that must not be null, mapped to their check names.
REQUIRED_FIELDS = {
    "customers": {"id": "customer_without_id"},
    "products": {"id": "product_without_id"},
    "orders": {
        "customer_id": "order_without_customer",
        "product_id": "order_without_product",
        "quantity": "order_without_quantity",
    },
    "returns": {"refund": NO_REFUND},
}
CHECKS = (
    *[check for checks in REQUIRED_FIELDS.values() for check in checks.values()],
    UNKNOWN_CUSTOMER,
    UNKNOWN_PRODUCT,
    UNPRICED_PRODUCT,
)


class FeedValidationError(ValueError):
    """Raised when a strict run finds invalid records. ``checks`` holds the violation count for every check."""

    def __init__(self, message: str, checks: DataFrame):
        super().__init__(message)
        self.checks = checks


def product_error(is_priced: Column) -> Column:
    """Return an ordered product's validation error, or null. ``is_priced`` is null for an unknown product."""
    return first_matching_label(
        {UNKNOWN_PRODUCT: is_priced.isNull(), UNPRICED_PRODUCT: ~is_priced}
    )


def rejection_reason(*key_errors: Column) -> Column:
    """Return an order's rejection reason: its first failed null check, otherwise its first key error."""
    null_checks = {
        check: col(field).isNull() for field, check in REQUIRED_FIELDS["orders"].items()
    }
    return coalesce(first_matching_label(null_checks), *key_errors)


def find_invalid_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Return the invalid ``customer_id`` and ``product_id`` values referenced by orders, keyed by column name.

    Each value has its ``fault``, ``order_records`` count and ``first_seq``. Orders are pre-aggregated by key
    before joining to the dimension tables.
    """

    def count_orders_by(key: str) -> DataFrame:
        orders_with_key = orders.filter(col(key).isNotNull())
        return summarise(
            orders_with_key, [key], order_records=count("*"), first_seq=F.min("seq")
        )

    known_customers = customers.select(col("id").alias("customer_id")).distinct()
    unknown_customers = count_orders_by("customer_id").join(
        known_customers, "customer_id", "left_anti"
    )
    is_priced = max_by(col("price").isNotNull(), "seq")
    known_products = summarise(
        products, [col("id").alias("product_id")], priced=is_priced
    )
    ordered_products = count_orders_by("product_id").join(
        known_products, "product_id", "left"
    )
    return {
        "customer_id": unknown_customers.withColumn("fault", lit(UNKNOWN_CUSTOMER)),
        "product_id": ordered_products.withColumn("fault", product_error(col("priced")))
        .dropna(subset="fault")
        .drop("priced"),
    }


def validate_orders(
    feeds: Feeds, invalid_keys: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return every order record with its rejection ``cause``, which is null for valid orders.

    Invalid keys are usually few. They are materialized first so that Spark broadcasts them if their files are small,
    avoiding the shuffles needed to join orders to the full dimension tables. Pass ``invalid_keys`` if they have
    already been computed.
    """
    invalid_keys = invalid_keys or find_invalid_keys(
        feeds.orders, feeds.customers, feeds.products
    )
    orders = feeds.orders
    for key, invalid_df in zip(
        invalid_keys,
        concurrently(orders.sparkSession, materialize_table, invalid_keys.values()),
    ):
        orders = join_dimension(
            orders,
            invalid_df.select(key, col("fault").alias(f"{key}_fault")),
            key,
            "left",
        )
    cause = rejection_reason(*[col(f"{key}_fault") for key in invalid_keys])
    return orders.select(*feeds.orders.columns, cause.alias("cause"))


def count_violations(feeds: Feeds) -> DataFrame:
    """Return one row per check with its violation count and first failing ``seq``. Orders are scanned once."""
    null_violations = [
        _find_null_fields(getattr(feeds, kind), checks, "check_name").withColumn(
            "violations", lit(1)
        )
        for kind, checks in REQUIRED_FIELDS.items()
        if kind != "orders"
    ]
    all_checks = feeds.orders.sparkSession.tvf.explode(lit(list(CHECKS))).toDF(
        "check_name"
    )
    return summarise(
        union_all(*null_violations, _count_order_violations(feeds), all_checks),
        ["check_name"],
        violations=sum_or_zero("violations"),
        first_seq=F.min("seq"),
    )


def require_valid_feeds(feeds: Feeds) -> DataFrame:
    """Return the check results if all checks pass; otherwise raise ``FeedValidationError``."""
    checks = materialize(count_violations(feeds))
    if failed := sorted(checks.filter(col("violations") > 0).collect()):
        raise FeedValidationError(
            ", ".join(f"{check.check_name} ({check.violations})" for check in failed),
            checks,
        )
    return checks


def find_missing_fields(feeds: Feeds) -> DataFrame:
    """Return one row per record and null required field. A price is required only if the product is ordered."""
    ordered_product_ids = feeds.orders.select(col("product_id").alias("id")).distinct()
    unpriced = (
        get_latest_records(feeds.products)
        .filter(col("price").isNull())
        .join(ordered_product_ids, "id", "left_semi")
    )
    check_specs = [
        (kind, getattr(feeds, kind), list(fields))
        for kind, fields in REQUIRED_FIELDS.items()
    ]

    def find_feed_nulls(kind: str, records: DataFrame, fields: list[str]) -> DataFrame:
        null_fields = _find_null_fields(
            records, {field: field for field in fields}, "field_name"
        )
        return null_fields.withColumn("table_name", lit(FEED_TABLES[kind]))

    return union_all(
        *[find_feed_nulls(*spec) for spec in check_specs],
        find_feed_nulls("products", unpriced, ["price"]),
    )


def find_orphan_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the foreign keys in orders that have no match in the dimension tables."""

    def select_orphans(column: str, invalid_df: DataFrame) -> DataFrame:
        key_columns = {
            "key_column": lit(column),
            "key_value": col(column).cast("string"),
        }
        return (
            invalid_df.filter(col("fault") != UNPRICED_PRODUCT)
            .withColumns(key_columns)
            .drop(column, "fault")
        )

    return union_all(
        *[
            select_orphans(*item)
            for item in find_invalid_keys(orders, customers, products).items()
        ]
    )


def _count_order_violations(feeds: Feeds) -> DataFrame:
    """Return ``check_name``, ``violations`` and the first ``seq`` for each invalid key and missing order field.

    Dimension records are unioned and grouped with the orders, so no join is needed and hot keys are reduced map-side.
    """
    records = union_all(
        feeds.orders.selectExpr(
            "customer_id", "product_id", "quantity IS NULL AS uncounted", "seq"
        ),
        feeds.customers.selectExpr("id AS customer_id", "true AS known"),
        feeds.products.selectExpr(
            "id AS product_id", "price IS NOT NULL AS priced", "seq AS revision"
        ),
    )
    null_check_names = REQUIRED_FIELDS["orders"]
    key_errors = {
        "customer_id": when(count("known") == 0, UNKNOWN_CUSTOMER),
        "product_id": product_error(max_by("priced", "revision")),
    }
    checks = {
        key: when(col(key).isNull(), null_check_names[key]).otherwise(error)
        for key, error in key_errors.items()
    }
    checks["uncounted"] = when(col("uncounted"), null_check_names["quantity"])
    failed_check = coalesce(
        *[when(grouping(key) == 0, check) for key, check in checks.items()]
    )
    grouped = records.groupingSets([[key] for key in checks], *checks)
    counts = grouped.agg(
        *alias_columns(
            {
                "check_name": failed_check,
                "violations": count("uncounted"),
                "seq": F.min("seq"),
            }
        )
    )
    return counts.dropna(subset="check_name")


def _find_null_fields(
    records: DataFrame, labels: Mapping[str, str], label_column: str
) -> DataFrame:
    """Return the record's ``seq`` and a label for each null field in ``labels``. The filter is pushed down."""
    incomplete = records.filter(" OR ".join(f"{field} IS NULL" for field in labels))
    null_field_labels = matching_labels(
        {label: col(field).isNull() for field, label in labels.items()}
    )
    return incomplete.select("seq", explode(null_field_labels).alias(label_column))


@job("table_name string, seq bigint, field_name string")
def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records missing a key or numeric field required by the report.

    Returns one row per record and missing field. A price is required only on a product's latest record, and only if
    the product is ordered.
    """
    return find_missing_fields(Feeds.from_folder(spark, data_dir))


@job("key_column string, key_value string, order_records bigint, first_seq bigint")
def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer and product keys in orders that have no matching dimension record.

    Each key includes the number of order records it would exclude from the report and their earliest ``seq``.
    """
    return find_orphan_keys(*read_tables(spark, data_dir, ORDERS, CUSTOMERS, PRODUCTS))
