"""Build the business report, a single JSON document, from five input feeds.

The default run quarantines invalid records and reports on the rest. The strict run publishes nothing unless
every record is valid.
"""

import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, when

from tallyhouse.operators.exact_sums import descending, sum_exactly
from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import rank_by_first_seen
from tallyhouse.operators.ranking import top_k
from tallyhouse.plans.report.fulfilment import returns_by_reason, shipments_by_carrier
from tallyhouse.plans.report.integrity import (
    NO_REFUND,
    UNKNOWN_CUSTOMER,
    FeedValidationError,
    product_error,
    rejection_reason,
    require_valid_feeds,
    validate_orders,
)
from tallyhouse.plans.report.layout import (
    ENTRY_COLUMNS,
    SECTIONS,
    build_report_sections,
)
from tallyhouse.plans.report.sales import TOP_K, catalog, directory
from tallyhouse.plans.telemetry.monitor import (
    SUCCESS,
    TimedCall,
    append_run_log,
    describe_runs,
)
from tallyhouse.registry import job
from tallyhouse.session import concurrently
from tallyhouse.sources.feeds import RAW_JSON_COLUMN, Feeds, format_key
from tallyhouse.storage.documents import to_json_with_nulls, write_document
from tallyhouse.storage.scratch import (
    materialize,
    materialize_table,
    resolve_output_folder,
)
from tallyhouse.storage.versions import publish_table

# The name under which report runs appear in run tables and logs.
REPORT_FUNCTION = "build_shop_report"

REPORT_FILE = "report.json"
QUARANTINE_FOLDER = "quarantine"
RUN_LOG_FOLDER = "run_log"


def compute_order_totals(feeds: Feeds) -> DataFrame:
    """Aggregate orders in a single pass into one row per ``customer_id`` and one row per ``product_id``.

    Each row has the key's ``fault``, if any, and the ``amount`` and ``first_seq`` of its valid orders, if any.
    """
    customer_ids = feeds.customers.select(
        col("id").alias("customer_id"), lit(True).alias("known")
    ).distinct()
    prices = catalog(feeds.products).select(
        "product_id", "price", col("price").isNotNull().alias("priced")
    )
    enriched_orders = join_dimension(
        join_dimension(feeds.orders, prices, "product_id", "left"),
        customer_ids,
        "customer_id",
        "left",
    )
    key_errors = {
        "customer_id": when(col("known").isNull(), UNKNOWN_CUSTOMER),
        "product_id": product_error(col("priced")),
    }

    def build_grouping_struct(group_key: str) -> Column:
        return struct(
            *alias_columns(
                {key: when(lit(key == group_key), col(key)) for key in key_errors}
                | {"fault": key_errors[group_key]}
            )
        )

    is_valid = rejection_reason(*key_errors.values()).isNull()
    valid_values = {name: when(is_valid, col(name)) for name in ("seq", "quantity")}
    line_items = enriched_orders.select(
        *alias_columns(valid_values),
        "price",
        inline(array(*map(build_grouping_struct, key_errors))),
    )
    return sum_exactly(
        line_items,
        [*key_errors, "fault"],
        {"amount": ["quantity", "price"]},
        first_seq=F.min("seq"),
    )


def build_report(feeds: Feeds, quarantine_dir: str | None = None) -> DataFrame:
    """Build and materialize the entries of all four sections as flat rows. Independent steps run concurrently.

    Orders are scanned once, plus a second time if rejected records are published to ``quarantine_dir``.
    """
    run_concurrently = partial(concurrently, feeds.orders.sparkSession, operator.call)

    def materialize_section(
        section: str, records: DataFrame, feed: DataFrame, key: str
    ) -> DataFrame:
        return materialize(
            SECTIONS[section].entries(
                records.withColumn(key, format_key(col(key), feed, key))
            )
        )

    def build_top_k_section(
        section: str,
        totals: DataFrame,
        key: str,
        dimension: DataFrame,
        get_details: Callable,
        total_column: str,
    ) -> DataFrame:
        valid_totals = totals.dropna(subset=[key, "first_seq"])
        top_totals = top_k(
            valid_totals, TOP_K, [*descending(totals, "amount"), "first_seq"]
        ).select(key, "pos", "amount")
        # Broadcast the small top-k result to filter the dimension table without a shuffle.
        top_records = dimension.join(
            broadcast(
                top_totals.withColumnsRenamed({key: "id", "amount": total_column})
            ),
            "id",
        )
        return materialize_section(section, get_details(top_records), feeds.orders, key)

    def write_quarantine(totals: DataFrame) -> None:
        if quarantine_dir:
            invalid_keys = {
                key: totals.select(key, "fault").dropna()
                for key in ("customer_id", "product_id")
            }
            publish_table(
                get_rejected_records(
                    validate_orders(feeds, invalid_keys), feeds.returns
                ),
                quarantine_dir,
            )

    def build_sales_sections() -> DataFrame:
        totals = materialize_table(compute_order_totals(feeds))
        build_customers = partial(
            build_top_k_section,
            "customers",
            totals,
            "customer_id",
            feeds.customers,
            directory,
            "total_spent",
        )
        build_products = partial(
            build_top_k_section,
            "products",
            totals,
            "product_id",
            feeds.products,
            catalog,
            "total_revenue",
        )
        return union_all(
            *run_concurrently(
                [build_customers, build_products, partial(write_quarantine, totals)]
            )[:2]
        )

    def build_carriers_section() -> DataFrame:
        return materialize_section(
            "carriers",
            rank_by_first_seen(shipments_by_carrier(feeds.shipments)),
            feeds.shipments,
            "carrier",
        )

    def build_reasons_section() -> DataFrame:
        return materialize_section(
            "reasons",
            rank_by_first_seen(returns_by_reason(feeds.returns)),
            feeds.returns,
            "reason",
        )

    return union_all(
        *run_concurrently(
            [build_sales_sections, build_carriers_section, build_reasons_section]
        )
    )


def get_rejected_records(validated_orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Return the rejected orders and returns as ``feed``, ``seq``, ``cause`` and the JSON ``record``.

    Records ingested as JSON keep their original text.
    """

    def select_rejected(kind: str, records: DataFrame) -> DataFrame:
        fields = records.drop("seq", "cause").columns
        record_json = (
            col(RAW_JSON_COLUMN)
            if RAW_JSON_COLUMN in fields
            else to_json_with_nulls(struct(*fields))
        ).alias("record")
        return records.filter(col("cause").isNotNull()).select(
            lit(kind).alias("feed"), "seq", "cause", record_json
        )

    invalid_returns = returns.filter(col("refund").isNull()).withColumn(
        "cause", lit(NO_REFUND)
    )
    return union_all(
        select_rejected("orders", validated_orders),
        select_rejected("returns", invalid_returns),
    )


def write_report(entries: DataFrame, path: str) -> None:
    write_document(entries.sparkSession, build_report_sections(entries), path)


def publish_report(feeds: Feeds, output_dir: str) -> DataFrame:
    """Write the quarantine table and then the report, replacing the previous run's output, and return the entries."""
    entries = build_report(feeds, f"{output_dir}/{QUARANTINE_FOLDER}")
    write_report(entries, f"{output_dir}/{REPORT_FILE}")
    return entries


def publish_if_valid(
    spark: SparkSession, load_feeds: Callable[[], Feeds], output_dir: str
) -> DataFrame:
    """Write the report only if every check passes, and log the run regardless of the outcome.

    Returns the check results with a ``run_status`` of ``success`` or ``failed``. Any other error, such as a
    malformed file, is logged and raised.
    """
    timed_call = TimedCall(REPORT_FUNCTION)
    try:
        with timed_call:
            feeds = load_feeds()
            checks = require_valid_feeds(feeds)
            write_report(build_report(feeds), f"{output_dir}/{REPORT_FILE}")
        return checks.withColumn("run_status", lit(SUCCESS))
    except FeedValidationError as error:
        return error.checks.withColumn("run_status", lit("failed"))
    finally:
        append_run_log(
            describe_runs(timed_call.as_run(spark)), f"{output_dir}/{RUN_LOG_FOLDER}"
        )


@job(ENTRY_COLUMNS)
def business_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the report of top customers, top products, carrier performance and return reasons.

    Orders without a known customer, a priced product or a quantity, and returns without a refund, go to
    ``quarantine``; the rest are aggregated into ``report.json``. Returns one row per section entry: ``item`` is the
    customer, product, carrier or reason, ``amount`` its monetary value and ``total`` its record count, where
    applicable.
    """
    return publish_report(
        Feeds.from_folder(spark, data_dir),
        resolve_output_folder(spark, output_dir, "report"),
    )


@job("check_name string, violations bigint, first_seq bigint, run_status string")
def strict_report_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the report only if the feeds pass validation, and return the check results.

    Each of the nine checks has a row, even if it passes, with its violation count and the earliest failing
    ``seq``. A failed run leaves any existing ``report.json`` unchanged. Every run appends a line to ``run_log``.
    """
    folder = resolve_output_folder(spark, output_dir, "strict-report")
    return publish_if_valid(spark, partial(Feeds.from_folder, spark, data_dir), folder)


@job("feed string, seq bigint, cause string, record string")
def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders and returns that the report would quarantine, to send back to the data provider.

    Each has the first applicable ``cause``, using the strict run's check names, and the full ``record`` as JSON.
    """
    feeds = Feeds.from_folder(spark, data_dir)
    return get_rejected_records(validate_orders(feeds), feeds.returns)
