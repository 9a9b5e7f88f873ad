"""Consolidated sales across all shops, computed without rounding from each drop's latest order and product files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StringType

from tallyhouse.functions.dates import format_month, strict_date
from tallyhouse.functions.json_values import (
    allow_duplicate_keys,
    canonical_json,
    preserve_number_precision,
    as_decimal_text,
    parse_records,
    as_type,
)
from tallyhouse.operators.exact_sums import sum_exactly
from tallyhouse.operators.frames import first_matching_label, alias_columns, summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import keep_last_by_key
from tallyhouse.plans.drops.reports import get_latest_files
from tallyhouse.plans.report.integrity import REQUIRED_FIELDS, product_error
from tallyhouse.registry import job
from tallyhouse.sources.tables import FEED_FILES, read_table
from tallyhouse.storage.scratch import materialize_table, resolve_output_folder
from tallyhouse.storage.versions import publish_tables


def price_drop_orders(files: DataFrame) -> DataFrame:
    """Return orders with their price and any rejection ``cause``, for drops with well-formed order and product files.

    ``product_id`` is a JSON string, and ``quantity`` and ``price`` are decimal strings.
    """
    records = _parse_records(
        get_latest_files(files.filter(col("kind").isin("orders", "products")))
    )
    complete_drops = summarise(
        records, ["drop_id"], both=bool_or("is_order") & ~bool_and("is_order")
    ).filter("both")
    products = keep_last_by_key(
        records.filter("NOT is_order"), ["drop_id", "product_id"], "pos"
    ).selectExpr(
        "drop_id",
        "product_id",
        "category",
        "number AS price",
        "number IS NOT NULL AS priced",
    )
    orders = (
        records.filter("is_order AND pos IS NOT NULL")
        .drop("category")
        .withColumnRenamed("number", "quantity")
    )
    priced_orders = join_dimension(
        join_dimension(orders, complete_drops, "drop_id", "left_semi"),
        products,
        ["drop_id", "product_id"],
        "left",
    )
    null_checks = {
        REQUIRED_FIELDS["orders"][field]: col(field).isNull()
        for field in ("product_id", "quantity")
    }
    return priced_orders.withColumn(
        "cause",
        coalesce(first_matching_label(null_checks), product_error(col("priced"))),
    )


def consolidate(files: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ``orders`` and ``quarantine`` tables together, and aggregate valid orders by category and month."""
    is_rejected = col("cause").isNotNull()
    orders = materialize_table(
        price_drop_orders(files).withColumn("record", when(is_rejected, col("record")))
    )
    valid_orders = orders.filter(~is_rejected).select(
        "drop_id", "pos", "product_id", "category", "order_month", "quantity", "price"
    )
    rejected_orders = orders.filter(is_rejected).select(
        "drop_id", "pos", "cause", "record"
    )
    publish_tables(
        f"{output_dir}/consolidated", orders=valid_orders, quarantine=rejected_orders
    )
    sums = {"units": ["quantity"], "revenue": ["quantity", "price"]}
    counts = {"order_records": count("*"), "drops": count_distinct("drop_id")}
    return sum_exactly(valid_orders, ["category", "order_month"], sums, **counts)


def _parse_records(files: DataFrame) -> DataFrame:
    """Parse the records of well-formed files. An empty array yields a single row with a null ``pos``."""
    allow_duplicate_keys(files.sparkSession)
    # The explode blocks pushdown of the null filter, which would otherwise parse each file twice.
    parsed = files.withColumn(
        "records", explode(array(parse_records(preserve_number_precision(col("body")))))
    )
    records = parsed.dropna(subset="records").select(
        "*", posexplode_outer("records").alias("place", "record")
    )
    record = col("record")
    is_order = col("kind") == "orders"
    product_key = canonical_json(
        when(is_order, record["product_id"]).otherwise(record["id"])
    )
    columns = {
        "is_order": is_order,
        "pos": col("place").cast("bigint") + 1,
        "product_id": when(~product_key.rlike(r"\A(null|\[|\{)"), product_key),
        "number": as_decimal_text(
            when(is_order, record["quantity"]).otherwise(record["price"])
        ),
        "category": as_type(record["category"], StringType()),
        "order_month": format_month(strict_date(as_type(record["date"], StringType()))),
        "record": when(is_order, canonical_json(record)),
    }
    return materialize_table(records.select("drop_id", *alias_columns(columns)))


@job(
    "category string, order_month string, order_records bigint, drops bigint, units string, revenue string"
)
def drop_consolidation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all shops' sales by category and month, supporting mixed JSON id types and arbitrary precision.

    An order is valid if its quantity and its product's latest price are numeric. Ids are matched by type and value
    within a drop; arrays and objects are not valid ids. ``units`` and ``revenue`` are exact decimal strings. Each run
    publishes a new version of ``consolidated`` containing the valid and quarantined orders.
    """
    return consolidate(
        read_table(spark, data_dir, FEED_FILES),
        resolve_output_folder(spark, output_dir, "consolidation"),
    )
