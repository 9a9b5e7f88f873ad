"""Aggregate shipments by carrier and returns by reason.

Records are not deduplicated. Carriers and reasons are grouped by exact value, and null forms its own group.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.shipping import (
    DELAYED,
    ON_TIME,
    UNDELIVERED,
    late_flag,
    shipment_class,
)
from tallyhouse.operators.exact_sums import sum_exactly
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.ordered import rank_by_first_seen
from tallyhouse.registry import job
from tallyhouse.sources.tables import RETURNS, SHIPMENTS, read_table

# Maps each report column to the shipment class it counts.
CLASS_COUNTS = {
    "on_time_deliveries": ON_TIME,
    "delayed_shipments": DELAYED,
    "undelivered_shipments": UNDELIVERED,
}


def classify_shipments(shipments: DataFrame) -> DataFrame:
    """Add ``is_late`` and ``shipment_class``; neither is ever null."""
    is_late = late_flag(col("late"))
    return shipments.withColumns(
        {"is_late": is_late, "shipment_class": shipment_class(col("status"), is_late)}
    )


def count_class(class_name: str) -> Column:
    return count_if(col("shipment_class") == class_name)


def shipments_by_carrier(shipments: DataFrame) -> DataFrame:
    counts = {
        column: count_class(class_name) for column, class_name in CLASS_COUNTS.items()
    }
    return summarise(
        classify_shipments(shipments),
        ["carrier"],
        total_shipments=count("*"),
        **counts,
        first_seq=F.min("seq")
    )


def returns_by_reason(returns: DataFrame) -> DataFrame:
    """Count returns and sum refunds by reason, excluding null refunds. Also supports streaming DataFrames."""
    valid_returns = returns.filter(col("refund").isNotNull())
    sum_spec = {"total_refund_amount": ["refund"]}
    return sum_exactly(
        valid_returns,
        ["reason"],
        sum_spec,
        total_returns=count("*"),
        first_seq=F.min("seq"),
    )


@job(
    "seq bigint, shipment_id string, carrier string, is_late boolean, shipment_class string"
)
def shipment_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every shipment record as on time, delayed or undelivered.

    ``is_late`` is the carrier's free-form ``late`` value converted to a boolean. It does not affect the class of a
    delivered shipment.
    """
    return classify_shipments(read_table(spark, data_dir, SHIPMENTS)).withColumnRenamed(
        "id", "shipment_id"
    )


@job(
    "pos bigint, carrier string, total_shipments bigint, on_time_deliveries bigint, delayed_shipments bigint, "
    "undelivered_shipments bigint"
)
def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments by class for each carrier, in order of first appearance.

    The three classes add up to ``total_shipments``. A shipment with status updates is counted once per record.
    """
    return rank_by_first_seen(
        shipments_by_carrier(read_table(spark, data_dir, SHIPMENTS))
    )


@job("pos bigint, reason string, total_returns bigint, total_refund_amount double")
def return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns and sum refunds for each reason, in order of first appearance.

    Returns with a null refund are excluded. Zero and negative refunds are summed as is.
    """
    return rank_by_first_seen(returns_by_reason(read_table(spark, data_dir, RETURNS)))
