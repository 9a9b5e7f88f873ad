"""Predict shipment delays from the carrier, product category, destination region and order month.

Only the latest record for each id is used.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month

from tallyhouse.functions.shipping import DELAYED
from tallyhouse.functions.text import folded
from tallyhouse.models.risk import train_and_score
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import get_latest_records
from tallyhouse.plans.analytics.carriers import with_region
from tallyhouse.plans.report.fulfilment import classify_shipments
from tallyhouse.plans.report.sales import (
    get_latest_orders,
    filter_dated_orders,
    price_orders,
)
from tallyhouse.registry import job
from tallyhouse.sources.feeds import Feeds
from tallyhouse.storage.scratch import resolve_output_folder

# Shipments ordered before this date are used for training; the rest are scored.
SCORING_START_DATE = datetime.date(2025, 3, 1)

FEATURES = ("carrier", "category", "region_code", "month")
_REGULARIZATION = 5.0


def build_delay_examples(feeds: Feeds) -> DataFrame:
    """Build pre-dispatch features for each shipment of a dated order, labelled by whether it was delayed."""
    products = feeds.products.withColumn("category", folded("category"))
    orders = with_region(
        price_orders(
            filter_dated_orders(get_latest_orders(feeds.orders)), products, "left"
        ),
        feeds.customers,
    )
    shipments = get_latest_records(classify_shipments(feeds.shipments)).drop("seq")
    return join_dimension(shipments, orders, "order_id").select(
        col("id").alias("shipment_id"),
        "order_day",
        (col("shipment_class") == DELAYED).alias("delayed"),
        folded("carrier").alias("carrier"),
        "category",
        "region_code",
        month("order_day").cast("string").alias("month"),
    )


@job("shipment_id string, delayed boolean, risk double")
def shipment_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: datetime.date = SCORING_START_DATE,
) -> DataFrame:
    """Train a delay model on older shipments, save it, and score recent shipments.

    ``risk`` is the predicted probability and ``delayed`` is the observed outcome. Predictions use only features
    available before dispatch.
    """
    examples = build_delay_examples(Feeds.from_folder(spark, data_dir))
    model_dir = resolve_output_folder(spark, output_dir, "shipment-delay")
    return train_and_score(
        examples,
        col("order_day") < score_from,
        FEATURES,
        "delayed",
        _REGULARIZATION,
        model_dir,
    )
