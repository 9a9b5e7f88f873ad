"""Predict which customers will order again in the next quarter.

To avoid leaking data from that quarter, the model is trained on features and labels from one quarter earlier.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    when,
)

from tallyhouse.models.risk import log1p_feature, train_and_score
from tallyhouse.operators.frames import summarise
from tallyhouse.plans.report.sales import filter_dated_orders
from tallyhouse.registry import job
from tallyhouse.sources.tables import ORDERS, read_table
from tallyhouse.storage.scratch import resolve_output_folder

QUARTER_START = datetime.date(2025, 4, 1)

_RECENT_DAYS = (30, 90, 180)
FEATURES = (
    "silence",
    "tenure",
    "visits",
    "missed_visits",
    *(f"visits_{days}d" for days in _RECENT_DAYS),
)
_REGULARIZATION = 2.0


def build_repeat_purchase_examples(
    orders: DataFrame, *quarter_starts: Column
) -> DataFrame:
    """Build one example per ``quarter_start`` and prior buyer, with pre-quarter features and an in-quarter label."""
    visits = (
        filter_dated_orders(orders)
        .filter(col("customer_id").isNotNull())
        .select("customer_id", "order_day")
        .distinct()
    )
    visits = visits.withColumn("quarter_start", explode(array(*quarter_starts)))
    is_before_quarter = col("order_day") < col("quarter_start")
    days_ago = when(is_before_quarter, datediff("quarter_start", "order_day"))
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    frequency = count(days_ago)
    examples = summarise(
        visits,
        ["customer_id", "quarter_start"],
        ordered_again=bool_or(
            ~is_before_quarter & (col("order_day") < add_months("quarter_start", 3))
        ),
        silence=log1p_feature(recency),
        tenure=log1p_feature(tenure),
        visits=log1p_feature(frequency),
        # Expected visits since the last order at the customer's historical rate, smoothed by adding 30 days.
        missed_visits=log1p_feature(recency * frequency / (tenure - recency + 30)),
        **{
            f"visits_{days}d": log1p_feature(count_if(days_ago <= days))
            for days in _RECENT_DAYS
        },
    )
    return examples.filter(col("visits") > 0)


@job("customer_id string, ordered_again boolean, probability double")
def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarter_start: datetime.date = QUARTER_START,
) -> DataFrame:
    """Train and save a repeat purchase model, then predict each buyer's probability of ordering next quarter.

    ``ordered_again`` is the observed outcome for that quarter and is not used to compute ``probability``.
    """
    scoring_quarter = lit(quarter_start)
    examples = build_repeat_purchase_examples(
        read_table(spark, data_dir, ORDERS),
        add_months(scoring_quarter, -3),
        scoring_quarter,
    )
    model_dir = resolve_output_folder(spark, output_dir, "repeat-purchase")
    scored = train_and_score(
        examples,
        col("quarter_start") < scoring_quarter,
        FEATURES,
        "ordered_again",
        _REGULARIZATION,
        model_dir,
    )
    return scored.withColumnRenamed("risk", "probability")
