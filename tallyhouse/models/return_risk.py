"""Predict which orders will be returned, using the latest record for each order id.

Some products and customers have return rates far above the category average. Their ids are too high-cardinality
for a weight each, so they are *target encoded*: two return history tables each supply one numeric feature.
"""

import datetime
from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, rint

from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.text import folded
from tallyhouse.models.risk import fit_risk_model, log1p_feature, score_risk
from tallyhouse.models.saving import load_model, load_model_table, save_model
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.report.sales import (
    get_latest_orders,
    filter_dated_orders,
    price_orders,
)
from tallyhouse.registry import job
from tallyhouse.session import concurrently
from tallyhouse.sources.feeds import Feeds
from tallyhouse.storage.scratch import materialize_table, resolve_output_folder

# Orders before this date are used for training; the rest are scored.
SCORING_START_DATE = datetime.date(2025, 3, 1)

# Maps each return history feature to its join key.
HISTORY_FEATURE_KEYS = {
    "product_record": "product_id",
    "customer_record": "customer_id",
}
FEATURES = ("category", "log_price", *HISTORY_FEATURE_KEYS)

# Pseudocount added to both actual and expected returns, to shrink short histories towards the average.
_PRIOR_RETURNS = 3
_REGULARIZATION = 3.0


def build_return_examples(feeds: Feeds) -> DataFrame:
    """Build order-level features for each dated order, labelled by whether it has a matching return record."""
    returned_orders = feeds.returns.select(
        "order_id", lit(True).alias("returned")
    ).distinct()
    orders = filter_dated_orders(get_latest_orders(feeds.orders)).join(
        returned_orders, "order_id", "left"
    )
    return price_orders(
        orders, feeds.products.withColumn("category", folded("category")), "left"
    ).select(
        "order_id",
        "order_day",
        "product_id",
        "customer_id",
        "category",
        rint(log1p_feature("price")).alias("log_price"),
        col("returned").isNotNull().alias("returned"),
    )


class ReturnRiskModel(NamedTuple):
    """A trained model. Each table in ``records`` holds the ``actual`` and ``expected`` return counts per key."""

    classifier: PipelineModel
    records: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        label = col("returned").cast("int")
        category_rates = materialize_table(
            summarise(examples, ["category"], usual_rate=avg(label))
        )
        examples = join_dimension(
            examples, category_rates, "category", match_nulls=True
        )

        def build_history_table(key: str) -> DataFrame:
            return materialize_table(
                summarise(
                    examples, [key], actual=F.sum(label), expected=F.sum("usual_rate")
                )
            )

        history_tables = dict(
            zip(
                HISTORY_FEATURE_KEYS,
                concurrently(
                    examples.sparkSession,
                    build_history_table,
                    HISTORY_FEATURE_KEYS.values(),
                ),
            )
        )
        # Leave-one-out encoding: exclude each example from its own history features to avoid target leakage.
        encoded = _add_history_features(
            examples, history_tables, own_actual=label, own_expected=col("usual_rate")
        )
        return cls(
            fit_risk_model(encoded, FEATURES, "returned", _REGULARIZATION),
            history_tables,
        )

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> Self:
        history_tables = {
            name: load_model_table(spark, output_dir, name)
            for name in HISTORY_FEATURE_KEYS
        }
        return cls(load_model(spark, output_dir), history_tables)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``risk``. Products and customers with no history are treated as average."""
        return score_risk(
            self.classifier, _add_history_features(examples, self.records)
        )


def _add_history_features(
    examples: DataFrame,
    history_tables: Mapping[str, DataFrame],
    own_actual: Column | int = 0,
    own_expected: Column | int = 0,
) -> DataFrame:
    """Add each history feature as log(actual / expected returns), rounded so that similar examples can be merged."""
    actual = or_zero(col("actual") - own_actual) + _PRIOR_RETURNS
    expected = or_zero(col("expected") - own_expected) + _PRIOR_RETURNS
    for name, key in HISTORY_FEATURE_KEYS.items():
        examples = join_dimension(examples, history_tables[name], key, "left")
        examples = examples.withColumn(
            name, rint(log(actual / expected) * 10) / 10
        ).drop("actual", "expected")
    return examples


@job("order_id string, returned boolean, risk double")
def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: datetime.date = SCORING_START_DATE,
) -> DataFrame:
    """Train a return risk model on older orders, save it, and score recent orders.

    ``risk`` is the predicted probability and ``returned`` is the observed outcome. Returns of scored orders are
    not used for training or features.
    """
    examples = materialize_table(
        build_return_examples(Feeds.from_folder(spark, data_dir))
    )
    is_training = col("order_day") < score_from
    model = ReturnRiskModel.fit(examples.filter(is_training))
    save_model(
        spark,
        model.classifier,
        resolve_output_folder(spark, output_dir, "return-risk"),
        **model.records
    )
    return model.score(examples.filter(~is_training))
