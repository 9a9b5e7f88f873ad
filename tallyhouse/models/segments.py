"""Customer segmentation by k-means on log-transformed, standardized recency, frequency and monetary (RFM) metrics."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import AS_OF
from tallyhouse.models.saving import save_model
from tallyhouse.plans.analytics.customers import compute_rfm_metrics
from tallyhouse.plans.report.sales import price_orders
from tallyhouse.registry import job
from tallyhouse.sources.tables import ORDERS, PRODUCTS, read_tables
from tallyhouse.storage.scratch import materialize, resolve_output_folder

NUM_SEGMENTS = 5

_RFM_FEATURES = ("recency_days", "order_days", "total_spent")


def fit_segments(
    rfm_metrics: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> PipelineModel:
    """Fit a scaling and k-means pipeline that can assign new buyers to segments from their raw RFM metrics."""
    log_exprs = ", ".join(
        f"log1p({feature}) AS log_{feature}" for feature in _RFM_FEATURES
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{feature}" for feature in _RFM_FEATURES],
            outputCol="logarithms",
        ),
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
        ),
    ]
    return Pipeline(stages=stages).fit(rfm_metrics)


def segment_buyers(
    orders: DataFrame,
    products: DataFrame,
    output_dir: str,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Fit and save the model, and assign each buyer a segment. Only orders with positive quantity and price are used.

    If all buyers have identical metrics, they form a single segment and no model is saved.
    """
    paid_orders = price_orders(orders, products).filter(
        (col("quantity") > 0) & (col("price") > 0)
    )
    rfm_metrics = materialize(compute_rfm_metrics(paid_orders, as_of))
    num_segments = (
        rfm_metrics.select(*_RFM_FEATURES).distinct().limit(NUM_SEGMENTS).count()
    )
    if num_segments < 2:
        return rfm_metrics.withColumn("segment", lit(0))
    model = fit_segments(rfm_metrics, num_segments)
    save_model(orders.sparkSession, model, output_dir)
    return model.transform(rfm_metrics)


@job(
    "customer_id string, recency_days bigint, order_days bigint, total_spent double, segment bigint"
)
def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Cluster buyers into five segments, and save the model for scoring new buyers.

    Segment ids are arbitrary and unordered. The three RFM metrics are returned so that segments can be profiled.
    """
    orders, products = read_tables(spark, data_dir, ORDERS, PRODUCTS)
    return segment_buyers(
        orders, products, resolve_output_folder(spark, output_dir, "segments"), as_of
    )
