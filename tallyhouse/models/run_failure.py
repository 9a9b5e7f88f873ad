"""Predict run failures early, from the function name and the first few seconds of readings."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    explode,
    lit,
    regr_slope,
    tanh,
    timestamp_add,
    transform,
    when,
)

from tallyhouse.functions.dates import (
    MINUTE,
    SECOND,
    micros_between,
    utc_date,
    utc_floor,
)
from tallyhouse.functions.numbers import finite_or_null, bytes_to_mib
from tallyhouse.models.risk import log1p_feature, train_and_score
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.registry import job
from tallyhouse.sources.tables import READINGS, RUNS, read_tables
from tallyhouse.storage.scratch import resolve_output_folder

# Runs started before this UTC date are used for training; the rest are scored.
SCORING_START_DATE = datetime.date(2025, 6, 26)
FEATURE_WINDOW_SECONDS = 5

FEATURES = ("function_name", "unobserved", "cpu", "memory", "growth")
_REGULARIZATION = 2.0


def build_failure_examples(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Build features from the first seconds of each finished run, labelled by whether it failed."""
    elapsed_seconds = micros_between("started_at", "ts") / SECOND
    # The feature window spans at most two minute buckets. Adding the minute to the join key avoids skew from long runs.
    window_bounds = array(
        "started_at", timestamp_add("SECOND", lit(FEATURE_WINDOW_SECONDS), "started_at")
    )
    minute_buckets = array_distinct(
        transform(window_bounds, lambda bound: utc_floor(bound, MINUTE))
    )
    run_starts = runs.select(
        "run_id", "started_at", explode(minute_buckets).alias("minute")
    )
    bucketed_readings = readings.distinct().withColumn(
        "minute", utc_floor(col("ts"), MINUTE)
    )
    early_readings = join_dimension(
        bucketed_readings, run_starts, ["run_id", "minute"]
    ).filter(elapsed_seconds.between(0, FEATURE_WINDOW_SECONDS))
    log_memory = when(col("rss_bytes") > 0, log1p_feature(bytes_to_mib("rss_bytes")))
    run_features = summarise(
        early_readings,
        ["run_id"],
        cpu=log1p_feature(avg(finite_or_null("cpu_pct"))),
        memory=avg(log_memory),
        growth=tanh(regr_slope(log_memory, elapsed_seconds) * FEATURE_WINDOW_SECONDS),
    )
    return (
        runs.filter(col("ended_at").isNotNull())
        .select(
            "run_id",
            "function_name",
            "started_at",
            col("error_text").isNotNull().alias("failed"),
        )
        .join(run_features, "run_id", "left")
        .withColumn("unobserved", col("memory").isNull())
    )


@job("run_id bigint, failed boolean, risk double")
def run_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: datetime.date = SCORING_START_DATE,
) -> DataFrame:
    """Train a failure model on older runs, save it, and score recent runs.

    ``risk`` is the predicted probability, available five seconds into a run, and ``failed`` is the observed outcome.
    """
    examples = build_failure_examples(*read_tables(spark, data_dir, RUNS, READINGS))
    is_training = utc_date(col("started_at")) < score_from
    model_dir = resolve_output_folder(spark, output_dir, "run-failure")
    return train_and_score(
        examples, is_training, FEATURES, "failed", _REGULARIZATION, model_dir
    )
