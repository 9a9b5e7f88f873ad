"""Change point detection for each function's duration, CPU and memory, using the split that explains most variance.

Runs are pre-aggregated by day, so each window partition holds at most one row per calendar day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    var_pop,
)

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import keep_first_by_key
from tallyhouse.plans.telemetry.monitor import SUCCESS
from tallyhouse.plans.telemetry.run_log import deduplicate_valid_lines, parse_log
from tallyhouse.registry import job
from tallyhouse.sources.tables import LOG_LINES, read_table
from tallyhouse.storage.scratch import materialize_table

METRICS = ("duration_sec", "cpu_avg", "memory_avg")
MIN_RUNS = 10

# Splits whose explained variance is within this tolerance of the best are tied; the earliest is selected.
_TIE_TOLERANCE = 1e-9
_SERIES_KEY = ("function_name", "metric")


def find_change_points(lines: DataFrame, min_runs: int = MIN_RUNS) -> DataFrame:
    """Find the best ``shift_day`` per function and non-constant metric, with at least ``min_runs`` on each side."""
    series_window = Window.partitionBy(*_SERIES_KEY)
    run_count = col("runs")
    segment_windows = {
        "before": series_window.orderBy("shift_day").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "after": series_window.orderBy(desc("shift_day")).rowsBetween(
            Window.unboundedPreceding, 0
        ),
    }
    daily_stats = _daily_sums(lines).withColumn(
        "overall",
        F.sum("excess").over(series_window) / F.sum(run_count).over(series_window),
    )
    for segment, window in segment_windows.items():
        segment_size = F.sum(run_count).over(window)
        daily_stats = daily_stats.withColumns(
            {
                f"runs_{segment}": segment_size,
                f"mean_{segment}": F.sum("total").over(window)
                / segment_size
                * col("unit"),
                f"excess_{segment}": F.sum("excess").over(window) / segment_size,
            }
        )
    total_sum_squares = F.sum(
        run_count
        * (col("variance") + (col("excess") / run_count - col("overall")) ** 2)
    ).over(series_window)
    mean_shift = col("excess_after") - col("excess_before")
    between_sum_squares = mean_shift**2 / (
        1 / col("runs_before") + 1 / col("runs_after")
    )
    splits = daily_stats.withColumn(
        "explained", between_sum_squares / total_sum_squares
    ).filter(least("runs_before", "runs_after") >= min_runs)
    best_splits = splits.withColumn(
        "most", F.max("explained").over(series_window)
    ).filter(col("most") - col("explained") <= _TIE_TOLERANCE)
    return keep_first_by_key(best_splits, _SERIES_KEY, ["shift_day"])


def _daily_sums(lines: DataFrame) -> DataFrame:
    """Compute daily sums of the values (``total``) and of their offsets from the series minimum (``excess``).

    Subtracting the minimum preserves precision when values are close together. Both sums are scaled by ``unit``,
    a power of two near the series' largest absolute value, to prevent overflow when squaring.
    """
    successful_runs = deduplicate_valid_lines(parse_log(lines)).filter(
        col("status") == SUCCESS
    )
    id_columns = [
        col("function").alias("function_name"),
        utc_date(col("timestamp")).alias("shift_day"),
    ]
    metric_values = successful_runs.unpivot(
        id_columns, list(METRICS), "metric", "value"
    )
    metric_values = materialize_table(
        metric_values.filter(finite_or_null("value").isNotNull())
    )
    value_ranges = summarise(
        metric_values, _SERIES_KEY, low=F.min("value"), high=F.max("value")
    ).filter(col("low") < col("high"))
    exponent = least(floor(log2(greatest(F.abs("low"), F.abs("high")))), lit(1023))
    scaled_value = col("value") / col("unit")
    offset_from_min = scaled_value - col("low") / col("unit")
    return summarise(
        join_dimension(
            metric_values,
            value_ranges.withColumn("unit", F.pow(lit(2), exponent)),
            _SERIES_KEY,
        ),
        [*_SERIES_KEY, "unit", "shift_day"],
        runs=count("*"),
        total=F.sum(scaled_value),
        excess=F.sum(offset_from_min),
        variance=var_pop(offset_from_min),
    )


@job(
    "function_name string, metric string, shift_day date, runs_before bigint, runs_after bigint, mean_before double, "
    "mean_after double, explained double"
)
def performance_shifts(
    spark: SparkSession, data_dir: str, min_runs: int = MIN_RUNS
) -> DataFrame:
    """Report the date and size of the strongest level shift in each function's duration, CPU and memory.

    Uses only successful runs from valid, deduplicated log lines. ``shift_day`` is the first UTC day at the new level.
    ``explained`` is the fraction of variance explained by the split; a value near 0 indicates no meaningful change.
    """
    return find_change_points(read_table(spark, data_dir, LOG_LINES), min_runs)
