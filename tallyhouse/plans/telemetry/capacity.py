"""CPU and memory usage per function for capacity planning. Readings are deduplicated but not downsampled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyhouse.functions.dates import MINUTE, utc_floor
from tallyhouse.functions.numbers import finite_or_null, bytes_to_mib, widen_to_decimal
from tallyhouse.functions.sketches import approx_percentiles
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.registry import job
from tallyhouse.sources.tables import READINGS, RUNS, read_tables


def load_by_minute(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum the per-run mean CPU and peak memory by function and minute.

    Readings with no matching run are grouped under a null ``function_name``.
    """
    run_usage = summarise(
        readings.distinct(),
        ["run_id", utc_floor(col("ts"), MINUTE).alias("minute_start")],
        cpu=avg(finite_or_null("cpu_pct")),
        peak=F.max("rss_bytes"),
    )
    return summarise(
        join_dimension(run_usage, runs, "run_id", "left"),
        ["function_name", "minute_start"],
        active_runs=count("*"),
        cpu_load=F.sum("cpu"),
        memory_mb=bytes_to_mib(F.sum(widen_to_decimal("peak"))),
    )


def estimate_resource_percentiles(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact peak of CPU and memory usage per function."""
    usage = join_dimension(readings.distinct(), runs, "run_id").select(
        "function_name",
        finite_or_null("cpu_pct").alias("cpu_pct"),
        bytes_to_mib("rss_bytes").alias("mem_mb"),
    )
    metric_values = usage.unpivot("function_name", None, "metric", "value").filter(
        col("value").isNotNull()
    )
    percentiles = approx_percentiles(col("value"), 50, 95, 99)
    return summarise(
        metric_values,
        ["function_name", "metric"],
        readings=count("*"),
        **percentiles,
        peak=F.max("value")
    )


@job(
    "function_name string, minute_start timestamp, active_runs bigint, cpu_load double, memory_mb double"
)
def fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU and memory usage across each function's runs by minute.

    ``cpu_load`` sums each run's mean CPU percentage within the minute, and ``memory_mb`` sums each run's peak memory.
    """
    return load_by_minute(*read_tables(spark, data_dir, READINGS, RUNS))


@job(
    "function_name string, metric string, readings bigint, p50 double, p95 double, p99 double, peak double"
)
def approx_resource_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate CPU and memory percentiles per function.

    Each function has one row for ``cpu_pct`` and one for ``mem_mb``, based on all readings with a matching run.
    The count and ``peak`` are exact.
    """
    return estimate_resource_percentiles(*read_tables(spark, data_dir, READINGS, RUNS))
