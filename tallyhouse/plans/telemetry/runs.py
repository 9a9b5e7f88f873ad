"""Failure, duration and concurrency analysis of the runs table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.functions.dates import HOUR, SECOND, floor_micros, micros_between
from tallyhouse.functions.numbers import ratio, widen_to_decimal
from tallyhouse.functions.text import message_pattern
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import scan, sum_before
from tallyhouse.operators.quantiles import values_at_ranks
from tallyhouse.registry import job
from tallyhouse.sources.tables import RUNS, read_table
from tallyhouse.storage.scratch import materialize


def group_failures(runs: DataFrame) -> DataFrame:
    """Aggregate failed runs by error message pattern. Null or negative durations count as zero wasted time."""
    wasted_micros = greatest(micros_between("started_at", "ended_at"), lit(0))
    return summarise(
        runs.filter(col("error_text").isNotNull()),
        [message_pattern("error_text").alias("cause")],
        failures=count("*"),
        function_count=count_distinct("function_name"),
        first_started=F.min("started_at"),
        last_started=F.max("started_at"),
        wasted_sec=ratio(F.sum(widen_to_decimal(wasted_micros)), lit(SECOND)),
    )


def find_slow_runs(runs: DataFrame, factor: float = 2) -> DataFrame:
    """Return successful runs that took more than ``factor`` times their function's exact median duration."""
    run_durations = runs.withColumn("micros", micros_between("started_at", "ended_at"))
    run_durations = run_durations.filter(
        col("error_text").isNull() & (col("micros") > 0)
    )
    median_bounds = values_at_ranks(
        run_durations,
        ["function_name"],
        "micros",
        low=lambda n: ceil(n / 2),
        high=lambda n: floor(n / 2) + 1,
    )
    medians = median_bounds.select(
        "function_name", ((col("low") + col("high")) / 2).alias("median")
    )
    outliers = join_dimension(run_durations, medians, "function_name").filter(
        col("micros") > factor * col("median")
    )
    return outliers.select(
        "run_id",
        "function_name",
        (col("micros") / SECOND).alias("duration_sec"),
        (col("median") / SECOND).alias("median_sec"),
        ratio("micros", "median").alias("ratio"),
    )


def compute_hourly_peak_concurrency(runs: DataFrame) -> DataFrame:
    """Compute peak concurrency for each hour in which a run starts. End times are exclusive.

    Uses a sweep line (a running sum of starts minus ends per timestamp) to avoid a self-join.
    """
    boundary_events = array(
        struct(unix_micros("started_at").alias("at"), lit(1).alias("change")),
        struct(unix_micros("ended_at").alias("at"), lit(-1).alias("change")),
    )
    events = runs.filter(col("ended_at") > col("started_at")).select(
        inline(boundary_events)
    )
    net_changes = summarise(
        events, ["at"], change=F.sum("change"), starts=count_if(col("change") > 0)
    )
    running_totals = scan(
        materialize(net_changes), [], ["at"], open_before=sum_before(col("change"))
    )
    active_runs = col("open_before") + col("change")
    return summarise(
        running_totals.filter(col("starts") > 0),
        [timestamp_micros(floor_micros(col("at"), HOUR)).alias("hour_start")],
        runs_started=F.sum("starts"),
        peak_open=F.max(active_runs),
        peak_at=timestamp_micros(min_by("at", struct(-active_runs, "at"))),
    )


@job(
    "cause string, failures bigint, function_count bigint, first_started timestamp, last_started timestamp, "
    "wasted_sec double"
)
def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failed runs and wasted run time by cause.

    A ``cause`` is the first line of the error message with every number replaced by ``#``.
    """
    return group_failures(read_table(spark, data_dir, RUNS))


@job(
    "run_id bigint, function_name string, duration_sec double, median_sec double, ratio double"
)
def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that took more than twice their function's median duration.

    The median is exact and covers successful runs with a positive duration. ``ratio`` is duration divided by median.
    """
    return find_slow_runs(read_table(spark, data_dir, RUNS))


@job("hour_start timestamp, runs_started bigint, peak_open bigint, peak_at timestamp")
def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly peak concurrency for capacity planning.

    ``peak_open`` is the maximum number of concurrent runs at any run start in that UTC hour, including runs that
    started earlier. ``peak_at`` is when that peak was first reached.
    """
    return compute_hourly_peak_concurrency(read_table(spark, data_dir, RUNS))
