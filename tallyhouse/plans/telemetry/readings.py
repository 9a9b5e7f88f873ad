"""Time series analysis of each run's readings: sampling intervals, downsampling and memory trends.

Readings are deduplicated and ordered by ``ts``, then ``seq``, including those that arrive late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    max_by,
    regr_slope,
    struct,
    unix_micros,
    when,
)

from tallyhouse.functions.dates import SECOND
from tallyhouse.functions.numbers import MIB, bytes_to_mib, ratio
from tallyhouse.functions.sampling import (
    DEFAULT_POLICY,
    SamplingPolicy,
    relative_memory_change,
    sampling_interval,
)
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.ordered import RangeSlices, min_before, previous_row
from tallyhouse.operators.thinning import downsample_readings
from tallyhouse.registry import job
from tallyhouse.sources.tables import READINGS, read_table


def with_elapsed_time(readings: DataFrame) -> DataFrame:
    """Add elapsed time and lag columns to each distinct reading with a non-null memory value.

    ``age`` is the time since the run's first valid reading and ``gap`` is the time since the previous one,
    both in microseconds. ``previous_bytes`` is the previous reading's memory value.
    """
    event_micros = unix_micros("ts")
    valid_readings = readings.filter(col("rss_bytes").isNotNull()).select(
        "seq", "run_id", "ts", "rss_bytes"
    )
    slices = RangeSlices(valid_readings, ["run_id"], [event_micros, "seq"])
    with_previous = slices.scan(
        valid_readings.distinct() if slices.crowded else valid_readings,
        start=min_before(event_micros),
        previous=previous_row("seq", event_micros.alias("at"), "rss_bytes"),
    )
    # Duplicates are adjacent in window order, so deduplicating here avoids an extra shuffle.
    is_duplicate = col("previous.seq").eqNullSafe(col("seq"))
    derived_columns = {
        "age": event_micros - least("start", event_micros),
        "gap": event_micros - col("previous.at"),
        "previous_bytes": col("previous.rss_bytes"),
    }
    return (
        with_previous.filter(~is_duplicate)
        .withColumns(derived_columns)
        .drop("start", "previous")
    )


def with_sampling_intervals(
    readings: DataFrame, policy: SamplingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add each reading's sampling interval, based on elapsed time and memory change since the previous reading."""
    memory_change = relative_memory_change(col("rss_bytes"), col("previous_bytes"))
    return with_elapsed_time(readings).withColumns(
        {
            "elapsed_sec": col("age") / SECOND,
            "mem_mb": bytes_to_mib("rss_bytes"),
            "mem_change": memory_change,
            "interval_sec": sampling_interval(col("age"), memory_change, policy)
            / SECOND,
        }
    )


def compare_with_downsampled(
    readings: DataFrame, policy: SamplingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each run's peak and mean memory before and after downsampling."""
    baseline = summarise(
        with_elapsed_time(readings),
        ["run_id"],
        readings=count("*"),
        true_peak=bytes_to_mib(F.max("rss_bytes")),
        time_weighted_mean=ratio(
            F.sum(bytes_to_mib("previous_bytes") * col("gap")), F.max("age")
        ),
    )
    sample_stats = summarise(
        downsample_readings(readings.drop("cpu_pct"), policy),
        ["run_id"],
        kept=count("*"),
        kept_peak=bytes_to_mib(F.max("rss_bytes")),
        kept_mean=avg(bytes_to_mib("rss_bytes")),
    )
    return baseline.join(sample_stats, "run_id")


def compute_memory_trends(
    readings: DataFrame, jump_threshold: float = DEFAULT_POLICY.change_threshold
) -> DataFrame:
    """Compute the least-squares memory slope and jump count for each run with a nonzero time span.

    Zero-memory readings are probe errors and are excluded.
    """
    rss_bytes = col("rss_bytes")
    previous_bytes = col("previous_bytes")
    slope = regr_slope(rss_bytes, col("age")) * SECOND / MIB
    trends = summarise(
        with_elapsed_time(readings.filter(rss_bytes > 0)),
        ["run_id"],
        readings=count("*"),
        span=F.max("age"),
        first_mb=bytes_to_mib(F.max(when(previous_bytes.isNull(), rss_bytes))),
        last_mb=bytes_to_mib(max_by(rss_bytes, struct("age", "seq"))),
        jumps=count_if(
            (rss_bytes > previous_bytes)
            & (relative_memory_change(rss_bytes, previous_bytes) > jump_threshold)
        ),
        slope_mb_per_sec=when(F.min(rss_bytes) == F.max(rss_bytes), 0.0).otherwise(
            F.round(slope, 9)
        ),
    )
    return trends.filter(col("span") > 0).drop("span")


@job(
    "seq bigint, run_id bigint, elapsed_sec double, mem_mb double, mem_change double, interval_sec double"
)
def reading_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's elapsed time, memory change and resulting sampling interval.

    ``mem_change`` is relative to the previous reading, and is null for the first reading or after a zero value.
    Downsampling compares against the last retained reading instead, so the intervals it applies may differ.
    """
    return with_sampling_intervals(read_table(spark, data_dir, READINGS))


@job("seq bigint, run_id bigint, ts timestamp, cpu_pct double, mem_mb double")
def adaptive_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample readings, retaining more early in a run and during memory changes, and fewer in stable periods.

    A reading is retained if it is at least one sampling interval after the last retained reading. Downsampling is
    idempotent.
    """
    return downsample_readings(read_table(spark, data_dir, READINGS)).withColumn(
        "mem_mb", bytes_to_mib("rss_bytes")
    )


@job(
    "run_id bigint, readings bigint, kept bigint, true_peak double, kept_peak double, kept_mean double, "
    "time_weighted_mean double"
)
def sampling_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how downsampling affects each run's reading count, peak memory and mean memory.

    ``kept_peak`` and ``kept_mean`` are the values the run log would report. Their baselines are ``true_peak`` and
    ``time_weighted_mean``, which weights each reading by the time until the next one. Memory is in MiB.
    """
    return compare_with_downsampled(read_table(spark, data_dir, READINGS))


@job(
    "run_id bigint, readings bigint, first_mb double, last_mb double, jumps bigint, slope_mb_per_sec double"
)
def memory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's memory trend and sudden increases to help detect memory leaks.

    The slope is a least-squares fit over the whole run. A jump is an increase of more than 10% between consecutive
    readings. Runs whose readings all share one timestamp are excluded.
    """
    return compute_memory_trends(read_table(spark, data_dir, READINGS))
