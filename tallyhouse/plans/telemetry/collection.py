"""Data quality checks for telemetry collection: run coverage and late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    unix_micros,
)

from tallyhouse.functions.dates import HOUR, MINUTE, SECOND, utc_date
from tallyhouse.functions.numbers import or_zero
from tallyhouse.operators.frames import first_matching_label, summarise
from tallyhouse.operators.ordered import RangeSlices, max_before
from tallyhouse.registry import job
from tallyhouse.sources.tables import READINGS, RUNS, read_table, read_tables

# A run is covered if its first and last readings are within this tolerance of its start and end.
COVERAGE_TOLERANCE = 5 * SECOND

LATENESS_LIMITS = {
    "late": 0,
    "over_second": SECOND,
    "over_minute": MINUTE,
    "over_hour": HOUR,
}


def coverage_by_run(
    runs: DataFrame, readings: DataFrame, tolerance: int = COVERAGE_TOLERANCE
) -> DataFrame:
    """Return each run in either table with the time range of its valid readings and its first failed check, if any."""
    reading_ranges = summarise(
        readings.filter(col("rss_bytes").isNotNull()),
        ["run_id"],
        readings=count_distinct("seq"),
        first_reading=F.min("ts"),
        last_reading=F.max("ts"),
    )
    start_gap = unix_micros("first_reading") - unix_micros("started_at")
    end_gap = unix_micros("ended_at") - unix_micros("last_reading")
    failure_conditions = {
        "unknown_run": col("started_at").isNull(),
        "no_readings": col("readings").isNull(),
        "no_end": col("ended_at").isNull(),
        "outside_run": least(start_gap, end_gap) < -tolerance,
        "partial": greatest(start_gap, end_gap) > tolerance,
    }
    coverage_columns = {
        "coverage": first_matching_label(failure_conditions, "covered"),
        "readings": or_zero("readings"),
    }
    return runs.join(reading_ranges, "run_id", "full").withColumns(coverage_columns)


def lateness_by_day(readings: DataFrame) -> DataFrame:
    """Count readings that arrived out of order within their run and summarise their delays per UTC day."""
    event_micros = unix_micros("ts")
    deduplicated = summarise(readings, ["run_id", "seq", "ts"], replays=count("*") - 1)
    with_running_max = RangeSlices(readings, ["run_id"], ["seq"]).scan(
        deduplicated, newest=max_before(event_micros)
    )
    delay = greatest(col("newest") - event_micros, lit(0))
    return summarise(
        with_running_max,
        [utc_date(col("ts")).alias("reading_day")],
        readings=count("*"),
        replays=F.sum("replays"),
        **{
            name: count_if(delay > threshold)
            for name, threshold in LATENESS_LIMITS.items()
        },
        worst_delay_sec=F.max(delay) / SECOND,
    )


@job(
    "run_id bigint, function_name string, coverage string, readings bigint, first_reading timestamp, "
    "last_reading timestamp"
)
def monitor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's reading coverage to determine whether its run log record is reliable.

    Only distinct readings with a non-null memory value are counted. ``coverage`` is the first matching label among
    ``unknown_run``, ``no_readings``, ``no_end``, ``outside_run`` (readings over five seconds before the start or after
    the end), ``partial`` (the start or the end has no reading within five seconds) and ``covered``.
    """
    return coverage_by_run(*read_tables(spark, data_dir, RUNS, READINGS))


@job(
    "reading_day date, readings bigint, replays bigint, late bigint, over_second bigint, over_minute bigint, "
    "over_hour bigint, worst_delay_sec double"
)
def reading_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure reading lateness to help choose a watermark and show what streaming downsampling must drop.

    A reading is ``late`` if its event time is before the maximum already seen for its run; the difference is its
    delay. ``replays`` counts duplicates, which are excluded from the other metrics.
    """
    return lateness_by_day(read_table(spark, data_dir, READINGS))
