"""Run monitoring: summarise each finished run from its downsampled readings and append it to the run log."""

import time
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    concat,
    count,
    lit,
    timestamp_micros,
    when,
)

from tallyhouse.functions.dates import SECOND, micros_between, format_utc_timestamp
from tallyhouse.functions.numbers import (
    MIB,
    finite_or_null,
    divide_half_even,
    or_zero,
    widen_to_decimal,
)
from tallyhouse.functions.sampling import DEFAULT_POLICY, SamplingPolicy
from tallyhouse.operators.frames import conform_to_schema, alias_columns, summarise
from tallyhouse.operators.thinning import downsample_readings
from tallyhouse.registry import job
from tallyhouse.sources.tables import READINGS, RUNS, SCHEMAS, read_tables
from tallyhouse.storage.appends import append_json_lines
from tallyhouse.storage.files import HadoopFiles
from tallyhouse.storage.scratch import materialize

# A run's logged status is either SUCCESS or FAILURE_PREFIX followed by the error message.
SUCCESS = "success"
FAILURE_PREFIX = "failed: "

SUMMARY_COLUMNS = (
    "run_id bigint, timestamp string, function string, duration_sec double, cpu_avg double, cpu_max double, "
    "memory_avg double, memory_max double, sample_count bigint, status string"
)


class TimedCall:
    """Context manager that records a block's timing and outcome as one run. Exceptions are not suppressed."""

    def __init__(self, function: str):
        self._function = function
        self.error: str | None = None

    def __enter__(self) -> Self:
        self.run_id = self._started = time.time_ns() // 1000
        return self

    def __exit__(self, kind, error: BaseException | None, traceback) -> None:
        self._ended = time.time_ns() // 1000
        self.error = None if error is None else str(error)

    def as_run(self, spark: SparkSession) -> DataFrame:
        """Return the finished call as a single-row DataFrame with the runs table schema."""
        run_columns = {
            "run_id": lit(self.run_id),
            "function_name": lit(self._function),
            "started_at": timestamp_micros(lit(self._started)),
            "ended_at": timestamp_micros(lit(self._ended)),
            "error_text": lit(self.error),
        }
        return conform_to_schema(
            spark.range(1, numPartitions=1).select(*alias_columns(run_columns)),
            SCHEMAS[RUNS],
        )


def describe_runs(runs: DataFrame) -> DataFrame:
    """Return the end time, function, duration and status of each finished run."""
    duration_sec = widen_to_decimal(micros_between("started_at", "ended_at")) / SECOND
    return runs.filter(col("ended_at").isNotNull()).select(
        "run_id",
        format_utc_timestamp(col("ended_at")).alias("timestamp"),
        col("function_name").alias("function"),
        bround(duration_sec, 4).cast("double").alias("duration_sec"),
        coalesce(concat(lit(FAILURE_PREFIX), "error_text"), lit(SUCCESS)).alias(
            "status"
        ),
    )


def summarise_runs(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Build one log record per finished run, with unweighted sample means and maxima rounded to two decimals.

    Means use decimal arithmetic so that they do not depend on how the samples are partitioned.
    A run without samples has a count of 0 and null CPU and memory metrics.
    """
    cpu = finite_or_null("cpu_pct")
    cpu_decimal = cpu.try_cast("decimal(28,16)")
    sample_stats = summarise(
        samples,
        ["run_id"],
        sample_count=count("*"),
        cpu_sum=when(count(cpu_decimal) == count(cpu), F.sum(cpu_decimal)),
        cpu_count=count(cpu),
        outsized_cpu_mean=avg(cpu),
        cpu_peak=F.max(cpu),
        bytes_sum=F.sum(widen_to_decimal("rss_bytes")),
        bytes_peak=widen_to_decimal(F.max("rss_bytes")),
    )
    metric_columns = {
        "cpu_avg": coalesce(
            divide_half_even(col("cpu_sum"), col("cpu_count"), 2),
            bround("outsized_cpu_mean", 2),
        ),
        "cpu_max": bround("cpu_peak", 2),
        "memory_avg": divide_half_even(col("bytes_sum"), col("sample_count") * MIB, 2),
        "memory_max": divide_half_even(col("bytes_peak"), lit(MIB), 2),
        "sample_count": or_zero("sample_count"),
    }
    return conform_to_schema(
        describe_runs(runs)
        .join(sample_stats, "run_id", "left")
        .withColumns(metric_columns),
        SUMMARY_COLUMNS,
    )


def append_run_log(records: DataFrame, log_dir: str | None) -> None:
    """Append one JSON line for each run not already in the log. Does nothing if ``log_dir`` is not set.

    Logged run IDs are read from the log itself, so a retry after any interruption appends only the missing runs.
    """
    if not log_dir:
        return
    spark = records.sparkSession
    if HadoopFiles(spark).exists(log_dir):
        logged_run_ids = spark.read.schema("run_id bigint").json(log_dir).distinct()
        records = records.join(logged_run_ids, "run_id", "left_anti")
    append_json_lines(records, log_dir)


def monitor_runs(
    runs: DataFrame,
    readings: DataFrame,
    log_dir: str | None = None,
    policy: SamplingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Downsample the readings, summarise all finished runs, including failures, and log those not yet logged."""
    summaries = summarise_runs(runs, downsample_readings(readings, policy))
    if log_dir:
        summaries = materialize(summaries)
        append_run_log(summaries, log_dir)
    return summaries


@job(SUMMARY_COLUMNS)
def run_monitor_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each finished run and append it to the run log.

    CPU and memory metrics are computed from the downsampled readings and rounded half to even. ``timestamp`` is the
    run's end time in UTC, and ``status`` is ``success`` or ``failed:`` followed by the error message. Runs already in
    ``run_log`` are returned but not logged again. Nothing is written if ``output_dir`` is not set.
    """
    runs, readings = read_tables(spark, data_dir, RUNS, READINGS)
    return monitor_runs(runs, readings, output_dir and f"{output_dir}/run_log")
