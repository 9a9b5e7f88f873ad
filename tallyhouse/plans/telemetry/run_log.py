"""Parse and load the JSON Lines run log, which may contain truncated, concatenated or duplicate lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sha2,
    struct,
    substr,
    unhex,
    unix_date,
    when,
)

from tallyhouse.functions.dates import parse_utc_timestamp, utc_date
from tallyhouse.functions.json_values import allow_duplicate_keys, parse_object, as_type
from tallyhouse.functions.numbers import ratio, widen_to_decimal
from tallyhouse.operators.frames import conform_to_schema, parse_columns, summarise
from tallyhouse.operators.quantiles import values_at_ranks
from tallyhouse.operators.ranking import keep_first_by_key
from tallyhouse.plans.telemetry.monitor import FAILURE_PREFIX, SUCCESS, SUMMARY_COLUMNS
from tallyhouse.registry import job
from tallyhouse.session import concurrently
from tallyhouse.sources.tables import LOG_LINES, read_table
from tallyhouse.storage.appends import append_missing
from tallyhouse.storage.scratch import materialize, resolve_output_folder

RUN_COLUMNS = (
    "seq bigint, ended_at timestamp, function_name string, duration_sec double, cpu_avg double, cpu_max double, "
    "memory_avg double, memory_max double, sample_count bigint, succeeded boolean, error_text string"
)
_STORED_COLUMNS = f"{RUN_COLUMNS}, line_digest binary, run_day date"


def parse_log(lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Parse ``fields`` (all log fields by default) into typed columns and add ``line_digest``, a hash of the line.

    A line is ``valid`` if it is exactly one JSON object containing every requested field with the expected type.
    """
    allow_duplicate_keys(lines.sparkSession)
    field_types = {
        field.name: field.dataType
        for field in parse_columns(SUMMARY_COLUMNS)
        if field.name != "run_id"
    }
    typed_columns = {
        name: as_type(col("record")[name], field_types[name])
        for name in fields or field_types
    }
    if "timestamp" in typed_columns:
        typed_columns["timestamp"] = parse_utc_timestamp(typed_columns["timestamp"])
    # The explode and inline generators block predicate pushdown, which would make later filters reparse each line.
    parsed = lines.withColumn(
        "record", explode(array(parse_object(col("line"), typed_columns)))
    )
    inlined_fields = inline(
        array(struct(*[column.alias(name) for name, column in typed_columns.items()]))
    )
    return parsed.select(*lines.columns, inlined_fields).withColumns(
        {
            "valid": expr(
                " AND ".join(f"`{name}` IS NOT NULL" for name in typed_columns)
            ),
            "line_digest": unhex(sha2("line", 256)),
        }
    )


def deduplicate_valid_lines(parsed: DataFrame) -> DataFrame:
    """Keep the first occurrence of each valid line and drop the raw text."""
    return keep_first_by_key(
        parsed.filter("valid").drop("line", "valid"), "line_digest", ["seq"]
    )


def load_run_log(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append valid lines to ``runs``, partitioned by day, and invalid lines to ``quarantine``; return all of ``runs``.

    The load is idempotent: existing rows are skipped, so rerunning on the same or an extended log adds no duplicates.
    """
    spark = lines.sparkSession
    parsed = materialize(
        parse_log(lines).withColumn("line", when(~col("valid"), col("line")))
    )
    status = col("status")
    runs = deduplicate_valid_lines(parsed).withColumns(
        {
            "ended_at": col("timestamp"),
            "run_day": utc_date(col("timestamp")),
            "function_name": col("function"),
            "succeeded": status == SUCCESS,
            "error_text": when(
                status.startswith(FAILURE_PREFIX),
                substr(status, lit(len(FAILURE_PREFIX) + 1)),
            ),
        }
    )
    targets = [
        (
            conform_to_schema(runs, _STORED_COLUMNS),
            f"{output_dir}/runs",
            ["run_day", "line_digest"],
            ["run_day"],
        ),
        (
            parsed.filter(~col("valid")).select("seq", "line"),
            f"{output_dir}/quarantine",
            ["seq"],
            [],
        ),
    ]
    concurrently(spark, lambda target: append_missing(*target), targets)
    return spark.read.schema(_STORED_COLUMNS).parquet(f"{output_dir}/runs")


def compute_daily_health(lines: DataFrame) -> DataFrame:
    """Compute each function's daily failure rate, exact duration percentiles and slowdown versus the prior 7 days."""
    parsed = deduplicate_valid_lines(
        parse_log(lines, ["timestamp", "function", "duration_sec", "status"])
    )
    runs = materialize(
        parsed.select(
            col("function").alias("function_name"),
            utc_date(col("timestamp")).alias("run_day"),
            "duration_sec",
            (col("status") != SUCCESS).alias("failed"),
        )
    )
    group_keys = ["function_name", "run_day"]
    daily_totals = summarise(
        runs,
        group_keys,
        runs=count("*"),
        failures=count_if("failed"),
        seconds=F.sum("duration_sec"),
    )
    prior_week_window = (
        Window.partitionBy("function_name")
        .orderBy(unix_date("run_day"))
        .rangeBetween(-7, -1)
    )
    baseline_duration = ratio(
        F.sum("seconds").over(prior_week_window), F.sum("runs").over(prior_week_window)
    )
    rates = daily_totals.withColumns(
        {
            "failure_rate": ratio("failures", "runs"),
            "slowdown": ratio(ratio("seconds", "runs"), baseline_duration),
        }
    )
    percentiles = values_at_ranks(
        runs,
        group_keys,
        "duration_sec",
        p50_sec=_nearest_rank(50),
        p95_sec=_nearest_rank(95),
    )
    return rates.join(percentiles, group_keys)


def _nearest_rank(percentile: int):
    def compute_rank(row_count: Column) -> Column:
        return ceil(widen_to_decimal(row_count) * percentile / 100)

    return compute_rank


@job(RUN_COLUMNS)
def run_log_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the run log into a typed table, quarantining malformed lines and dropping duplicates.

    A line is loaded only if it is a single JSON object with all nine fields correctly typed and a valid timestamp,
    parsed as UTC. Its status is split into ``succeeded`` and ``error_text``.
    """
    return load_run_log(
        read_table(spark, data_dir, LOG_LINES),
        resolve_output_folder(spark, output_dir, "run-log"),
    )


@job(
    "function_name string, run_day date, runs bigint, failure_rate double, p50_sec double, p95_sec double, "
    "slowdown double"
)
def function_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reliability and duration metrics for each function from the raw log.

    Percentiles are exact (nearest-rank method) and include failed runs. ``slowdown`` is the day's mean duration
    divided by that of the previous seven days. Malformed lines and duplicates are dropped.
    """
    return compute_daily_health(read_table(spark, data_dir, LOG_LINES))
