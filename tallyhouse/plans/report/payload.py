"""The submission payload: the business report combined with a report run's performance metrics."""

import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from tallyhouse.operators.frames import empty_frame, union_all
from tallyhouse.operators.thinning import downsample_readings
from tallyhouse.plans.report.business import REPORT_FUNCTION, build_report
from tallyhouse.plans.report.layout import build_report_sections
from tallyhouse.plans.telemetry.monitor import summarise_runs
from tallyhouse.registry import job
from tallyhouse.session import concurrently
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import READINGS, RUNS, read_tables
from tallyhouse.storage.documents import write_document
from tallyhouse.storage.scratch import materialize, resolve_output_folder

# The payload's two top-level keys and its performance fields, as the evaluator expects them.
BUSINESS_BLOCK = "business_metrics"
PERFORMANCE_BLOCK = "performance_metrics"
PERFORMANCE_FIELDS = ("duration_sec", "cpu_avg", "memory_avg", "sample_count", "status")

OUTBOX_FOLDER = "outbox"

LEAF_COLUMNS = "block string, section string, pos bigint, field_name string, text_value string, number_value double"


def write_payload(
    entries: DataFrame, run_summary: DataFrame, run_id: int, outbox_dir: str
) -> str:
    """Write a run's payload to the outbox, overwriting any existing payload for that run, and return its path."""
    path = f"{outbox_dir}/run-{run_id}.json"
    document = {
        BUSINESS_BLOCK: build_report_sections(entries),
        PERFORMANCE_BLOCK: run_summary.select(*PERFORMANCE_FIELDS),
    }
    write_document(entries.sparkSession, document, path)
    return path


def flatten_payload(entries: DataFrame, run_summary: DataFrame) -> DataFrame:
    """Flatten the payload to one row per value, including nulls."""
    metrics = run_summary.select(lit(1).alias("pos"), *PERFORMANCE_FIELDS)
    sections = [
        _flatten_records(BUSINESS_BLOCK, title, records)
        for title, records in build_report_sections(entries).items()
    ]
    return union_all(*sections, _flatten_records(PERFORMANCE_BLOCK, "run", metrics))


def publish_latest_payload(
    feeds: Feeds, runs: DataFrame, readings: DataFrame, outbox_dir: str
) -> DataFrame:
    """Write the payload for the latest successful report run by end time, if any, and return it flattened."""
    successful_runs = runs.filter(
        (col("function_name") == REPORT_FUNCTION)
        & col("error_text").isNull()
        & col("ended_at").isNotNull()
    )
    latest_run = (
        successful_runs.orderBy(desc("ended_at"), desc("run_id"))
        .select("run_id")
        .first()
    )
    if latest_run is None:
        return empty_frame(runs.sparkSession, LEAF_COLUMNS)
    is_latest = col("run_id") == latest_run.run_id

    def summarise_latest_run() -> DataFrame:
        return materialize(
            summarise_runs(
                runs.filter(is_latest), downsample_readings(readings.filter(is_latest))
            )
        )

    steps = [summarise_latest_run, partial(build_report, feeds)]
    run_summary, entries = concurrently(runs.sparkSession, operator.call, steps)
    write_payload(entries, run_summary, latest_run.run_id, outbox_dir)
    return flatten_payload(entries, run_summary)


def _flatten_records(block: str, section: str, records: DataFrame) -> DataFrame:
    field_structs = [
        struct(
            lit(field).alias("field_name"),
            (col(field) if dtype == "string" else lit(None))
            .cast("string")
            .alias("text_value"),
            (lit(None) if dtype == "string" else col(field))
            .cast("double")
            .alias("number_value"),
        )
        for field, dtype in records.drop("pos").dtypes
    ]
    return records.select(
        lit(block).alias("block"),
        lit(section).alias("section"),
        "pos",
        inline(array(*field_structs)),
    )


@job(LEAF_COLUMNS)
def report_payload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report and the metrics of its latest successful run to the outbox as one document.

    Returns the document flattened to one row per value, stored in ``text_value`` or ``number_value`` depending
    on its type. The result is empty if the report has never run successfully.
    """
    runs, readings = read_tables(spark, data_dir, RUNS, READINGS)
    outbox_dir = (
        f"{resolve_output_folder(spark, output_dir, 'payload')}/{OUTBOX_FOLDER}"
    )
    return publish_latest_payload(
        Feeds.from_folder(spark, data_dir), runs, readings, outbox_dir
    )
