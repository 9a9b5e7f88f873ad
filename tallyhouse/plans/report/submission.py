"""End-to-end report job: run the report with monitoring, log the run and submit the payload to an evaluator."""

import os
import posixpath
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.operators.thinning import downsample_readings
from tallyhouse.plans.report.business import (
    REPORT_FUNCTION,
    RUN_LOG_FOLDER,
    publish_report,
)
from tallyhouse.plans.report.integrity import require_valid_feeds
from tallyhouse.plans.report.payload import OUTBOX_FOLDER, write_payload
from tallyhouse.plans.telemetry.monitor import (
    SUMMARY_COLUMNS,
    TimedCall,
    append_run_log,
    summarise_runs,
)
from tallyhouse.registry import job
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.probe import ProcessProbe
from tallyhouse.storage.files import HadoopFiles
from tallyhouse.storage.scratch import materialize, resolve_output_folder

OUTCOME_COLUMNS = f"{SUMMARY_COLUMNS}, report_entries bigint, payload_file string, submitted boolean, reply string"


@dataclass(frozen=True)
class EvaluatorClient:
    """HTTP client for the service that evaluates report payloads."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 60.0

    @classmethod
    def from_environment(cls) -> Self | None:
        """Create a client from ``EVALUATOR_URL`` and ``API_KEY``, or return ``None`` if no URL is set."""
        url = os.environ.get("EVALUATOR_URL")
        api_key = os.environ.get("API_KEY")
        if url and not api_key:
            raise ValueError("EVALUATOR_URL is set, but API_KEY is not")
        return cls(url, api_key) if url else None

    def submit(self, files: HadoopFiles, payload_path: str) -> str:
        """Stream a payload file to the service and return the response body. Raises on an HTTP error status."""
        content_length = files.sizes(payload_path)[posixpath.basename(payload_path)]
        headers = {
            "Content-Type": "application/json",
            "Content-Length": str(content_length),
        }
        request = urllib.request.Request(
            self.url, files.chunks(payload_path), headers, method="POST"
        )
        request.add_unredirected_header("Authorization", self.api_key)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


def measure_and_submit(
    spark: SparkSession,
    load_feeds: Callable[[], Feeds],
    output_dir: str,
    evaluator: EvaluatorClient | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the report with monitoring and return the run summary, payload file name and evaluator response.

    On failure, the run is logged, nothing is submitted and the exception propagates. With ``strict``, any invalid
    record fails the run. Without an evaluator, the payload stays in the outbox and ``reply`` is null. CPU and memory
    are measured on the driver host, so they exclude the executors on a cluster.
    """
    timed_call = TimedCall(REPORT_FUNCTION)
    probe = ProcessProbe()
    try:
        with timed_call, probe:
            feeds = load_feeds()
            if strict:
                require_valid_feeds(feeds)
            entries = publish_report(feeds, output_dir)
    finally:
        summary = materialize(
            summarise_runs(
                timed_call.as_run(spark),
                downsample_readings(probe.readings(spark, timed_call.run_id)),
            )
        )
        append_run_log(summary, f"{output_dir}/{RUN_LOG_FOLDER}")
    payload_path = write_payload(
        entries, summary, timed_call.run_id, f"{output_dir}/{OUTBOX_FOLDER}"
    )
    outcome = {
        "report_entries": entries.count(),
        "payload_file": posixpath.basename(payload_path),
        "submitted": evaluator is not None,
        "reply": (
            evaluator.submit(HadoopFiles(spark), payload_path) if evaluator else None
        ),
    }
    return conform_to_schema(
        summary.withColumns({name: lit(value) for name, value in outcome.items()}),
        OUTCOME_COLUMNS,
    )


@job(OUTCOME_COLUMNS)
def measured_report_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the report with monitoring, log the run, and submit the payload if an evaluator is configured.

    Configure the evaluator with ``EVALUATOR_URL`` and ``API_KEY``. Returns a single row with the run's log record,
    the payload file name and the ``reply``, which is null when ``submitted`` is false.
    """
    evaluator = EvaluatorClient.from_environment()
    submission_dir = resolve_output_folder(spark, output_dir, "submission")
    return measure_and_submit(
        spark, partial(Feeds.from_folder, spark, data_dir), submission_dir, evaluator
    )
