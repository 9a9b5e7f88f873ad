"""Retail reporting and job-run telemetry on Apache Spark."""

import argparse
import datetime
import inspect
import os
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.report.business import publish_if_valid, publish_report
from tallyhouse.plans.report.submission import EvaluatorClient, measure_and_submit
from tallyhouse.plans.telemetry.monitor import SUCCESS
from tallyhouse.registry import Job, all_jobs
from tallyhouse.session import build_session
from tallyhouse.sources.feeds import Feeds
from tallyhouse.streaming.activity import ReadingSessions, ResourceWindows
from tallyhouse.streaming.alerts import FailureAlerts
from tallyhouse.streaming.drops import DropCompletion
from tallyhouse.streaming.orders import OrderDedup, OrderShipmentMatch
from tallyhouse.streaming.sales import CustomerSpend, RepricedRevenue, ReturnReasons
from tallyhouse.streaming.sampling import AdaptiveDownsample, RunSummaries
from tallyhouse.streaming.shipments import CarrierPerformance

STREAMS = {
    "stream_adaptive_downsample": AdaptiveDownsample,
    "stream_carrier_performance": CarrierPerformance,
    "stream_customer_spend": CustomerSpend,
    "stream_drop_completion": DropCompletion,
    "stream_failure_alerts": FailureAlerts,
    "stream_order_dedup": OrderDedup,
    "stream_order_shipment_match": OrderShipmentMatch,
    "stream_reading_sessions": ReadingSessions,
    "stream_repriced_revenue": RepricedRevenue,
    "stream_resource_windows": ResourceWindows,
    "stream_return_reasons": ReturnReasons,
    "stream_run_summaries": RunSummaries,
}

_PREVIEW_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.command(
        SparkSession.getActiveSession() or build_session(args.master), args
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> int:
    load_feeds = partial(Feeds.from_paths, spark, vars(args), dict(args.schema))
    if args.strict:
        checks_df = publish_if_valid(spark, load_feeds, args.output_dir)
        _show_preview(checks_df)
        return 0 if checks_df.first().run_status == SUCCESS else 1
    _show_preview(
        publish_report(load_feeds(), args.output_dir).orderBy("section", "pos")
    )
    return 0


def _submit(spark: SparkSession, args: argparse.Namespace) -> int:
    if not (evaluator := EvaluatorClient.from_environment()):
        raise ValueError("set EVALUATOR_URL and API_KEY to submit a report")
    load_feeds = partial(Feeds.from_paths, spark, vars(args), dict(args.schema))
    result_df = measure_and_submit(
        spark, load_feeds, args.output_dir, evaluator, args.strict
    )
    result_df.show(truncate=False, vertical=True)
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = args.job(
        spark,
        args.data_dir,
        **{opt.name: getattr(args, opt.name) for opt in _get_job_options(args.job)},
    )
    if args.save_as:
        result_df.write.parquet(args.save_as)
    else:
        _show_preview(result_df)
    return 0


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    stream = STREAMS[args.stream].for_folder(spark, args.data_dir, args.output_dir)
    trigger = {"processingTime": args.every} if args.every else {}
    stream.follow(args.data_dir, args.files_per_batch, **trigger).awaitTermination()
    _show_preview(stream.result())
    return 0


def _show_preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, command, help_text in [
        ("report", _run_report, "publish the business report from five feeds"),
        (
            "submit",
            _submit,
            "publish the report under the monitor and send the payload to $EVALUATOR_URL",
        ),
    ]:
        report_parser = subparsers.add_parser(name, help=help_text)
        report_parser.set_defaults(command=command)
        for feed in Feeds._fields:
            env_var = f"{feed.upper()}_PATH"
            path = os.environ.get(env_var)
            report_parser.add_argument(
                f"--{feed}",
                default=path,
                required=not path,
                help=f"JSON or Parquet; or ${env_var}",
            )
        report_parser.add_argument(
            "--schema",
            nargs=2,
            action="append",
            default=[],
            metavar=("FEED", "DDL"),
            help="other types for a feed",
        )
        report_parser.add_argument("--output-dir", required=True)
        report_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail rather than set unusable records aside",
        )

    run_parser = subparsers.add_parser("run", help="run a job on a folder of tables")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        summary = job.__doc__.partition("\n")[0].replace("%", "%%")
        _add_job_arguments(
            job_subparsers.add_parser(
                name,
                help=summary,
                description=job.__doc__,
                epilog=f"Columns: {job.columns}",
            ),
            job,
        )

    follow_parser = subparsers.add_parser(
        "follow", help="run a streaming job on files as they land"
    )
    follow_parser.set_defaults(command=_run_stream)
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "data_dir",
        help="folder in which each <table>.parquet is a folder that files land in",
    )
    follow_parser.add_argument("--output-dir", required=True)
    follow_parser.add_argument(
        "--every", help="keep running, with a batch at an interval such as '30 seconds'"
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument(
        "data_dir", help="folder that holds each table as <table>.parquet"
    )
    parser.add_argument(
        "--save-as",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    kwargs_by_type = {
        int: {"type": int},
        datetime.date: {"type": datetime.date.fromisoformat},
        tuple: {"nargs": "+"},
    }
    for option in _get_job_options(job):
        flag = "--" + option.name.replace("_", "-")
        parser.add_argument(
            flag, default=option.default, **kwargs_by_type.get(type(option.default), {})
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]
