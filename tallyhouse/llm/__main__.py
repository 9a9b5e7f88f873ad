"""Run one corpus job on a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session

JOBS = (
    queries.quality_verdicts,
    queries.quality_grades,
    queries.url_verdicts,
    queries.license_findings,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.token_export,
    queries.chat_export,
    queries.page_archives,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    options = {"output_dir": args.output_dir} if "output_dir" in args else {}
    result_df = args.job(
        SparkSession.getActiveSession() or build_session(args.master),
        args.data_dir,
        **options
    )
    if args.save_as:
        result_df.write.parquet(args.save_as)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.partition("\n")[0], description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="folder that holds each table as <table>.parquet"
        )
        job_parser.add_argument(
            "--save-as",
            help="write the result to this new Parquet folder instead of showing it",
        )
        if "output_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--output-dir", required=True, help="new folder for the exported files"
            )
    return parser


if __name__ == "__main__":
    main()
