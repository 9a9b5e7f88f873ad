"""The list of runnable jobs.

A job is a function of ``(spark, data_dir, **options)`` that reads the tables in a folder and returns a
DataFrame. The work itself lives in functions from DataFrames to DataFrames, next to each job.
"""

import functools
import importlib
import importlib.resources
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import conform_to_schema

type Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("tallyhouse.plans", "tallyhouse.streaming", "tallyhouse.models")
_JOBS: dict[str, Job] = {}


def job(columns: str) -> Callable[[Job], Job]:
    """Register a job and fix its output to ``columns``, a DDL string.

    Money is an exact decimal inside the library; this is the one place where it becomes a double.
    """

    def register(function: Job) -> Job:
        @functools.wraps(function)
        def run(*args, **kwargs) -> DataFrame:
            return conform_to_schema(function(*args, **kwargs), columns)

        run.columns = columns
        _JOBS[function.__name__] = run
        return run

    return register


def all_jobs() -> dict[str, Job]:
    """Every job of the library, by name."""
    for name in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(name).__path__, f"{name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def load_equivalent_sql(function: Job) -> str | None:
    """DuckDB SQL over the input tables that states a job's result, from the ``sql`` folder beside its code."""
    source = (
        importlib.resources.files(function.__module__)
        / "sql"
        / f"{function.__name__}.sql"
    )
    return source.read_text(encoding="utf-8") if source.is_file() else None
