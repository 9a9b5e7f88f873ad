"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import HadoopFiles

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the scratch root."""
    return output_dir or f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write data materialized inside the ``with`` block to a new directory that is deleted on exit."""
    with HadoopFiles(spark).staging(get_scratch_root(spark)) as scratch_dir:
        token = _SCOPE.set(scratch_dir)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it is computed once and survives executor loss."""
    if _SCOPE.get():
        return materialize_table(frame)
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_table(
    frame: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Materialize a DataFrame as Parquet, which enables column pruning and gives the planner accurate size statistics.

    The result is bound to the ``spark`` session, if given. ``options`` are passed to the Parquet writer.
    """
    spark = spark or frame.sparkSession
    path = f"{_SCOPE.get() or HadoopFiles(spark).temporary(get_scratch_root(spark))}/{uuid.uuid4().hex}"
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
