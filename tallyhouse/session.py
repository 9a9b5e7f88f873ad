"""Spark session configuration and concurrent execution of independent Spark actions."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Hot-key rows compress well, so a skewed partition's byte size can fall short of the default factor of 5.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job reuses more generated classes across batches than fit in the default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For local mode, where the driver and executor share one JVM.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "2m",
}

_DEFAULTS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override one session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session for the duration of a ``with`` block."""
    with _DEFAULTS_LOCK, ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(setting(spark, key, spark.conf.get(key, value)))
        yield


def concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a Spark action concurrently on a small number of items so that their stages share the cluster."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
