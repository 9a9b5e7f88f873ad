"""Resource metrics for this application's own processes, so that a job can be monitored like any other run."""

import threading
import time
from contextlib import suppress
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

try:
    import psutil
except ImportError:
    psutil = None

POLL_SECONDS = 0.05

_POLL_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "ts": pa.timestamp("us", "UTC"),
        "cpu_pct": pa.float64(),
        "rss_bytes": pa.int64(),
    }
)


class ProcessProbe:
    """Samples the CPU and memory usage of this process and its children while a ``with`` block runs.

    In local mode this covers all of Spark; remote executors are not monitored. No readings are collected
    if ``psutil`` is not installed.
    """

    def __init__(self, poll_seconds: float = POLL_SECONDS):
        self._poll_seconds = poll_seconds
        self._polls: list[dict] = []
        self._finished = threading.Event()
        self._thread = threading.Thread(target=self._poll, daemon=True)

    def __enter__(self) -> Self:
        self._thread.start()
        return self

    def __exit__(self, *exc_info) -> None:
        self._finished.set()
        self._thread.join()

    def readings(self, spark: SparkSession, run_id: int) -> DataFrame:
        """Return the samples collected so far, in the schema of the readings table."""
        samples = spark.createDataFrame(pa.Table.from_pylist(self._polls, _POLL_SCHEMA))
        return samples.select(
            "seq",
            lit(run_id).cast("long").alias("run_id"),
            "ts",
            "cpu_pct",
            "rss_bytes",
        )

    def _poll(self) -> None:
        if psutil is None:
            return
        # Cache Process objects because cpu_percent() measures usage since the previous call on the same object.
        root, process_cache = psutil.Process(), {}
        while True:
            sample = {
                "seq": len(self._polls),
                "ts": time.time_ns() // 1000,
                "cpu_pct": 0.0,
                "rss_bytes": 0,
            }
            for discovered_process in [root, *root.children(recursive=True)]:
                with suppress(psutil.Error):
                    process = process_cache.setdefault(
                        discovered_process, discovered_process
                    )
                    sample["cpu_pct"] += process.cpu_percent()
                    sample["rss_bytes"] += process.memory_info().rss
            self._polls.append(sample if self._polls else {**sample, "cpu_pct": None})
            if self._finished.wait(self._poll_seconds):
                return
