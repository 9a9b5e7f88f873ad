"""Per-run activity over time, in sliding windows and sessions. Replayed readings are deduplicated."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)

from tallyhouse.functions.dates import SECOND, floor_micros
from tallyhouse.functions.numbers import finite_or_null, bytes_to_mib
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.ordered import max_before, sessionize
from tallyhouse.registry import job
from tallyhouse.sources.tables import READINGS
from tallyhouse.storage.store import Changes, Table, with_deletions
from tallyhouse.streaming.base import StreamJob


def deduplicate_readings(
    readings: DataFrame, max_delay: str | None = None
) -> DataFrame:
    """Deduplicate a stream of readings. ``max_delay`` sets a watermark that drops late data and evicts old state."""

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["seq"], return_index=True)[1])

    # Deduplicate map-side first: dropDuplicates shuffles every copy, so a heavily replayed reading would cause skew.
    readings = readings.mapInArrow(deduplicate_arrow_batches, readings.schema)
    return (
        readings.withWatermark("ts", max_delay) if max_delay else readings
    ).dropDuplicates(["seq", "ts"])


class ResourceWindows(StreamJob):
    """Aggregates CPU and memory per run in one-minute windows sliding every 30 seconds. Late readings update them.

    By default there is no watermark, so all late data is accepted and state grows without bound. A ``max_delay``
    such as ``"1 day"`` sets a watermark, which bounds the state and drops readings that arrive later than that.
    """

    WINDOWS = Table(
        "windows",
        "run_id bigint, window_start timestamp, readings bigint, cpu_avg double, memory_max double",
        key=("run_id", "window_start"),
    )

    inputs = {READINGS: ("seq", "run_id", "ts", "cpu_pct", "rss_bytes")}
    tables = (WINDOWS,)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        max_delay: str | None = None,
    ):
        super().__init__(spark, output_dir)
        self._max_delay = max_delay

    def plan(self, readings: DataFrame) -> DataFrame:
        return summarise(
            deduplicate_readings(readings, self._max_delay),
            ["run_id", window("ts", "60 seconds", "30 seconds")],
            readings=count("*"),
            cpu_avg=avg(finite_or_null("cpu_pct")),
            memory_max=bytes_to_mib(F.max("rss_bytes")),
        )

    def changes(self, batch_df: DataFrame) -> Changes:
        return {self.WINDOWS: batch_df.withColumn("window_start", col("window.start"))}

    def result(self) -> DataFrame:
        return self.store.read(self.WINDOWS)


class ReadingSessions(StreamJob):
    """Sessionizes each run's readings, starting a new session after a gap of more than ``max_gap`` microseconds.

    Spark's session windows only emit a session once the watermark has closed it. This job also exposes open
    sessions, and an arbitrarily late reading can merge two stored sessions into one that replaces both.
    """

    SESSIONS = Table(
        "sessions",
        "run_id bigint, session_start timestamp, session_end timestamp, readings bigint",
        key=("run_id", "session_start"),
    )

    inputs = {READINGS: ("seq", "run_id", "ts")}
    tables = (SESSIONS,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        max_gap: int = 5 * SECOND,
    ):
        super().__init__(spark, output_dir)
        self._max_gap = max_gap

    def plan(self, readings: DataFrame) -> DataFrame:
        return deduplicate_readings(readings)

    def changes(self, batch_df: DataFrame) -> Changes:
        new_readings = self.detached(batch_df)
        # Pre-aggregate into buckets of width max_gap, since readings in one bucket always share a session.
        bucket = floor_micros(unix_micros("ts"), self._max_gap).alias("slot")
        buckets = summarise(
            new_readings,
            ["run_id", bucket],
            session_start=F.min("ts"),
            session_end=F.max("ts"),
            readings=count("*"),
        )
        # session_end never decreases, so the scan can skip sessions that end more than max_gap before the batch.
        cutoff_micros = new_readings.agg(
            F.min(unix_micros("ts")) - self._max_gap
        ).first()[0]
        is_candidate = col("session_end") >= timestamp_micros(lit(cutoff_micros))
        stored_sessions = self.store.read(
            self.SESSIONS, new_readings.select("run_id").distinct(), is_candidate
        )
        start_micros = unix_micros("session_start")
        intervals = sessionize(
            union_all(
                buckets.withColumn("is_new", lit(True)),
                stored_sessions.withColumn("is_new", lit(False)),
            ),
            ["run_id"],
            [start_micros, "is_new"],
            max_before(unix_micros("session_end")),
            continues=lambda latest_end: start_micros - latest_end <= self._max_gap,
        )
        sessions = summarise(
            intervals,
            ["run_id", "stretch"],
            session_start=F.min("session_start"),
            session_end=F.max("session_end"),
            readings=F.sum("readings"),
            changed=bool_or("is_new"),
        )
        superseded = intervals.filter(~col("is_new") & ~col("begins")).select(
            *self.SESSIONS.key, "session_end"
        )
        return {self.SESSIONS: with_deletions(sessions.filter("changed"), superseded)}

    def result(self) -> DataFrame:
        return self.store.read(self.SESSIONS)


@job(ResourceWindows.WINDOWS.columns)
def stream_resource_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed readings into per-run CPU and memory metrics over one-minute sliding windows.

    Windows slide every 30 seconds, so each reading falls into two. Failed measurements are included in the reading
    count but excluded from the metrics.
    """
    return ResourceWindows(spark, output_dir).replay(data_dir)


@job(ReadingSessions.SESSIONS.columns)
def stream_reading_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each run's stream of readings by inactivity gap.

    A gap of more than five seconds ends a session. A run's last session is included even while it is still open.
    """
    return ReadingSessions(spark, output_dir).replay(data_dir)
