"""Streaming run monitoring: adaptive downsampling of readings and running statistics per run.

Sampling decisions cannot be retracted, so a reading older than one already received for the same run is
dropped. Lateness is evaluated per run, and state never expires.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    max_by,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.functions.numbers import (
    finite_or_null,
    bytes_to_mib,
    ratio,
    widen_to_decimal,
)
from tallyhouse.functions.sampling import DEFAULT_POLICY, SamplingPolicy
from tallyhouse.operators import thinning
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.ordered import RangeSlices, max_before
from tallyhouse.registry import job
from tallyhouse.sources.tables import READINGS
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import Changes, Table
from tallyhouse.streaming.base import StreamJob


class StreamingDownsampler(StreamJob):
    """Downsamples each micro-batch with the batch operator, resuming from one state row per run."""

    # Timestamps (in microseconds) of each run's first, latest and last sampled reading, plus the last sampled RSS.
    SAMPLERS = Table(
        "samplers",
        "run_id bigint, run_start bigint, newest bigint, kept_at bigint, kept_bytes bigint",
        key=("run_id",),
    )

    inputs = {READINGS: ("seq", "run_id", "ts", "cpu_pct", "rss_bytes")}
    in_order = True

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        policy: SamplingPolicy = DEFAULT_POLICY,
    ):
        super().__init__(spark, output_dir)
        self._policy = policy

    def sample(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the sampled readings and the updated state for each run in the micro-batch."""
        ts_micros = unix_micros("ts")
        valid_readings = batch.filter(col("rss_bytes").isNotNull())
        previous_state = self.store.read(
            self.SAMPLERS, valid_readings.select("run_id").distinct()
        )
        # Prepend each run's last sampled reading, with a null seq, as the baseline for the new readings.
        last_sampled = previous_state.withColumns(
            {"ts": timestamp_micros("kept_at"), "rss_bytes": col("kept_bytes")}
        )
        slices = RangeSlices(
            valid_readings, ["run_id"], ["seq"], thinning.MIN_SLICE_READINGS
        )
        readings = union_all(
            valid_readings.distinct() if slices.crowded else valid_readings,
            last_sampled.drop("kept_at", "kept_bytes"),
        )
        latest_micros = greatest("newest", ts_micros)
        with_previous_max = slices.scan(
            readings, newest_before=max_before(latest_micros)
        )
        on_time = materialize(
            with_previous_max.filter(
                ts_micros == greatest(ts_micros, "newest_before")
            ).drop("newest_before")
        )
        sampled = materialize(
            thinning.downsample_readings(
                on_time.drop("newest"), self._policy, all_short=not slices
            )
        )
        updated_state = summarise(
            union_all(sampled, on_time.select("run_id", latest_micros.alias("newest"))),
            ["run_id"],
            run_start=F.min(least("run_start", ts_micros)),
            newest=F.max("newest"),
            kept_at=F.max(ts_micros),
            kept_bytes=max_by("rss_bytes", ts_micros),
        )
        return sampled.filter(col("seq").isNotNull()), updated_state


class AdaptiveDownsample(StreamingDownsampler):
    """Appends the sampled readings of each micro-batch to the output table."""

    KEPT = Table(
        "kept", "seq bigint, run_id bigint, ts timestamp, cpu_pct double, mem_mb double"
    )

    tables = (KEPT, StreamingDownsampler.SAMPLERS)

    def changes(self, batch: DataFrame) -> Changes:
        sampled, updated_state = self.sample(batch)
        return {
            self.KEPT: sampled.withColumn("mem_mb", bytes_to_mib("rss_bytes")),
            self.SAMPLERS: updated_state,
        }

    def result(self) -> DataFrame:
        return self.store.read(self.KEPT)


class RunSummaries(StreamingDownsampler):
    """Derives per-run statistics from running counts, sums and maxima of the sampled readings."""

    TOTALS = Table(
        "totals",
        "run_id bigint, sample_count bigint, cpu_count bigint, cpu_sum double, cpu_max double, "
        "bytes_sum decimal(38,0), bytes_max bigint",
        key=("run_id",),
    )

    tables = (TOTALS, StreamingDownsampler.SAMPLERS)

    def changes(self, batch: DataFrame) -> Changes:
        sampled, updated_state = self.sample(batch)
        cpu = finite_or_null("cpu_pct")
        sum_aggs = {
            "sample_count": count("*"),
            "cpu_count": count(cpu),
            "cpu_sum": F.sum(cpu),
            "bytes_sum": F.sum(widen_to_decimal("rss_bytes")),
        }
        max_aggs = {"cpu_max": F.max(cpu), "bytes_max": F.max("rss_bytes")}
        merge_aggs = {name: F.sum(name) for name in sum_aggs} | {
            name: F.max(name) for name in max_aggs
        }
        totals = self.store.merged(
            self.TOTALS,
            summarise(sampled, ["run_id"], **sum_aggs, **max_aggs),
            **merge_aggs
        )
        return {self.TOTALS: totals, self.SAMPLERS: updated_state}

    def result(self) -> DataFrame:
        metrics = {
            "cpu_avg": ratio("cpu_sum", "cpu_count"),
            "memory_avg": ratio(bytes_to_mib("bytes_sum"), "sample_count"),
            "memory_max": bytes_to_mib("bytes_max"),
        }
        return self.store.read(self.TOTALS).withColumns(metrics)


@job(AdaptiveDownsample.KEPT.columns)
def stream_adaptive_downsample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample the readings stream, appending sampled readings incrementally.

    The result matches batch downsampling as long as each run's readings arrive in event-time order.
    """
    return AdaptiveDownsample(spark, output_dir).replay(data_dir)


@job(
    "run_id bigint, sample_count bigint, cpu_avg double, cpu_max double, memory_avg double, memory_max double"
)
def stream_run_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each run's current sample count and CPU and memory statistics from the readings stream.

    Statistics cover only the readings retained by streaming downsampling. Values are unrounded, with memory in MiB.
    """
    return RunSummaries(spark, output_dir).replay(data_dir)
