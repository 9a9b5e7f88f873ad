"""Backtest candidate sampling policies on historical readings before using one in the monitor."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit

from tallyhouse.functions.dates import SECOND
from tallyhouse.functions.numbers import ratio, sum_or_zero
from tallyhouse.functions.sampling import DEFAULT_POLICY, SamplingPolicy
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.thinning import downsample_readings
from tallyhouse.registry import job
from tallyhouse.session import concurrently
from tallyhouse.sources.tables import READINGS, read_table
from tallyhouse.storage.scratch import materialize

CANDIDATE_POLICIES = {
    "default": DEFAULT_POLICY,
    "sensitive": replace(DEFAULT_POLICY, change_threshold=0.02),
    "every_second": SamplingPolicy(
        age_limits=(), intervals=(SECOND,), min_interval=SECOND
    ),
}


def compare_policies(
    readings: DataFrame, policies: Mapping[str, SamplingPolicy]
) -> DataFrame:
    """Return one row per policy with the fraction of readings retained and of peak memory captured."""
    valid_readings = readings.filter(col("rss_bytes").isNotNull()).drop("cpu_pct")
    baseline = materialize(
        summarise(
            valid_readings,
            ["run_id"],
            readings=count_distinct("seq"),
            peak=F.max("rss_bytes"),
        )
    )

    def evaluate_policy(name: str) -> DataFrame:
        sample_stats = summarise(
            downsample_readings(valid_readings, policies[name]),
            ["run_id"],
            kept=count("*"),
            kept_peak=F.max("rss_bytes"),
        )
        return summarise(
            baseline.join(sample_stats, "run_id"),
            [],
            policy=lit(name),
            runs=count("*"),
            kept=sum_or_zero("kept"),
            kept_share=ratio(F.sum("kept"), F.sum("readings")),
            peaks_missed=count_if(col("kept_peak") < col("peak")),
            peak_seen=avg(ratio("kept_peak", "peak")),
        )

    return union_all(*concurrently(readings.sparkSession, evaluate_policy, policies))


@job(
    "policy string, runs bigint, kept bigint, kept_share double, peaks_missed bigint, peak_seen double"
)
def sampling_policy_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default sampling policy with two alternatives by readings retained and peaks missed.

    ``sensitive`` uses a memory change threshold of 2% instead of 10%, and ``every_second`` uses a fixed interval.
    ``peaks_missed`` counts runs whose peak memory was lost in downsampling, and ``peak_seen`` is the mean ratio of
    sampled peak to true peak.
    """
    return compare_policies(read_table(spark, data_dir, READINGS), CANDIDATE_POLICIES)
