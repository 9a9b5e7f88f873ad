"""Adaptive downsampling of run readings.

Whether a reading is kept depends on the last one kept, so each run must be scanned sequentially. Typical runs are
scanned whole, many per task, after a single shuffle. An oversized run is split into slices, which are scanned in
parallel once the first kept reading of each is known:

1. That reading lies within one interval of the start of the slice. For each of these few candidates, the
   slice's task computes the *exit*: the last reading in the slice that would be kept when starting from it.
2. A scan over only the candidates, jumping from each kept one to its exit, selects the actual first readings.

Step 2 is the same problem on far fewer rows, so with very many slices it is solved the same way, in blocks.
"""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.functions.sampling import DEFAULT_POLICY, SamplingPolicy
from tallyhouse.operators import thinning_tasks as tasks
from tallyhouse.operators.ordered import SLICE_COLUMN, RangeSlices

# Pickle the task module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(tasks)

# Scanning this many readings in one task is faster than finding their slice's starting point.
MIN_SLICE_READINGS = 20_000
SLICES_PER_BLOCK = 200

_BLOCK_COLUMN = "_block"


def downsample_readings(
    readings: DataFrame,
    policy: SamplingPolicy = DEFAULT_POLICY,
    all_short: bool = False,
) -> DataFrame:
    """Keep each run's first reading, then every reading at least one interval after the last one kept.

    Readings are processed in ``(ts, seq)`` order. Those with null ``rss_bytes`` are ignored, and duplicates count
    once. A run's age is measured from its first reading, or from that reading's ``run_start`` (microseconds) if
    the column exists, which lets callers resume a run whose earlier readings are no longer available.
    Set ``all_short`` to skip detecting oversized runs when all runs are known to be short.
    """
    rule = tasks.SamplingRule(
        policy.age_limits,
        policy.intervals,
        policy.halved_intervals,
        policy.change_threshold,
    )
    valid_readings = (
        readings.filter(col("rss_bytes").isNotNull())
        .withColumn("at", unix_micros("ts"))
        .drop("ts")
    )
    if "run_start" not in readings.columns:
        valid_readings = valid_readings.withColumn("run_start", lit(None).cast("long"))
    points = (
        valid_readings.withColumn(SLICE_COLUMN, lit(0))
        if all_short
        else _assign_slices(valid_readings, rule)
    )
    downsampled = _apply_in_time_order(points, [SLICE_COLUMN], tasks.keep_due, rule)
    return downsampled.withColumn("ts", timestamp_micros("at")).select(
        *readings.columns
    )


def _assign_slices(valid_readings: DataFrame, rule: tasks.SamplingRule) -> DataFrame:
    """Add ``SLICE_COLUMN`` and, in sliced runs, drop the readings before each slice's first kept reading."""
    slices = RangeSlices(valid_readings, ["run_id"], ["at", "seq"], MIN_SLICE_READINGS)
    points = slices.label(
        valid_readings.distinct() if slices.crowded else valid_readings
    )
    if not slices:
        return points
    first_kept = _first_kept_per_slice(points.filter(slices.is_cut), rule, len(slices))
    return _filter_from_first_kept(
        points, first_kept, SLICE_COLUMN, exempt=~slices.is_cut
    )


def _first_kept_per_slice(
    long_runs: DataFrame, rule: tasks.SamplingRule, slices: int
) -> DataFrame:
    run_starts = long_runs.groupBy("run_id").agg(
        F.min(coalesce("run_start", "at")).alias("run_start")
    )
    exit_cols = [col("at").alias("exit_at"), col("rss_bytes").alias("exit_bytes")]
    # Safe to broadcast: there are fewer sliced runs than slices, and the slice count is bounded.
    points = long_runs.select(
        "run_id", SLICE_COLUMN, "at", "seq", "rss_bytes", *exit_cols
    ).join(broadcast(run_starts), "run_id")
    candidates = _apply_in_time_order(
        points, [SLICE_COLUMN], tasks.first_candidates, rule
    )
    candidates = candidates.withColumn(
        _BLOCK_COLUMN, floor(col(SLICE_COLUMN) / SLICES_PER_BLOCK)
    )
    if slices >= SLICES_PER_BLOCK:
        block_candidates = _apply_in_time_order(
            candidates, [_BLOCK_COLUMN], tasks.first_candidates, rule
        )
        candidates = _filter_from_first_kept(
            candidates,
            _apply_in_time_order(block_candidates, [], tasks.keep_due, rule),
            _BLOCK_COLUMN,
        )
    return _apply_in_time_order(candidates, [_BLOCK_COLUMN], tasks.keep_due, rule)


def _filter_from_first_kept(
    points: DataFrame,
    first_kept: DataFrame,
    partition_col: str,
    exempt: Column | bool = False,
) -> DataFrame:
    """Keep the points from each slice's or block's first kept point onward, propagating its ``run_start``."""
    lower_bounds = first_kept.select(
        "run_id",
        partition_col,
        struct("at", "seq").alias("_first"),
        col("run_start").alias("_start"),
    )
    # At most one row per slice is broadcast.
    return (
        points.join(broadcast(lower_bounds), ["run_id", partition_col], "left")
        .filter((struct("at", "seq") >= col("_first")) | exempt)
        .withColumn("run_start", coalesce("_start", "run_start"))
        .drop("_first", "_start")
    )


def _apply_in_time_order(
    points: DataFrame,
    partition_cols: list[str],
    task: Callable,
    rule: tasks.SamplingRule,
) -> DataFrame:
    """Apply ``task`` in time order to each run, further partitioned by ``partition_cols``."""
    keys = ["run_id", *partition_cols]
    sorted_points = points.repartition(*keys).sortWithinPartitions(
        "run_id", "at", "seq"
    )
    return sorted_points.mapInArrow(
        partial(task, rule, keys), points.schema.toNullable()
    )
