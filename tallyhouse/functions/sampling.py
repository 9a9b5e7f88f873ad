"""Adaptive sampling intervals for monitored runs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, when

from tallyhouse.functions.dates import SECOND
from tallyhouse.functions.numbers import ratio, widen_to_decimal


@dataclass(frozen=True)
class SamplingPolicy:
    """Policy that lowers the sampling rate as a run ages and doubles it while memory usage is changing.

    Times are in microseconds. ``intervals[n]`` applies once the run's age reaches ``age_limits[n - 1]``. The defaults
    are 0.1 s for the first 10 s, 1 s up to a minute and 10 s after that. A memory change of more than 10%
    halves the interval, down to a minimum of 0.1 s.
    """

    age_limits: tuple[int, ...] = (10 * SECOND, 60 * SECOND)
    intervals: tuple[int, ...] = (SECOND // 10, SECOND, 10 * SECOND)
    change_threshold: float = 0.1
    min_interval: int = SECOND // 10

    def __post_init__(self) -> None:
        if len(self.intervals) != len(self.age_limits) + 1:
            raise ValueError("a policy needs one more interval than age limits")
        if list(self.age_limits) != sorted(set(self.age_limits)):
            raise ValueError("age limits must rise")
        if not 0 < self.min_interval <= min(self.intervals):
            raise ValueError(
                "the minimum interval must be positive and no longer than any interval"
            )

    @property
    def halved_intervals(self) -> tuple[int, ...]:
        return tuple(
            max(self.min_interval, interval // 2) for interval in self.intervals
        )


DEFAULT_POLICY = SamplingPolicy()


def relative_memory_change(current: Column, previous: Column) -> Column:
    """Return the absolute change as a fraction of ``previous``, or null if ``previous`` is zero or null."""
    return ratio(F.abs(widen_to_decimal(current) - previous), previous)


def age_tier(age: Column, policy: SamplingPolicy = DEFAULT_POLICY) -> Column:
    """Return the index into ``policy.intervals`` for the given run age."""
    return sum(((age >= limit).cast("int") for limit in policy.age_limits), lit(0))


def sampling_interval(
    age: Column, memory_change: Column, policy: SamplingPolicy = DEFAULT_POLICY
) -> Column:
    """Return the interval in microseconds. A null ``memory_change`` (no baseline) counts as above the threshold."""
    is_stable = memory_change <= policy.change_threshold
    intervals = when(is_stable, lit(list(policy.intervals))).otherwise(
        lit(list(policy.halved_intervals))
    )
    return get(intervals, age_tier(age, policy))
