"""Fixed-size, mergeable sketches and the accuracy settings that approximate jobs rely on."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx, when, xxhash64

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8% and is nearly exact at low cardinality.
DISTINCT_PRECISION = 14


def approx_percentiles(value: Column, *percents: int) -> dict[str, Column]:
    """Build percentile aggregates, named like ``p95``, from one sketch. Each result is an actual input value."""
    estimates = percentile_approx(
        value, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return {f"p{percent}": estimates[index] for index, percent in enumerate(percents)}


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashing them first so that empty strings are not skipped."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), DISTINCT_PRECISION)
