"""Skew-tolerant many-to-one joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``facts``, which may have skewed keys, to a ``dimension`` with few rows per key.

    No join hint is applied: Spark broadcasts a side that it estimates to be small, and otherwise adaptive query
    execution (AQE) splits skewed partitions. AQE can only do so when both sides come directly from a shuffle, and a
    dimension that was just grouped or deduplicated by the join key would skip its shuffle. Adding the key's hash
    to the join condition forces a new partitioning, which keeps the join eligible for skew handling.

    Spark underestimates the size of facts produced by ``explode``. Use a ``left`` join so it cannot broadcast them.
    Join keys must have the same types on both sides. With ``match_nulls``, keys are compared with null-safe equality.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if (
            facts.schema[key].dataType.simpleString()
            != dimension.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"{key} has different types on the two sides of a lookup")
    dim_keys = [f"_their_{key}" for key in keys]
    key_pairs = [(col(left), col(right)) for left, right in zip(keys, dim_keys)]
    conditions = [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    ]
    renamed = dimension.withColumnsRenamed(dict(zip(keys, dim_keys)))
    return facts.join(
        renamed, [*conditions, F.hash(*keys) == F.hash(*dim_keys)], how
    ).drop(*dim_keys)


def hint_shuffle_join(dimension: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a DataFrame with one row per key, so that neither side is broadcast.

    A broadcast first collects the data to the driver, and a loop would incur that cost on every iteration.
    """
    return dimension.hint("shuffle_hash")


@contextmanager
def pinned(facts: DataFrame, on: Sequence[str], partitions: int) -> Iterator[DataFrame]:
    """Repartition and persist ``facts`` for a ``with`` block, so plain joins on ``on`` shuffle only the other side.

    AQE cannot split these partitions, so the keys must not be skewed.
    """
    persisted = facts.repartition(partitions, *on).persist(StorageLevel.DISK_ONLY)
    try:
        # The planner only sees the partitioning once the cache is materialized.
        persisted.count()
        yield persisted
    finally:
        persisted.unpersist()
