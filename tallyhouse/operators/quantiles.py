"""Exact order statistics without collecting a group's values into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import scan, sum_before
from tallyhouse.storage.scratch import materialize


def compute_value_distribution(
    df: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Return each group's distinct values, with row counts ``equal`` to and ``below`` each, and its total ``rows``."""
    counts = materialize(summarise(df, [*by, value], equal=count("*")))
    cumulative_counts = scan(counts, by, [value], below=sum_before(col("equal")))
    return join_dimension(
        cumulative_counts,
        summarise(counts, by, rows=F.sum("equal")),
        by,
        match_nulls=True,
    )


def values_at_ranks(
    df: DataFrame, by: Sequence[str], value: str, **ranks: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's values at the given ranks.

    Each keyword names an output column and supplies a function that maps the group size to a 1-based rank.
    """

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(col("below") < rank, col(value)))

    aggregates = {
        name: get_value_at_rank(rank_fn(col("rows"))) for name, rank_fn in ranks.items()
    }
    return summarise(compute_value_distribution(df, by, value), by, **aggregates)
