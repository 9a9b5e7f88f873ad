"""Top-k selection and deduplication by key.

Spark applies the per-group limit before the shuffle, so a skewed group shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    position: str = "pos",
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, per group or overall, numbered from 1."""
    if not by:
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(
        position, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col(position) <= k)


def keep_first_by_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row by ``order``. Null is treated as a regular key value."""
    return top_k(df, 1, order, [key] if isinstance(key, str) else key, "_rank").drop(
        "_rank"
    )


def keep_last_by_key(
    df: DataFrame, key: str | Sequence[str] = "id", order_column: str = "seq"
) -> DataFrame:
    """Deduplicate by key, keeping the entire last row. Its nulls overwrite earlier values."""
    return keep_first_by_key(df, key, [desc(order_column)])


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return a feed's current state: the latest record for each id. Records with a null id are dropped."""
    return keep_last_by_key(feed.filter(col("id").isNotNull()))
