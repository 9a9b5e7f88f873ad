"""Incremental loading: split feeds into batches by ``seq`` and find the records a store has not yet loaded."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.session import concurrently
from tallyhouse.storage.scratch import materialize_table
from tallyhouse.storage.store import Changes, Store, Table

DEFAULT_BATCHES = 3

# Tracks the records loaded from each feed. Required in any store populated by ``load_batches``.
LOADED_RECORDS = Table("loaded", "feed int, seq bigint")

# Exclusive lower bound and inclusive upper bound for any 64-bit seq.
_START, _END = -(1 << 63) - 1, (1 << 63) - 1


def load_batches(
    store: Store,
    feeds: Sequence[DataFrame],
    compute_changes: Callable[..., Changes],
    count: int = DEFAULT_BATCHES,
    in_order: bool = False,
) -> None:
    """Commit ``compute_changes(store, *batch_dfs)`` per pending batch, marking its records loaded in that commit."""

    def compute_tracked_changes(batch_dfs: list[DataFrame]) -> Changes:
        record_keys = [
            df.select(lit(feed_index).alias("feed"), "seq")
            for feed_index, df in enumerate(batch_dfs)
        ]
        return {
            **compute_changes(store, *batch_dfs),
            LOADED_RECORDS: union_all(*record_keys),
        }

    loaded = [
        store.read(LOADED_RECORDS).filter(col("feed") == feed_index)
        for feed_index in range(len(feeds))
    ]
    for batch_name, batch_dfs in iter_pending_batches(
        store, feeds, loaded, count, in_order
    ):
        store.apply(batch_name, partial(compute_tracked_changes, batch_dfs))


def iter_pending_batches(
    store: Store,
    feeds: Sequence[DataFrame],
    loaded: Sequence[DataFrame],
    count: int = DEFAULT_BATCHES,
    in_order: bool = False,
) -> Iterator[tuple[str, list[DataFrame]]]:
    """Yield batches of records whose ``seq`` is not in ``loaded``, each as a name and one DataFrame per feed.

    The initial load splits each feed's ``seq`` range into ``count`` equal parts using pushed-down filters. Subsequent
    loads put all new records in one batch, regardless of ``seq``. With ``in_order``, late-arriving records raise
    ``ValueError`` instead of producing an incorrect result.
    """
    if count < 1:
        raise ValueError("at least one batch is needed")
    num_committed = sum(batch_name.startswith("load_") for batch_name in store.batches)
    batch_bounds = [[_END] * len(feeds)]
    if num_committed < count:
        batch_bounds = list(
            zip(
                *concurrently(
                    store.spark, partial(_batch_upper_bounds, count=count), feeds
                )
            )
        )[num_committed:]
    if num_committed:
        feeds = concurrently(
            store.spark,
            lambda pair: _filter_new_records(*pair, in_order),
            zip(feeds, loaded, strict=True),
        )
    if num_committed >= count and all(feed.isEmpty() for feed in feeds):
        return
    lower_bounds = [_START] * len(feeds)
    for batch_number, upper_bounds in enumerate(batch_bounds, num_committed + 1):
        yield f"load_{batch_number}", [
            _filter_seq_range(feed, lower, upper)
            for feed, lower, upper in zip(feeds, lower_bounds, upper_bounds)
        ]
        lower_bounds = upper_bounds


def _filter_new_records(
    feed: DataFrame, loaded: DataFrame, in_order: bool
) -> DataFrame:
    new_records = materialize_table(
        join_dimension(feed, loaded.select("seq").distinct(), "seq", "left_anti")
    )
    if in_order and (
        late_record := new_records.filter(
            col("seq") < loaded.agg(F.max("seq")).scalar()
        ).first()
    ):
        raise ValueError(
            f"record {late_record.seq} came after later ones were loaded; load the feed into a new folder"
        )
    return new_records


def _batch_upper_bounds(feed: DataFrame, count: int) -> list[int]:
    min_seq, max_seq = feed.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return [_START] * count
    return [
        min_seq + ((max_seq - min_seq + 1) * batch_number - 1) // count
        for batch_number in range(1, count + 1)
    ]


def _filter_seq_range(
    feed: DataFrame, lower_exclusive: int, upper_inclusive: int
) -> DataFrame:
    return feed.filter(
        col("seq").between(lower_exclusive + 1, upper_inclusive)
        if upper_inclusive > lower_exclusive
        else lit(False)
    )
