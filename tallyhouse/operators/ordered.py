"""Window calculations over groups of any size, up to the whole table.

A standard window sorts each group in a single task. This module samples the data to find oversized groups and
range-partitions them into slices. The window runs per slice, and each slice is then combined with a one-row
summary of the preceding slices. Sampling affects only the slice boundaries, never the result.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from tallyhouse.functions.numbers import or_zero
from tallyhouse.operators.frames import alias_columns, summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

SLICE_COLUMN = "_slice"

# These limit the number of samples, boundaries and summaries regardless of input size.
MAX_SLICES = 1 << 15
SAMPLES_PER_SLICE = 8

SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 500


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows in a group, excluding the current row."""

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _build_running_aggregate(
    value: Column, aggregate: Callable[[Column], Column], combine
) -> RunningAggregate:
    return RunningAggregate(
        value,
        within=lambda col, window: aggregate(col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda col, sort_key: aggregate(col),
        combine=combine,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum over preceding rows, or zero if there are none."""
    return _build_running_aggregate(
        value, F.sum, lambda prefix, local: or_zero(prefix) + or_zero(local)
    )


def count_before() -> RunningAggregate:
    return sum_before(lit(1))


def min_before(value: Column) -> RunningAggregate:
    return _build_running_aggregate(value, F.min, least)


def max_before(value: Column) -> RunningAggregate:
    return _build_running_aggregate(value, F.max, greatest)


def previous_row(*columns: Column | str) -> RunningAggregate:
    """Return the previous row's columns as a struct, which is null only for a group's first row."""
    return RunningAggregate(
        struct(*columns),
        within=lambda col, window: lag(col).over(window),
        summary=max_by,
        combine=lambda prefix, local: coalesce(local, prefix),
    )


class RangeSlices:
    """Range boundaries for a DataFrame's large groups, sampled in one pass over its ``by`` and ``order`` columns.

    ``order`` is ascending (negate a number for descending order) and should be unique within a group.
    The boundaries are valid for any DataFrame with those columns. Duplicate rows cannot be split across slices;
    ``crowded`` indicates that a row has enough duplicates to overload a slice, in which case deduplicate first.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[Column | str],
        min_rows: int = MIN_SLICE_ROWS,
    ):
        self.by = list(by)
        self.order = [F.col(col) if isinstance(col, str) else col for col in order]
        # Use a single bigint key unhashed, so that a filter on the sliced groups can be pushed down to the scan.
        is_single_long_key = [df.schema[name].dataType for name in self.by] == [
            LongType()
        ]
        self._group = (
            F.col(*self.by) if is_single_long_key else xxhash64(lit(0), *self.by)
        )
        key_parts = {
            f"part{i}": part for i, part in enumerate([self._group, *self.order])
        }
        self._place = struct(*alias_columns(key_parts))
        sort_keys = df.select(*alias_columns(key_parts))
        self._place_type = sort_keys.schema
        max_slices = min(
            MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        )
        sample = _sample_sort_keys(sort_keys, max_slices * SAMPLES_PER_SLICE)
        total_rows = sum(bucket.rows for bucket in sample)
        self._cuts = _choose_slice_boundaries(
            sample, min(max_slices, len(sample), total_rows // min_rows)
        )
        self.crowded = any(
            bucket.rows > max(total_rows / max_slices, min_rows) for bucket in sample
        )

    def __len__(self) -> int:
        """Return the number of boundaries, which is also the highest slice ID."""
        return len(self._cuts)

    @property
    def is_cut(self) -> Column:
        """Whether the row belongs to a group that is split into slices."""
        groups = {boundary.group for boundary in self._cuts}
        is_listed = self._group.isin(sorted(groups - {None}))
        return (
            self._group.isNull() | is_listed
            if None in groups
            else self._group.isNotNull() & is_listed
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: a slice ID that increases within a sliced group and is 0 for all other groups."""
        if not self:
            return df.withColumn(SLICE_COLUMN, lit(0))
        boundaries = from_json(
            lit(f"[{','.join(boundary.place for boundary in self._cuts)}]"),
            ArrayType(self._place_type),
        )
        strides = lit([1 << power for power in reversed(range(len(self).bit_length()))])

        def find_slice_id(sort_key: Column) -> Column:
            """Binary search the boundaries. Uses a loop, as the optimizer would expand unrolled steps exponentially."""

            def advance(index: Column, stride: Column) -> Column:
                return index + when(
                    get(boundaries, index + stride - 1) <= sort_key, stride
                ).otherwise(0)

            return F.aggregate(strides, lit(0), advance)

        # Wrap the sort key in an array so that it is evaluated once rather than at every step.
        slice_id = transform(array(self._place), find_slice_id)[0]
        return df.withColumn(SLICE_COLUMN, when(self.is_cut, slice_id).otherwise(0))

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one running aggregate column per keyword argument."""
        if not self:
            window = Window.partitionBy(*self.by).orderBy(*self.order)
            return df.withColumns(
                {
                    name: agg.combine(lit(None), agg.within(agg.value, window))
                    for name, agg in aggregates.items()
                }
            )
        summaries = summarise(
            self.label(df.filter(self.is_cut)),
            [*self.by, SLICE_COLUMN],
            **{
                name: agg.summary(agg.value, self._place)
                for name, agg in aggregates.items()
            },
        )
        summary_window = Window.partitionBy(*self.by).orderBy(SLICE_COLUMN)
        prefix_aggregates = summaries.select(
            *self.by,
            SLICE_COLUMN,
            struct(
                *alias_columns(
                    {
                        name: agg.within(F.col(name), summary_window)
                        for name, agg in aggregates.items()
                    }
                )
            ),
        ).toDF(*self.by, SLICE_COLUMN, "_carried")
        window = Window.partitionBy(*self.by, SLICE_COLUMN).orderBy(*self.order)
        local = self.label(df).withColumns(
            {name: agg.within(agg.value, window) for name, agg in aggregates.items()}
        )
        # One row per slice, so at most 2 * MAX_SLICES rows are broadcast.
        joined = join_dimension(
            local,
            broadcast(prefix_aggregates),
            [*self.by, SLICE_COLUMN],
            "left",
            match_nulls=True,
        )
        totals = {
            name: agg.combine(F.col("_carried")[name], F.col(name))
            for name, agg in aggregates.items()
        }
        return joined.withColumns(totals).drop(SLICE_COLUMN, "_carried")


def scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns. ``df`` is read up to three times, so materialize it if it is expensive."""
    return RangeSlices(df, by, order).scan(df, **aggregates)


def sessionize(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    preceding_agg: RunningAggregate,
    continues: Callable[[Column], Column],
) -> DataFrame:
    """Split each group into sessions of consecutive rows, numbered from 1 in a new ``stretch`` column.

    A row stays in the current session if ``continues`` is true for its ``preceding_agg`` value. The new
    ``begins`` column flags the rows that start a session.
    """
    df = materialize(df)
    slices = RangeSlices(df, by, order)
    is_session_start = ~coalesce(continues(F.col("_earlier")), lit(False))
    flagged = (
        slices.scan(df, _earlier=preceding_agg)
        .withColumn("begins", is_session_start)
        .drop("_earlier")
    )
    increment = F.col("begins").cast("int")
    numbered = slices.scan(
        materialize(flagged) if slices else flagged, stretch=sum_before(increment)
    )
    return numbered.withColumn("stretch", F.col("stretch") + increment)


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number ``pos``, per group or over the whole DataFrame."""
    return scan(materialize(df), by, order, pos=count_before()).withColumn(
        "pos", F.col("pos") + 1
    )


def rank_by_first_seen(groups: DataFrame) -> DataFrame:
    """Rank aggregated groups by ``first_seq``, the sequence number of their first record."""
    return with_row_number(groups, ["first_seq"])


def _sample_sort_keys(sort_keys: DataFrame, size: int) -> list[Row]:
    """Return up to ``size`` sorted samples, each with its ``group``, JSON sort key (``place``) and weight (``rows``).

    Rows are hashed into ``size`` buckets and the lowest-hash row of each is selected. This gives a uniform sample
    of known size without counting the rows first.
    """
    key_cols = sort_keys.columns
    return (
        sort_keys.withColumn("draw", xxhash64(*key_cols))
        .groupBy(pmod("draw", lit(size)))
        .agg(
            count("*").alias("rows"),
            *[min_by(col, "draw").alias(col) for col in key_cols],
        )
        .orderBy(*key_cols)
        .limit(size)
        .select(
            "rows",
            F.col(key_cols[0]).alias("group"),
            to_json(struct(*key_cols)).alias("place"),
        )
        .collect()
    )


def _choose_slice_boundaries(sample: list[Row], num_slices: int) -> list[Row]:
    """Select evenly spaced samples as boundaries, keeping only groups that span at least one full slice."""
    boundaries = [sample[len(sample) * i // num_slices] for i in range(num_slices)]
    counts_by_group = Counter(boundary.group for boundary in boundaries)
    return [boundary for boundary in boundaries if counts_by_group[boundary.group] > 1]
