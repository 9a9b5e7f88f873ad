"""Executor-side functions for adaptive downsampling. This module must not import the rest of the package.

Both tasks stream through a partition sorted by Spark, so neither holds a whole run or slice in memory. Each row has
a timestamp ``at`` in microseconds and a memory size ``rss_bytes``. A row that also has ``exit_at`` and ``exit_bytes``
represents a chain of retained samples ending at that exit point.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


class SamplingRule(NamedTuple):
    age_limits: Sequence[int]
    intervals: Sequence[int]
    halved_intervals: Sequence[int]
    change_threshold: float

    def tiers(self, ages: np.ndarray) -> np.ndarray:
        """Return the index of the sampling interval that applies at each age."""
        return np.searchsorted(self.age_limits, ages, side="right")

    def moved(self, size, last_size):
        """Return whether memory changed enough to halve the sampling interval. Accepts scalars or arrays."""
        was_zero = last_size == 0
        return was_zero | (
            abs(size - last_size) / (abs(last_size) + was_zero) > self.change_threshold
        )


def keep_due(rule: SamplingRule, keys: list[str], batches: Batches) -> Batches:
    """Downsample each ``keys`` group, retaining its first row and each row due after the last retained sample."""
    current_group = None
    for batch in batches:
        at, size, exit_at, exit_size = _extract_point_arrays(batch)
        retained_indices = []
        for group, rows in _iter_groups(batch, keys):
            if group != current_group:
                known_start = batch["run_start"][rows.start].as_py()
                run_start = at[rows.start] if known_start is None else known_start
                current_group = group
                last_at = -np.inf
                last_size = 0.0
            points = zip(
                at[rows].tolist(),
                size[rows].tolist(),
                rule.tiers(at[rows] - run_start).tolist(),
            )
            for index, (timestamp, rss_bytes, tier) in enumerate(points, rows.start):
                elapsed = timestamp - last_at
                if elapsed < rule.halved_intervals[tier]:
                    continue
                if elapsed >= rule.intervals[tier] or rule.moved(rss_bytes, last_size):
                    last_at = exit_at.item(index)
                    last_size = exit_size.item(index)
                    retained_indices.append(index)
        yield batch.take(pa.array(retained_indices, pa.int64()))


def first_candidates(rule: SamplingRule, keys: list[str], batches: Batches) -> Batches:
    """Yield the candidates for each group's first retained sample, each with its resulting exit point."""
    chunks = (
        (group, batch[rows])
        for batch in batches
        for group, rows in _iter_groups(batch, keys)
    )
    for _, group_chunks in groupby(chunks, key=lambda pair: pair[0]):
        buffer = []
        for _, chunk in group_chunks:
            if buffer and sum(map(len, buffer)) >= 2 * len(buffer[0]):
                buffer = [_select_candidates(rule, pa.concat_batches(buffer))]
            buffer.append(chunk)
        yield _select_candidates(rule, pa.concat_batches(buffer))


def _select_candidates(rule: SamplingRule, rows: pa.RecordBatch) -> pa.RecordBatch:
    at, size, exit_at, exit_size = _extract_point_arrays(rows)
    tiers = rule.tiers(at - rows["run_start"][0].as_py())
    pointers = np.arange(len(rows))
    for tier in np.unique(tiers)[::-1]:
        tier_indices = np.flatnonzero(tiers == tier)
        next_due = _find_next_due_indices(
            rule, tier, at[tier_indices], size[tier_indices], exit_at, exit_size
        )
        pointers = np.where(
            next_due < len(tier_indices), tier_indices[0] + next_due, pointers
        )
    # Each row now points to the next retained row. Use pointer jumping to find the end of every chain.
    for _ in range(len(rows).bit_length()):
        pointers = pointers[pointers]
    for name in ("exit_at", "exit_bytes"):
        rows = rows.set_column(
            rows.schema.get_field_index(name),
            rows.field(name),
            rows[name].take(pointers),
        )

    # A row a full interval after the first is due regardless of earlier samples, so no later row is a candidate.
    always_due = np.flatnonzero(at - at[0] >= np.take(rule.intervals, tiers))
    head = rows.select(["at", "rss_bytes"])[
        : always_due[0] + 1 if len(always_due) else None
    ].to_pandas()
    # Among rows with the same timestamp, only one that sets a new running min or max size can be the first due.
    sizes = head.groupby("at")["rss_bytes"]
    extremes = head[
        (head["rss_bytes"] == sizes.cummin()) | (head["rss_bytes"] == sizes.cummax())
    ]
    return rows.take(extremes.drop_duplicates().index.to_numpy())


def _find_next_due_indices(
    rule: SamplingRule,
    tier: int,
    at: np.ndarray,
    size: np.ndarray,
    last_at: np.ndarray,
    last_size: np.ndarray,
) -> np.ndarray:
    """Return the index of the next row due after each last retained sample, or an index past the end if none is.

    The next due row is the first to exceed the change threshold after the halved interval, or else the first after
    the full interval. The vectorised search skips stable rows in powers of two using a min/max sparse table.
    """
    position = np.searchsorted(at, last_at + rule.halved_intervals[tier])
    upper_bound = np.searchsorted(at, last_at + rule.intervals[tier])
    sparse_table = [(size, size)]
    for level in range(int((upper_bound - position).max()).bit_length() - 1):
        shifted_indices = np.minimum(np.arange(len(at)) + (1 << level), len(at) - 1)
        lows, highs = sparse_table[-1]
        sparse_table.append(
            (
                np.minimum(lows, lows[shifted_indices]),
                np.maximum(highs, highs[shifted_indices]),
            )
        )
    for level, (lows, highs) in reversed(list(enumerate(sparse_table))):
        low = lows.take(position, mode="clip")
        high = highs.take(position, mode="clip")
        position += np.where(
            rule.moved(low, last_size) | rule.moved(high, last_size), 0, 1 << level
        )
    return np.minimum(position, upper_bound)


def _extract_point_arrays(rows: pa.RecordBatch) -> list[np.ndarray]:
    """Return arrays of timestamps, sizes, exit timestamps and exit sizes. A raw sample is its own exit point."""
    exit_cols = (
        ["exit_at", "exit_bytes"]
        if "exit_at" in rows.schema.names
        else ["at", "rss_bytes"]
    )
    at, size, exit_at, exit_size = (
        rows[name].to_numpy() for name in ["at", "rss_bytes", *exit_cols]
    )
    return [at, size.astype(float), exit_at, exit_size.astype(float)]


def _iter_groups(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[list[int], slice]]:
    """Yield the key values and row slice for each group of consecutive rows with the same ``keys``."""
    key_values = np.column_stack([batch[key].to_numpy() for key in keys])
    boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
        yield key_values[start].tolist(), slice(start, end)
