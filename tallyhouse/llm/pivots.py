"""Exact search for 64-bit fingerprints within a small Hamming distance, using pivot distance tables.

Each table row holds a fingerprint's distances to 64 reference fingerprints, the *pivots*. By the triangle
inequality, no coordinate of two rows differs by more than the distance between their fingerprints. Pairs whose
largest coordinate difference exceeds the limit are pruned, and the remaining candidates are verified bitwise.

The table also provides the blocking keys. The first 33 pivots form a chain in which each flips two further bits,
so one differing bit changes just one of the 32 *steps* between adjacent coordinates. With the steps split into
``max_distance + 3`` groups, near duplicates match on at least three whole groups, and so share a bucket, or *cell*.
At distance 2 there are ten cells per fingerprint, and two unrelated fingerprints collide in a given cell with
probability about 1e-8.
"""

import operator
import random
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, batched, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension

STEPS = 32
MIN_MATCHING_GROUPS = 3
SLICE_ROWS = 512


def _generate_pivots(num_pivots: int = 64) -> np.ndarray:
    rng = random.Random(0)
    flip_masks = [
        1 << first | 1 << second
        for first, second in batched(rng.sample(range(64), 64), 2)
    ]
    chain = list(accumulate(flip_masks, operator.xor, initial=rng.getrandbits(64)))
    return np.array(
        chain + [rng.getrandbits(64) for _ in range(num_pivots - len(chain))], np.uint64
    )


PIVOTS = _generate_pivots()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all ``fingerprint`` pairs within the distance.

    Each task merges its pairs with union-find and emits at most one edge per row, however dense a cluster is.
    ``slice_rows`` affects only how skewed cells are distributed across tasks.
    """
    if not 0 <= max_distance <= STEPS - MIN_MATCHING_GROUPS:
        raise ValueError(
            f"the distance must be from 0 to {STEPS - MIN_MATCHING_GROUPS}"
        )
    tiles = _assign_tiles(
        _assign_cells(fingerprints.select("fingerprint").distinct(), max_distance),
        slice_rows,
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        partial(_find_edges_in_batches, max_distance=max_distance), "a bigint, b bigint"
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).view(
        np.int8
    )


def _assign_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    chain = PIVOTS[: STEPS + 1].view(np.int64).tolist()
    distances = [
        f"bit_count(fingerprint ^ {pivot}L) AS d{i}" for i, pivot in enumerate(chain)
    ]
    steps = [f"d{i + 1} - d{i}" for i in range(STEPS)]
    num_groups = max_distance + MIN_MATCHING_GROUPS
    group_hashes = [
        f"xxhash64({group}, {', '.join(steps[group::num_groups])}) AS g{group}"
        for group in range(num_groups)
    ]
    hashed = fingerprints.selectExpr("fingerprint", *distances).selectExpr(
        "fingerprint", *group_hashes
    )
    cells = [
        xxhash64(*group_cols)
        for group_cols in combinations(hashed.columns[1:], MIN_MATCHING_GROUPS)
    ]
    return hashed.select("fingerprint", explode(array(*cells)).alias("cell"))


def _assign_tiles(cells: DataFrame, slice_rows: int) -> DataFrame:
    """Assign one ``tile`` to each small cell. Salt skewed cells into slices, with one tile per pair of slices."""
    skewed_cells = summarise(
        cells, ["cell"], slices=ceil(F.count("*") / slice_rows)
    ).filter(col("slices") > 1)
    num_slices = coalesce("slices", lit(1))
    slice_pairs = join_dimension(cells, skewed_cells, "cell", "left").select(
        "fingerprint",
        "cell",
        pmod(xxhash64("fingerprint"), num_slices).alias("own"),
        explode(sequence(lit(0), num_slices - 1)).alias("other"),
    )
    tile = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    return slice_pairs.select(tile.alias("tile"), "fingerprint")


def _find_edges_in_batches(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by tile, buffering only the last tile, which may continue in the next batch."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _find_tile_edges(
            tiles[:last_tile_start], fingerprints[:last_tile_start], max_distance
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _find_tile_edges(tiles, fingerprints, max_distance)


def _find_tile_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Sort each tile by one pivot distance, and compare each row with later rows within ``max_distance`` on it.

    Pivot distances are computed after the shuffle because they are eight times the size of the fingerprint.
    """
    in_multirow_tile = (
        np.searchsorted(tiles, tiles, "right") - np.searchsorted(tiles, tiles) > 1
    )
    tiles = tiles[in_multirow_tile]
    fingerprints = fingerprints[in_multirow_tile]
    distances = compute_pivot_distances(fingerprints)
    order = np.lexsort((distances[:, -1], tiles))
    distances = distances[order]
    fingerprints = fingerprints[order]
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(tiles))
    rows = np.arange(len(tiles))
    for offset in count(1):
        rows = rows[rows + offset < len(tiles)]
        rows = rows[
            (tiles[rows] == tiles[rows + offset])
            & (distances[rows + offset, -1] - distances[rows, -1] <= max_distance)
        ]
        if not len(rows):
            break
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        _union_roots(roots, matches, matches + offset)
    has_parent = roots != np.arange(len(tiles))
    return pa.record_batch(
        {"a": fingerprints[roots[has_parent]], "b": fingerprints[has_parent]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of rows in place, compressing paths so that every row points directly to its root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
