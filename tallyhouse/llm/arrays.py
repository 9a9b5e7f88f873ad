"""Arrow and NumPy helpers for Spark tasks. Lists are stored as flat arrays, with ``offsets`` marking row starts."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_CHUNK_BYTES = 2 << 20
HASH_SEED = 42

# ASCII punctuation plus Western typographic quotes, dashes and other marks.
PUNCTUATION = string.punctuation + "¡«·»¿‐‑‒–—‘’‚“”„•…‹›"


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, size: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``size`` bytes of a string or binary column, to bound memory usage."""
    for batch in batches:
        row_offsets = sizes_to_offsets(byte_lengths(batch[column]))[:-1]
        chunk_starts = np.flatnonzero(np.diff(row_offsets // size, prepend=-1))
        for start, end in pairwise([*chunk_starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row's elements into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary_array(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and offsets. Inverse of ``to_binary_array``."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return values, sizes_to_offsets(byte_lengths(column)) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with their row offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    return words if non_empty.all() else words.filter(non_empty), sizes_to_offsets(
        non_empty
    )[word_lists.offsets.to_numpy()]


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def hash_strings(texts: pa.Array) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each string, using the same seed as Spark's ``xxhash64``."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(encoded)
    )
