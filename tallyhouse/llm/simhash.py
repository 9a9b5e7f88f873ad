"""Near-duplicate document detection using SimHash (Charikar, 2002) and pivot distance tables."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, xxhash64

from tallyhouse.llm.arrays import (
    hash_strings,
    to_list_array,
    pieces,
    offsets_to_row_indices,
    split_words,
)
from tallyhouse.llm.pivots import find_spanning_edges
from tallyhouse.llm.text import (
    DOCUMENT_KEY,
    select_keyed_rows,
    select_keyed_texts,
    select_document_keys,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import keep_first_by_key
from tallyhouse.storage.scratch import materialize_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in the
    connected component, and is null only if all its ids are. Null and blank texts have fingerprint zero and are
    linked like any other; long texts are not truncated. Tied bit votes resolve to 0. Rows that share an id are
    clustered by their own texts. Other columns are ignored, and empty input gives an empty result.
    """
    members = materialize_table(_assign_components(docs, shingle_words, max_distance))
    component_ids = summarise(members, ["group"], component_id=F.min("doc_id"))
    return join_dimension(members, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component found by ``find_near_duplicates``.

    Content hashes break ties between rows with the same id, so the result is deterministic. Null and blank texts
    fall in one component. All columns pass through unchanged, and empty input gives an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    retained_keys = select_document_keys(
        keep_first_by_key(members, "group", [asc_nulls_last("doc_id"), "text_hash"])
    )
    # Duplicate rows are dropped before the shuffle and the join reuses the partitioning, so texts are shuffled once.
    deduplicated = keep_first_by_key(
        select_keyed_rows(docs), "key", [xxhash64(col("row").cast("string"))]
    )
    return deduplicated.join(retained_keys, "key", "left_semi").select("row.*")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY`` and SimHash ``fingerprint``.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, including duplicates. A shingle
    is ``shingle_words`` consecutive words, or all words of a shorter text, ASCII-lowercased and joined by spaces.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_keyed_texts(docs).mapInArrow(
        fingerprint_fn, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Fingerprint each row and set ``group`` to its component's representative fingerprint.

    Duplicate fingerprints are searched only once.
    """
    fingerprints = materialize_table(compute_fingerprints(docs, shingle_words))
    labels = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return join_dimension(fingerprints, labels, "fingerprint", "left").select(
        *fingerprints.columns, coalesce("label", "fingerprint").alias("group")
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        rows, hashes = _hash_shingles(batch["text"], shingle_words)
        yield batch.select(DOCUMENT_KEY).append_column(
            "fingerprint", pa.array(_majority_vote_bits(rows, hashes, len(batch)))
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle."""
    words, offsets = split_words(pc.ascii_lower(texts))
    rows = offsets_to_row_indices(offsets)
    word_counts = np.diff(offsets)
    space = pa.scalar(" ", words.type)
    num_shingles = max(len(words) - shingle_words + 1, 0)
    shingles = pc.binary_join_element_wise(
        *[words[shift : shift + num_shingles] for shift in range(shingle_words)], space
    )
    within_text = rows[:num_shingles] == rows[shingle_words - 1 :]
    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < shingle_words))
    short_texts = pc.binary_join(to_list_array(words, offsets).take(short_rows), space)
    return (
        np.concatenate([rows[:num_shingles][within_text], short_rows]),
        np.concatenate(
            [hash_strings(shingles)[within_text], hash_strings(short_texts)]
        ),
    )


def _majority_vote_bits(
    rows: np.ndarray, hashes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the bitwise majority of each row's hashes, counting set bits from one histogram per byte position."""
    bin_offsets = rows * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=num_texts * 256).reshape(
            num_texts, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(votes) > np.bincount(rows, minlength=num_texts)[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
