"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, 2002).

A *seed* is the hash of the words selected by a mask at a given position. Benchmark and document seeds are joined,
and each hit is verified by comparing the surrounding words. For any placement of substitutions within a window, at
least one mask avoids them all, so the search has the same recall as an all-pairs window comparison.

A Bloom filter of benchmark seeds drops nearly all seeds from clean text before the shuffle. The filter size is
capped; an oversized benchmark only increases the number of false positives that reach the join.

A seed from a prefix shared by many items is a skewed join key: every document containing the prefix would be paired
with all of those items. Windows around skewed seeds are instead joined on whole-window hashes, one for each mask
within the substitution limit.
"""

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    getbit,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    normalize_words,
    byte_lengths,
    hash_strings,
    to_list_array,
    sizes_to_offsets,
    pieces,
    split_words,
)
from tallyhouse.llm.text import (
    DOCUMENT_KEY,
    select_keyed_rows,
    select_keyed_texts,
    select_document_keys,
    sanitize_text,
)
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.storage.scratch import materialize_table

# Seeds with more distinct benchmark contexts than this are treated as skewed. Affects the query plan, not the results.
CROWDED_CONTEXTS = 64

FILTER_BITS_PER_SEED = 32
MIN_FILTER_BITS = 1 << 22
MAX_FILTER_BITS = 1 << 28
FILTER_PROBES = 6

_SEED_SCHEMA = (
    "seed bigint, context array<int>, context_start bigint, text_words bigint"
)
_PADDING_HASH = 0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SeedSearchConfig:
    """Parameters for the spaced seed search.

    An overlap is ``window`` consecutive words that match a benchmark item with at most ``substitutions`` mismatches.
    In a mask, ``1`` selects a word and ``0`` ignores it. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self):
        if not all(0 < len(mask) <= self.window <= 31 for mask in self.masks):
            raise ValueError(
                "the window must be as long as any mask, and at most 31 words"
            )
        placements = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            substitution_mask = sum(1 << pos for pos in positions)
            if all(placement & substitution_mask for placement in placements):
                raise ValueError("the masks cannot find every overlap")

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SeedSearchConfig = SeedSearchConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag for each row of ``docs``, including duplicates.

    ``n_overlaps`` counts the document's rows in ``find_overlaps``. The minimum ``item_id`` and the overall span
    [``first_word``, ``end_word``) are null for clean documents. Null and empty texts are clean, and long texts are
    not truncated. Extra columns are ignored, and empty input returns an empty result.
    """
    overlap_stats = summarise(
        find_overlaps(docs, benchmark, search),
        DOCUMENT_KEY,
        n_overlaps=count("*"),
        item_id=F.min("item_id"),
        first_word=F.min("first_word"),
        end_word=F.max("end_word"),
    )
    joined = join_dimension(
        select_keyed_texts(docs).drop("text"),
        overlap_stats,
        DOCUMENT_KEY,
        "left",
        match_nulls=True,
    )
    return joined.select(
        "doc_id",
        col("n_overlaps").isNotNull().alias("contaminated"),
        coalesce("n_overlaps", lit(0)).alias("n_overlaps"),
        "item_id",
        "first_word",
        "end_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SeedSearchConfig = SeedSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``find_overlaps``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. All columns pass through
    unchanged, and empty input returns an empty result.
    """
    contaminated_keys = materialize_table(
        select_document_keys(find_overlaps(docs, benchmark, search)).distinct()
    )
    return join_dimension(
        select_keyed_rows(docs), contaminated_keys, "key", "left_anti"
    ).select("row.*")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, search: SeedSearchConfig = SeedSearchConfig()
) -> DataFrame:
    """Return every document window that overlaps the ``text`` of a benchmark item.

    Each row has the ``DOCUMENT_KEY``, the zero-based span [``first_word``, ``end_word``), and the minimum ``item_id``
    and minimum ``substitutions`` across matching items. Words are lowercased, stripped of surrounding punctuation
    and compared by 31-bit hash; punctuation-only tokens are dropped. Items shorter than the window must match exactly
    and in full. Items shorter than every mask are skipped because a match could be coincidental.

    Null texts, blank texts and an empty benchmark produce no overlaps. Duplicate rows are reported once, and rows
    with null or duplicate ids are distinguished by their text. Extra columns are ignored.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    item_seeds = items.mapInArrow(
        partial(_extract_seed_batches, search=search), f"item_id bigint, {_SEED_SCHEMA}"
    )
    # Deduplicate contexts shared by multiple items so each is joined only once.
    dedup_keys = [
        "seed",
        col("context").alias("expected"),
        least("text_words", lit(search.window)).alias("size"),
    ]
    seed_index = materialize_table(
        summarise(item_seeds, dedup_keys, item_id=F.min("item_id"))
    )
    extract_seeds = partial(
        _extract_seed_batches,
        search=search,
        bloom=docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(seed_index)),
    )
    candidates = select_keyed_texts(docs).mapInArrow(
        extract_seeds, f"doc_id bigint, text_hash bigint, {_SEED_SCHEMA}"
    )
    return summarise(
        _match_candidates(candidates, seed_index, search),
        [*DOCUMENT_KEY, "first_word", "end_word"],
        item_id=F.min("item_id"),
        substitutions=F.min("substitutions"),
    )


def _match_candidates(
    candidates: DataFrame, seed_index: DataFrame, search: SeedSearchConfig
) -> DataFrame:
    """Return the matching windows around candidate seeds. The result may contain duplicates."""
    seed_stats = summarise(
        seed_index, ["seed"], contexts=count("*"), sizes=collect_set("size")
    )
    skewed_seeds = seed_stats.filter(col("contexts") > CROWDED_CONTEXTS)
    if skewed_seeds.isEmpty():
        return _verify_hits(join_dimension(candidates, seed_index, "seed"), search)
    candidates = materialize_table(candidates)
    doc_windows = join_dimension(candidates, skewed_seeds, "seed").withColumn(
        "size", explode("sizes")
    )
    doc_windows = (
        _extract_windows(doc_windows, "context", search)
        .select(*DOCUMENT_KEY, *_window_bounds(), "words")
        .distinct()
    )
    item_windows = _extract_windows(
        join_dimension(seed_index, skewed_seeds, "seed", "left_semi"),
        "expected",
        search,
    )
    item_windows = summarise(
        _hash_masked_windows(item_windows, search), ["masked"], item_id=F.min("item_id")
    )
    return union_all(
        _verify_hits(
            join_dimension(
                candidates,
                join_dimension(seed_index, skewed_seeds, "seed", "left_anti"),
                "seed",
            ),
            search,
        ),
        join_dimension(
            _hash_masked_windows(doc_windows, search), item_windows, "masked"
        ),
    )


def _window_bounds() -> list[Column]:
    first_word = col("context_start") + col("shift")
    return [
        first_word.alias("first_word"),
        (first_word + col("size")).alias("end_word"),
    ]


def _extract_windows(
    seeds: DataFrame, context: str, search: SeedSearchConfig
) -> DataFrame:
    """Explode each seed's context into windows of ``words``, dropping any that cross a text boundary."""
    shifted = seeds.withColumn(
        "shift", explode(sequence(lit(0), size(context) - search.window))
    )
    words = F.slice(context, col("shift") + 1, col("size").cast("int"))
    return shifted.withColumn("words", words).filter(
        ~array_contains("words", _PADDING_HASH)
    )


def _hash_masked_windows(windows: DataFrame, search: SeedSearchConfig) -> DataFrame:
    """Hash each window under every mask that ignores up to ``substitutions`` words. Equal hashes indicate an overlap."""
    position_sets = [
        positions
        for n in range(search.substitutions + 1)
        for positions in combinations(range(search.window), n)
    ]
    masks = lit([sum(1 << pos for pos in positions) for positions in position_sets])
    ignore_mask = explode(
        when(size("words") == search.window, masks).otherwise(lit([0]))
    )
    masked_words = transform(
        "words", lambda word, pos: word * (1 - getbit("ignored", pos))
    )
    hash_columns = {
        "masked": xxhash64(masked_words),
        "substitutions": bit_count("ignored"),
    }
    return (
        windows.withColumn("ignored", ignore_mask)
        .withColumns(hash_columns)
        .drop("words", "ignored")
    )


def _verify_hits(hits: DataFrame, search: SeedSearchConfig) -> DataFrame:
    """Compare each hit's two contexts using bitmasks and keep the windows within the substitution limit."""

    def build_bitmask(predicate) -> Column:
        bits = [
            when(predicate(get("context", pos), get("expected", pos)), 1 << pos)
            .otherwise(0)
            .cast("bigint")
            for pos in range(search.window + search.reach)
        ]
        return reduce(operator.add, bits)

    compared = hits.select(
        *DOCUMENT_KEY,
        "item_id",
        "context_start",
        col("size").cast("int"),
        build_bitmask(operator.ne).alias("differing"),
        build_bitmask(
            lambda doc_word, item_word: (doc_word == _PADDING_HASH)
            | (item_word == _PADDING_HASH)
        ).alias("outside"),
        (size("context") - search.window).alias("last_shift"),
    )
    window_mask = expr("shiftleft(shiftleft(1L, size) - 1, shift)")
    substitutions = bit_count(window_mask.bitwiseAND(col("differing")))
    max_substitutions = when(
        col("size") == search.window, search.substitutions
    ).otherwise(0)
    return (
        compared.withColumn("shift", explode(sequence(lit(0), "last_shift")))
        .filter(
            (window_mask.bitwiseAND(col("outside")) == 0)
            & (substitutions <= max_substitutions)
        )
        .select(
            *DOCUMENT_KEY,
            *_window_bounds(),
            "item_id",
            substitutions.alias("substitutions"),
        )
    )


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    """Build the Bloom filter in Spark and return its bytes. Collects at most ``MAX_FILTER_BITS / 64`` rows."""
    num_bits = min(
        max(
            1 << (FILTER_BITS_PER_SEED * seed_index.count()).bit_length(),
            MIN_FILTER_BITS,
        ),
        MAX_FILTER_BITS,
    )
    first_bit = col("seed").bitwiseAND(num_bits - 1)
    stride = shiftrightunsigned("seed", 32)
    probes = [
        (first_bit + stride * probe).bitwiseAND(num_bits - 1)
        for probe in range(FILTER_PROBES)
    ]
    set_bits = seed_index.select(explode(array(*probes)).alias("bit"))
    slot_value = bit_or(expr("shiftleft(1L, int(bit % 64))"))
    nonzero_slots = summarise(
        set_bits, [shiftright("bit", 6).alias("slot")], value=slot_value
    ).toArrow()
    slots = np.zeros(num_bits // 64, "<i8")
    slots[nonzero_slots["slot"].to_numpy()] = nonzero_slots["value"].to_numpy()
    return slots.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of seeds that may be in the Bloom filter."""

    def is_set(probes: np.ndarray) -> np.ndarray:
        bits = probes.view(np.int64) & (8 * len(bloom) - 1)
        return (bloom[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1).view(bool)

    positions = np.flatnonzero(is_set(seeds))
    for probe in range(1, FILTER_PROBES):
        remaining = seeds[positions]
        positions = positions[is_set(remaining + (remaining >> 32) * probe)]
    return positions


def _extract_seed_batches(
    batches: Iterable[pa.RecordBatch],
    search: SeedSearchConfig,
    bloom: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per seed, with the non-text input columns and a context spanning all windows that contain it."""
    for batch in pieces(batches, "text"):
        word_hashes, offsets = _hash_words(batch["text"])
        for mask_index, mask in enumerate(search.masks):
            seeds = np.full(
                max(len(word_hashes) - len(mask) + 1, 0), mask_index, np.uint64
            )
            for pos in (pos for pos, bit in enumerate(mask) if bit == "1"):
                seeds *= _HASH_MULTIPLIER
                seeds += word_hashes[pos : pos + len(seeds)]
            starts = (
                _probe_bloom_filter(seeds, bloom.value)
                if bloom
                else np.arange(len(seeds))
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + len(mask) <= offsets[rows + 1]
            starts, rows = starts[in_bounds], rows[in_bounds]
            context_indices = starts[:, None] + np.arange(
                len(mask) - search.window, search.window
            )
            context = (
                word_hashes.take(context_indices, mode="clip").astype(np.int32) | 1
            )
            context[
                (context_indices < offsets[rows, None])
                | (context_indices >= offsets[rows + 1, None])
            ] = _PADDING_HASH
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(rows)
                        for name in batch.column_names
                        if name != "text"
                    },
                    "seed": seeds[starts].view(np.int64),
                    "context": to_list_array(
                        context.ravel(), np.arange(len(starts) + 1) * context.shape[1]
                    ),
                    "context_start": context_indices[:, 0] - offsets[rows],
                    "text_words": np.diff(offsets)[rows],
                }
            )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = normalize_words(encoded.dictionary)
    indices = encoded.indices.to_numpy()
    is_nonempty = (byte_lengths(vocabulary) > 0)[indices]
    return (
        hash_strings(vocabulary)[indices[is_nonempty]],
        sizes_to_offsets(is_nonempty)[offsets],
    )
