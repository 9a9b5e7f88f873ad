"""Canonical length-limited Huffman coding for token ids, vectorized over batches of documents."""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets, offsets_to_row_indices

# A code plus up to 7 leading or trailing bits must fit in 32 bits.
MAX_CODE_BITS = 24


class EncodedDocuments(NamedTuple):
    """Encoded documents packed into ``data``, most significant bit first, each padded to a byte boundary.

    Each document is split into blocks with a fixed number of ids. ``checkpoints`` holds the bit offset of each block
    relative to the start of its document.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Unused ids get length 0. If only one id is used, it gets length 1.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids in {max_bits} bits; the most allowed is {MAX_CODE_BITS}"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[ids_by_count], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))
    num_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaf_masks):
        num_leaves = is_leaf[:num_selected].sum()
        lengths[ids_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class Codebook:
    """Canonical Huffman codebook built from code lengths. Codes are assigned in (length, id) order."""

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = lengths
        self.block_ids = block_ids
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ranked = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._bits - lengths[self._ranked].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ranked] = sizes_to_offsets(self._spans)[:-1].astype(
            np.uint64
        ) << (64 - self._bits)
        self._table = None

    def block_offsets(self, offsets: np.ndarray) -> np.ndarray:
        """Convert per-document token offsets to offsets into the checkpoints array."""
        return sizes_to_offsets(-(-np.diff(offsets) // self.block_ids))

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedDocuments:
        """Encode one or more documents. Each must contain at least one id."""
        ids = ids.astype(np.intp)
        bit_widths = self.lengths[ids]
        if not bit_widths.all():
            raise ValueError("an id has no code")
        bit_widths[offsets[1:] - 1] += (
            -np.add.reduceat(bit_widths, offsets[:-1], dtype=np.uint8)
        ) & 7
        bit_offsets = sizes_to_offsets(bit_widths)
        # Merge codes that start in the same 32-bit word. Overflow bits carry into the next word.
        shifts = bit_offsets[:-1].astype(np.uint8) & 31
        word_starts = np.flatnonzero(np.concatenate([[True], shifts[1:] < shifts[:-1]]))
        merged = np.bitwise_or.reduceat(self._left_aligned[ids] >> shifts, word_starts)
        packed = np.zeros(len(merged) + 1, np.uint32)
        packed[:-1] = merged >> 32
        packed[1:] |= merged.astype(np.uint32)
        doc_indices, block_starts = self._blocks(offsets)
        checkpoints = bit_offsets[block_starts] - bit_offsets[offsets[doc_indices]]
        return EncodedDocuments(
            packed.astype(">u4").view(np.uint8)[: bit_offsets[-1] >> 3],
            bit_offsets[offsets] >> 3,
            checkpoints,
        )

    def decode(self, encoded: EncodedDocuments, offsets: np.ndarray) -> np.ndarray:
        """Decode documents back to token ids. ``offsets`` must match those passed to ``encode``."""
        doc_indices, block_starts = self._blocks(offsets)
        bit_offsets = 8 * encoded.byte_offsets[doc_indices] + encoded.checkpoints
        return self.decode_blocks(
            encoded.data, bit_offsets, np.diff(block_starts, append=offsets[-1])
        )

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets in ``data``. Each block can be decoded independently.

        Blocks advance in lockstep with one lookup each per step: the next bits index a table of (id, code length).
        """
        if self._table is None:
            self._table = np.repeat(
                (self._ranked << 5 | self.lengths[self._ranked]).astype(np.uint32),
                self._spans,
            )
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        lookahead = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        longest_first = np.argsort(-sizes, kind="stable")
        cursors = bit_offsets[longest_first]
        output_offsets = sizes_to_offsets(sizes)[longest_first]
        entries = np.empty(sizes.sum(), np.uint32)
        for step, num_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        ):
            cursors = cursors[:num_active]
            step_entries = self._table.take(
                (lookahead.take(cursors >> 3) << (cursors & 7) & 0xFFFFFFFF)
                >> (32 - self._bits)
            )
            entries[output_offsets[:num_active] + step] = step_entries
            cursors += step_entries & 31
        return entries >> 5

    def _blocks(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's document index and the index of its first token."""
        block_offsets = self.block_offsets(offsets)
        doc_indices = offsets_to_row_indices(block_offsets)
        return (
            doc_indices,
            offsets[doc_indices]
            + (np.arange(block_offsets[-1]) - block_offsets[doc_indices])
            * self.block_ids,
        )
