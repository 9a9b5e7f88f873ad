"""Binary shards of token ids, compressed with a single Huffman code built from corpus-wide token frequencies.

Each shard is self-contained. All integers are little-endian::

    shard   "THUF", version (1), vocabulary size, tokens per block, size of lengths: u32 each; lengths; frames
    lengths the code length of every token id, one byte each, compressed with zlib
    frame   document count, checkpoint count, data size in bytes: u64 each; CRC-32 of the rest: u32;
            one entry per document; the checkpoints, i64 each; the data
    entry   doc_id, n_tokens, data size in bytes: i64 each; null flag for doc_id: u8

See ``huffman.EncodedDocuments`` for the data and checkpoint format. Documents are encoded before they are sorted, so
they are shuffled only once, as compressed bytes.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from tallyhouse.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    sizes_to_offsets,
    pieces,
)
from tallyhouse.llm.huffman import Codebook, EncodedDocuments, compute_code_lengths
from tallyhouse.llm.task_files import (
    MANIFEST_SCHEMA,
    commit_manifest,
    resolve_new_output_dir,
    open_file,
    read_manifest,
    write_files,
)
from tallyhouse.llm.tokenizing import Vocabulary, tokenize
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.ordered import SLICE_COLUMN, RangeSlices, scan, sum_before
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize_table

MAGIC, VERSION = b"THUF", 1

_SHARD_HEADER_FORMAT = "<4sIIII"
_FRAME_HEADER_FORMAT = "<QQQI"
_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<i8"), ("bytes", "<i8"), ("null_id", "?")]
)
_SORT_COLUMNS = ("doc_id", "text_hash", "serial")


def write_shards(
    docs_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    max_bits: int = 20,
    block_ids: int = 512,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each full text, append the end-of-document id, and write shards to a new directory in ``doc_id`` order.

    A null or empty text produces only the end-of-document id. Every row is written: null ``doc_id`` values sort first,
    and ties are broken by text hash. Other columns are ignored. Empty input produces no shards.
    """
    output_dir = resolve_new_output_dir(docs_df.sparkSession, path)
    tokens_df = tokenize(docs_df, vocabulary).withColumn(
        "serial", monotonically_increasing_id()
    )
    tokens_df = materialize_table(tokens_df, compression="zstd")
    code_lengths = compute_code_lengths(_count_ids(tokens_df, vocabulary), max_bits)
    encoded_df = tokens_df.mapInArrow(
        partial(
            _encode_batches,
            dtype=vocabulary.dtype,
            lengths=code_lengths,
            block_ids=block_ids,
        ),
        "doc_id bigint, text_hash bigint, serial bigint, n_tokens bigint, checkpoints array<bigint>, data binary",
    )
    slices = RangeSlices(tokens_df, [], _SORT_COLUMNS)
    sorted_df = (
        slices.label(encoded_df)
        .repartitionById(len(slices) + 1, SLICE_COLUMN)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    compressed_lengths = zlib.compress(code_lengths)
    header = (
        struct.pack(
            _SHARD_HEADER_FORMAT,
            MAGIC,
            VERSION,
            len(code_lengths),
            block_ids,
            len(compressed_lengths),
        )
        + compressed_lengths
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return write_files(
            output_dir,
            ".huf",
            map(_serialize_frame, pieces(batches, "data")),
            shard_bytes,
            header,
        )

    commit_manifest(sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA), path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a shard directory as one row per document: doc_id, ``start`` (global token offset), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt or truncated shard fails the job.
    """
    shards_df = scan(
        read_manifest(spark, path), [], ["name"], start=sum_before(col("items"))
    )
    repartitioned_df = shards_df.select("uri", "start", "items").repartition(
        get_shuffle_partitions(spark)
    )
    return repartitioned_df.mapInArrow(
        _read_batches, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_frames(shard: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Decode an open shard frame by frame, yielding document ids, token ids and per-document token offsets."""
    magic, version, _, block_ids, size = _unpack_header(
        _SHARD_HEADER_FORMAT, shard.read(struct.calcsize(_SHARD_HEADER_FORMAT))
    )
    if (magic, version) != (MAGIC, VERSION):
        raise ValueError("not a token shard of a known version")
    codebook = Codebook(
        np.frombuffer(zlib.decompress(shard.read(size)), np.uint8), block_ids
    )
    while header := shard.read(struct.calcsize(_FRAME_HEADER_FORMAT)):
        num_documents, num_blocks, size, checksum = _unpack_header(
            _FRAME_HEADER_FORMAT, header
        )
        body = shard.read(num_documents * _ENTRY_DTYPE.itemsize + 8 * num_blocks + size)
        if zlib.crc32(body) != checksum:
            raise ValueError("a frame of the shard is damaged")
        entries = np.frombuffer(body, _ENTRY_DTYPE, num_documents)
        checkpoints = np.frombuffer(body, "<i8", num_blocks, entries.nbytes)
        data = np.frombuffer(body, np.uint8, size, entries.nbytes + checkpoints.nbytes)
        offsets = sizes_to_offsets(entries["n_tokens"])
        token_ids = codebook.decode(
            EncodedDocuments(data, sizes_to_offsets(entries["bytes"]), checkpoints),
            offsets,
        )
        yield pa.array(
            entries["doc_id"].copy(), mask=entries["null_id"].copy()
        ), token_ids, offsets


def _unpack_header(header_format: str, header: bytes) -> tuple:
    if len(header) != struct.calcsize(header_format):
        raise ValueError("the shard is cut short")
    return struct.unpack(header_format, header)


def _count_ids(tokens_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count occurrences of each token id. Each task emits, and the driver collects, at most one row per id."""
    count_partition = partial(
        _count_batches, dtype=vocabulary.dtype, size=vocabulary.size
    )
    totals = summarise(
        tokens_df.select("ids").mapInArrow(count_partition, "id bigint, n bigint"),
        ["id"],
        n=F.sum("n"),
    ).toArrow()
    counts = np.zeros(vocabulary.size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_batches(
    batches: Iterable[pa.RecordBatch], dtype: str, size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in pieces(batches, "ids"):
        counts += np.bincount(from_binary_array(batch["ids"], dtype)[0], minlength=size)
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _encode_batches(
    batches: Iterable[pa.RecordBatch], dtype: str, lengths: np.ndarray, block_ids: int
) -> Iterator[pa.RecordBatch]:
    codebook = Codebook(lengths, block_ids)
    # Small chunks keep the encoder's working arrays in the CPU cache.
    for batch in pieces(batches, "ids", 1 << 19):
        token_ids, offsets = from_binary_array(batch["ids"], dtype)
        encoded = codebook.encode(token_ids, offsets)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _SORT_COLUMNS},
                "n_tokens": np.diff(offsets),
                "checkpoints": to_list_array(
                    encoded.checkpoints, codebook.block_offsets(offsets)
                ),
                "data": to_binary_array(encoded.data, encoded.byte_offsets),
            }
        )


def _serialize_frame(batch: pa.RecordBatch) -> tuple[bytes, int]:
    """Serialize a batch of encoded documents as one frame. Return its bytes and token count."""
    data, byte_offsets = from_binary_array(batch["data"], np.uint8)
    checkpoints = batch["checkpoints"].flatten().to_numpy().astype("<i8")
    entries = np.empty(len(batch), _ENTRY_DTYPE)
    entries["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    entries["null_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = batch["n_tokens"].to_numpy()
    entries["bytes"] = np.diff(byte_offsets)
    body = b"".join([entries.tobytes(), checkpoints.tobytes(), data])
    header = struct.pack(
        _FRAME_HEADER_FORMAT,
        len(entries),
        len(checkpoints),
        len(data),
        zlib.crc32(body),
    )
    return header + body, int(entries["n_tokens"].sum())


def _read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        start = manifest_row["start"]
        with open_file(manifest_row["uri"]) as shard:
            for doc_ids, token_ids, offsets in read_frames(shard):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            token_ids.astype("<u4", copy=False), offsets
                        ),
                    }
                )
                start += offsets[-1]
        if start != manifest_row["start"] + manifest_row["items"]:
            raise ValueError(
                f"{manifest_row['uri']} does not hold the number of ids that the manifest lists"
            )
