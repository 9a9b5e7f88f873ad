"""Split JSON arrays into raw elements on executors. This module must not import the rest of the package.

Splitting only locates the top-level commas. Validation is left to Spark's parser: if every element is a single
JSON value, the file is a valid array.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

CHUNK_BYTES = 4 << 20

# Spark cannot hold a larger value.
_MAX_ELEMENT_BYTES = 1 << 30
_WHITESPACE = b" \t\r\n"
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)


def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split (file, content) rows into (file, place, text) rows. Files with null content are streamed from storage."""
    for file_row in (row for batch in batches for row in batch.to_pylist()):
        position = 0
        with _open_input_stream(file_row["file"], file_row["content"]) as stream:
            for elements in split_array(stream, file_row["file"]):
                positions = np.arange(position, position := position + len(elements))
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file_row["file"], len(elements)),
                        "place": positions,
                        "text": elements,
                    }
                )


def split_array(
    stream, name: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield array elements as bytes, one chunk at a time. Only an incomplete element is buffered between chunks."""
    parse_error = ValueError(f"malformed JSON in {name}")
    buffer, is_first = b"", True
    while not buffer and (chunk := stream.read(chunk_bytes)):
        buffer = chunk.lstrip(_WHITESPACE)
    if not buffer.startswith(b"["):
        raise parse_error
    buffer = buffer[1:]
    while True:
        if len(end_offsets := _find_top_level_commas(buffer) + 1):
            offsets = pa.py_buffer(np.concatenate([[0], end_offsets]).astype(np.int32))
            with_commas = pa.Array.from_buffers(
                pa.binary(), len(end_offsets), [None, offsets, pa.py_buffer(buffer)]
            )
            yield pc.binary_slice(with_commas, 0, -1)
            buffer = buffer[end_offsets[-1] :]
            is_first = False
        if len(buffer) >= _MAX_ELEMENT_BYTES:
            raise parse_error
        if not (chunk := stream.read(max(chunk_bytes, len(buffer)))):
            break
        buffer += chunk
    if not (tail := buffer.strip(_WHITESPACE)).endswith(b"]"):
        raise parse_error
    if tail != b"]" or not is_first:
        yield pa.array([tail[:-1]], pa.binary())


def _find_top_level_commas(text: bytes) -> np.ndarray:
    """Return the positions of commas outside all strings and brackets."""
    byte_values = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    positions = np.flatnonzero(_IS_STRUCTURAL_BYTE[byte_values])
    tokens = byte_values[positions]
    is_unquoted = ~np.logical_xor.accumulate(tokens == ord('"'))
    depths = np.cumsum(_DEPTH_DELTA[tokens] * is_unquoted)
    return positions[is_unquoted & (depths == 0) & (tokens == ord(","))]


def _open_input_stream(uri: str, content: bytes | None) -> pa.NativeFile:
    codec = _CODECS.get(uri.rpartition(".")[2])
    if content is not None:
        return pa.input_stream(pa.py_buffer(content), codec)
    filesystem, path = FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="%/:@")
    )
    return filesystem.open_input_stream(path, codec)
