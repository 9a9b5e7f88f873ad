"""WARC record serialization (ISO 28500) and a parser that recovers from corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import BinaryIO, NamedTuple

# Spark values must be under 2 GiB. These limits also stop a corrupt length or decompression bomb from exhausting memory.
MAX_RECORD_BYTES = 1 << 30
MAX_HEADER_BYTES = 16 << 20

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, [_GZIP_MAGIC, *_VERSION_LINES]))
)
_HEADER_FIELD_PATTERN = re.compile(r"([^\s:]+):[ \t]*(.*)", re.DOTALL)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_READ_BUFFER_BYTES = 8 << 10


class Record(NamedTuple):
    """A validated record and its byte range in the archive. The keys of ``headers`` are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the reason validation failed at its start."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers whose value is None and adding the block's digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [_VERSION_LINES[-1], header_text.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]
    )


def compress_gzip_member(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, _GZIP_WBITS)


def recover_records(archive: BinaryIO) -> Iterator[Record | Gap]:
    """Yield all valid records and gaps in an uncompressed or gzipped archive, keeping one member in memory at a time.

    A valid record has a version line, well-formed headers with the required fields, the declared length, the trailing
    CRLFs and a matching block digest. A gzip member must also pass its own checksum. After a failure, scanning resumes
    at the next byte, so an incorrect length never causes later records to be skipped. A valid record embedded in a
    corrupt record's payload is indistinguishable from a top-level record.
    """
    size = archive.seek(0, 2)
    offset, gap = 0, None
    while offset < size:
        try:
            records, end = _read_records_at(archive, offset, size)
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_start(archive, offset + 1, size)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from records
        offset, gap = end, None
    if gap:
        yield gap._replace(length=size - gap.offset)


def _read_range(source: BinaryIO, offset: int, length: int) -> bytes:
    source.seek(offset)
    return source.read(length)


def _find_next_start(archive: BinaryIO, offset: int, size: int) -> int:
    """Return the offset of the next candidate gzip member or version line, or ``size`` if there is none."""
    for start in range(offset, size, _READ_BUFFER_BYTES):
        if match := _RECORD_START_PATTERN.search(
            _read_range(archive, start, _READ_BUFFER_BYTES + len(_VERSION_LINES[0]))
        ):
            return start + match.start()
    return size


def _read_records_at(
    archive: BinaryIO, offset: int, size: int
) -> tuple[list[Record], int]:
    """Read the uncompressed record or gzip member at ``offset``. Return the parsed records and the end offset."""
    if _read_range(archive, offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        record = _parse_record(archive, offset, size)
        return [record], offset + record.length
    content, end = _inflate(archive, offset)
    records = []
    position = 0
    member = BytesIO(content)
    while position < len(content):
        record = _parse_record(member, position, len(content))
        position += record.length
        records.append(record._replace(offset=offset, length=end - offset))
    return records, end


def _inflate(archive: BinaryIO, offset: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    remaining_bytes = MAX_RECORD_BYTES + 1
    archive.seek(offset)
    while not decompressor.eof:
        if not (data := archive.read(_READ_BUFFER_BYTES)):
            raise _CorruptRecordError("gzip member cut short")
        offset += len(data)
        try:
            chunks.append(decompressor.decompress(data, remaining_bytes))
        except zlib.error:
            raise _CorruptRecordError("gzip member corrupt") from None
        if not (remaining_bytes := remaining_bytes - len(chunks[-1])):
            raise _CorruptRecordError("gzip member too large")
    return b"".join(chunks), offset - len(decompressor.unused_data)


def _parse_record(source: BinaryIO, offset: int, size: int) -> Record:
    buffer = _read_range(source, offset, _READ_BUFFER_BYTES)
    if not buffer.startswith(_VERSION_LINES):
        raise _CorruptRecordError("no version line")
    while (header_end := buffer.find(_DOUBLE_CRLF)) < 0:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := source.read(len(buffer))):
            raise _CorruptRecordError("headers without end")
        buffer += chunk
    headers = _parse_headers(
        buffer[len(_VERSION_LINES[0]) : header_end].decode(errors="replace")
    )
    block_start = offset + header_end + len(_DOUBLE_CRLF)
    length = int(headers["content-length"])
    record_end = block_start + length + len(_DOUBLE_CRLF)
    if record_end > size:
        raise _CorruptRecordError("record cut short")
    if _read_range(source, block_start + length, len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
        raise _CorruptRecordError("wrong content length")
    if length > MAX_RECORD_BYTES:
        raise _CorruptRecordError("record too large")
    block = _read_range(source, block_start, length)
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    return Record(offset, record_end - offset, headers, block)


def _parse_headers(text: str) -> dict[str, str]:
    """Parse and validate header fields, keeping the first value of a duplicate field.

    A duplicate required field is rejected, as it means a truncated record runs into the next one.
    """
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", text).split("\r\n"):
        if not (match := _HEADER_FIELD_PATTERN.match(line)):
            raise _CorruptRecordError("malformed header")
        name = match[1].lower()
        if name in headers and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("malformed header")
        headers.setdefault(name, match[2].rstrip(" \t"))
    if not all(name in headers for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("missing header")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("wrong content length")
    return headers


def _matches_digest(block: bytes, label: str) -> bool:
    """Verify a block against a base32 or hex digest. A missing digest or unknown algorithm passes the check."""
    algorithm, _, expected = label.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
