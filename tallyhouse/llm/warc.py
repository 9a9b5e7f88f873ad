"""Write pages to WARC archives with payload deduplication, and read archives back into rows, tolerating corruption."""

import datetime
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import MAX_CHUNK_BYTES, pieces
from tallyhouse.llm.task_files import (
    MANIFEST_SCHEMA,
    commit_manifest,
    resolve_new_output_dir,
    open_file,
    read_manifest,
    write_files,
)
from tallyhouse.llm.text import sanitize_text
from tallyhouse.llm.warc_records import (
    Gap,
    Record,
    compress_gzip_member,
    serialize_record,
    recover_records,
    format_sha1_digest,
)
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize_table

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GAP_COLUMNS = ("archive", "offset", "length", "gap_reason")
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "gap_reason": pa.string(),
        "after_gap": pa.bool_(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
    gzip_level: int | None = 4,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new directory. Return the manifest, with each archive's ``uri``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record and
    the others get revisit records. Null ids sort last, the URL breaks ties, and duplicate rows produce identical records.
    Null html is treated as empty, and long html is not truncated. A missing URL is written as ``about:blank``, and spaces
    and control characters in URLs are percent-encoded. Other columns are ignored, and empty input produces no archives.

    Each record is its own gzip member, unless ``gzip_level`` is None. Page ids are stored in extension headers.
    """
    output_dir = resolve_new_output_dir(pages_df.sparkSession, path)
    hashed_df = pages_df.select(
        col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("body"),
    ).withColumn("content", unhex(sha2("body", 256)))
    capture_key = struct(col("page_id").isNull().alias("nameless"), "page_id", "url")
    payload_counts_df = summarise(
        hashed_df.where(length("body") >= min_revisit_bytes),
        ["content"],
        first=F.min(capture_key),
        copies=count("*"),
    )
    # Materialize only duplicated payloads so the join sees their actual size and shuffles pages only if there are many.
    originals_df = materialize_table(
        payload_counts_df.where(col("copies") > 1).drop("copies")
    )
    records_df = join_dimension(hashed_df, originals_df, "content", "left").select(
        "page_id",
        "url",
        "content",
        "body",
        when(col("first") != capture_key, col("first")).alias("original"),
    )
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_batches,
        folder=output_dir,
        date=date,
        gzip_level=gzip_level,
        archive_bytes=archive_bytes,
    )
    commit_manifest(
        records_df.sortWithinPartitions("page_id", "url", "content").mapInArrow(
            write_partition, MANIFEST_SCHEMA
        ),
        path,
    )
    return read_manifest(pages_df.sparkSession, path)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``uri`` of every archive in a directory or glob, including third-party archives. No content is read."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files_df.select(col("_metadata.file_path").alias("uri"))


def scan_archives(archives_df: DataFrame) -> DataFrame:
    """Return one row per valid record or gap (corrupt byte range) in the archives listed in the ``uri`` column.

    All rows have an ``archive``, byte ``offset`` and ``length``; only gaps have a ``gap_reason``.
    ``after_gap`` flags the records that a reader would miss by stopping at the first corruption. A revisit has the
    digest and size of the full payload, but an empty ``payload``. Archives are streamed, so they can be any size.
    """
    repartitioned_df = archives_df.select("uri").repartition(
        get_shuffle_partitions(archives_df.sparkSession)
    )
    return repartitioned_df.mapInArrow(_scan_batches, from_arrow_schema(_ENTRY_SCHEMA))


def recover_archives(archives_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the recovered records and the log of quarantined gaps to a new directory in one pass, and return both."""
    entries_df = scan_archives(archives_df)
    entries_df = entries_df.withColumn(
        "kind", when(col("gap_reason").isNull(), "records").otherwise("gaps")
    )
    entries_df.write.partitionBy("kind").parquet(path)
    stored_df = archives_df.sparkSession.read.schema(entries_df.schema).parquet(path)
    records_df = stored_df.where(col("kind") == "records").drop("kind", "gap_reason")
    return records_df, stored_df.where(col("kind") == "gaps").select(*_GAP_COLUMNS)


def _write_batches(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    gzip_level: int | None,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_page_record(page, date)
        for batch in pieces(batches, "body")
        for page in batch.to_pylist()
    )
    if gzip_level is None:
        return write_files(
            folder, ".warc", ((record, 1) for record in records), archive_bytes
        )
    return write_files(
        folder,
        ".warc.gz",
        ((compress_gzip_member(record, gzip_level), 1) for record in records),
        archive_bytes,
    )


def _build_page_record(page: dict, date: str) -> bytes:
    body, original = page["body"], page["original"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(body),
        "Content-Type": "application/http; msgtype=response",
        "X-Page-ID": page["page_id"],
    }
    if not original:
        return serialize_record(headers, _HTTP_HEADER_TEMPLATE % len(body) + body)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, page["content"], date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "X-Refers-To-Page-ID": original["page_id"],
        "X-Payload-Length": len(body),
    }
    return serialize_record(
        headers | revisit_headers, _HTTP_HEADER_TEMPLATE % len(body)
    )


def _make_record_id(page: dict, content_hash: bytes, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference its response record without a lookup."""
    capture_key = f"{date} {page['page_id']} {content_hash.hex()} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _encode_target_uri(url: str) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)
        or "about:blank"
    )


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        after_gap = False
        with io.BufferedReader(open_file(uri), 1 << 20) as archive:
            for entry in recover_records(archive):
                if isinstance(entry, Gap):
                    after_gap, fields = True, {"gap_reason": entry.reason}
                else:
                    fields = {"after_gap": after_gap, **_extract_record_fields(entry)}
                rows.append(
                    {
                        "archive": uri,
                        "offset": entry.offset,
                        "length": entry.length,
                        **fields,
                    }
                )
                if (
                    buffered_bytes := buffered_bytes
                    + entry.length
                    + len(fields.get("payload", b""))
                ) >= MAX_CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _extract_record_fields(record: Record) -> dict:
    get_header = record.headers.get
    is_http = get_header("content-type", "").lower().startswith("application/http")
    payload = (
        re.split(rb"\r?\n\r?\n|\Z", record.block, maxsplit=1)[1]
        if is_http
        else record.block
    )
    is_revisit = get_header("warc-type") == REVISIT
    return {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "page_id": _parse_int64(get_header("x-page-id", "")),
        "refers_to_record": get_header("warc-refers-to"),
        "refers_to": _parse_int64(get_header("x-refers-to-page-id", "")),
        "payload_digest": (
            get_header("warc-payload-digest")
            if is_revisit
            else format_sha1_digest(payload)
        ),
        "payload_bytes": (
            _parse_int64(get_header("x-payload-length", ""))
            if is_revisit
            else len(payload)
        ),
        "payload": payload,
    }


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )
