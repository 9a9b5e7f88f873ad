"""WARC round-trip and recovery tests. All pages and archive corruption are synthetic."""

import base64
import datetime
import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from tallyhouse.llm import warc_records
from tallyhouse.llm.queries import page_archives
from tallyhouse.llm.tables import read_corpus
from tallyhouse.llm.warc import (
    list_archives,
    recover_archives,
    scan_archives,
    write_archives,
)
from tallyhouse.llm.warc_records import (
    Gap,
    Record,
    compress_gzip_member,
    serialize_record,
    recover_records,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    make_table,
    with_conflicting_columns,
)
from tests.support import read_visible_files

BASE_TIMESTAMP = datetime.datetime(2025, 6, 20, 12, tzinfo=datetime.UTC)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def record(record_id, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2025-06-20T12:00:00Z",
    }
    return serialize_record(
        headers, generate_text(record_id).encode() if block is None else block
    )


def recover_and_validate_records(data):
    """Return the recovered record IDs and the gaps, asserting that records and gaps cover every byte."""
    entries = list(recover_records(io.BytesIO(data)))
    byte_ranges = list(
        dict.fromkeys((entry.offset, entry.offset + entry.length) for entry in entries)
    )
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(data),
    ]
    record_ids = [
        int(entry.headers["warc-record-id"][10:-1])
        for entry in entries
        if isinstance(entry, Record)
    ]
    return record_ids, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.fixture(params=["plain", "gzip"])
def parts(request):
    return [
        record(i) if request.param == "plain" else compress_gzip_member(record(i), 6)
        for i in range(4)
    ]


def test_truncation_at_any_offset_drops_only_that_record(parts):
    for truncated_length in range(1, len(parts[1])):
        record_ids, (gap,) = recover_and_validate_records(
            b"".join([parts[0], parts[1][:truncated_length], *parts[2:]])
        )
        assert record_ids == [0, 2, 3] and gap[:2] == (len(parts[0]), truncated_length)


def test_detects_bit_flip_in_block(parts):
    for offset in range(len(parts[2]) - 200, len(parts[2])):
        corrupted = bytearray(parts[2])
        corrupted[offset] ^= 1
        record_ids, (gap,) = recover_and_validate_records(
            b"".join([*parts[:2], corrupted, parts[3]])
        )
        assert record_ids == [0, 1, 3] and gap.length == len(corrupted)


def test_each_run_of_noise_with_false_record_markers_yields_one_gap(parts):
    for length in range(8150, 8200):
        noise = (b"WARC/1.0\r\n\x1f\x8b\x08" + random.Random(length).randbytes(length))[
            :length
        ]
        record_ids, gaps = recover_and_validate_records(
            noise + noise.join(parts) + noise
        )
        assert (
            record_ids == [0, 1, 2, 3] and [gap.length for gap in gaps] == [length] * 5
        )


def test_gap_reports_validation_failure_reason(monkeypatch):
    valid_record = record(1, b"abc")
    expected_reasons = {
        valid_record.replace(b"Length: 3", b"Length: 9"): "wrong content length",
        valid_record.replace(b"Length: 3", b"Length: -3"): "wrong content length",
        valid_record.replace(b"Length: 3", b"Length: 99999999999"): "record cut short",
        valid_record.replace(b"abc", b"abd"): "wrong block digest",
        valid_record.replace(b"WARC-Date", b"WARC-Dote"): "missing header",
        valid_record.replace(b"WARC-Type:", b"WARC-Type"): "malformed header",
        compress_gzip_member(b"not a record", 6): "no version line",
        compress_gzip_member(valid_record, 6)[:-5] + bytes(5): "gzip member corrupt",
        compress_gzip_member(bytes(10**6), 6): "gzip member too large",
    }
    monkeypatch.setattr(warc_records, "MAX_RECORD_BYTES", 10**5)
    for corrupted, reason in expected_reasons.items():
        assert recover_and_validate_records(corrupted + record(2)) == (
            [2],
            [Gap(0, len(corrupted), reason)],
        )


def test_valid_third_party_archives_have_no_gaps():
    folded_header_record = (
        record(2)
        .replace(b"1.1\r\n", b"1.0\r\nX-Note: a\r\n\tb\r\n")
        .replace(b"Content-Length", b"content-length")
    )
    assert recover_and_validate_records(b"") == ([], [])
    assert recover_and_validate_records(
        record(0, record(9)) + gzip.compress(record(1) + folded_header_record)
    ) == ([0, 1, 2], [])


@pytest.mark.parametrize("gzip_level", [4, None])
def test_edge_case_pages_round_trip(spark, out, gzip_level):
    htmls = [*EDGE_CASE_TEXTS[1:], "\r\n\r\n" + record(1).decode()]
    rows = [
        (number - 3, f"http://a.invalid/é {number}\r\nWARC-Type: x", html)
        for number, html in enumerate(htmls)
    ]
    records_df = scan_archives(
        write_archives(
            with_conflicting_columns(make_table(spark, "pages", rows)),
            out,
            gzip_level=gzip_level,
        )
    )
    expected = [
        (key, f"http://a.invalid/é%20{key + 3}%0D%0AWARC-Type:%20x", html.encode())
        for key, _, html in rows
    ]
    assert collect_multiset(records_df, "page_id", "url", "payload") == Counter(
        expected
    )
    assert collect_multiset(records_df, "record_type", "after_gap") == {
        ("response", False): len(rows)
    }


@pytest.mark.parametrize(("min_bytes", "empty_refers_to"), [(0, 8), (4, None)])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, out, min_bytes, empty_refers_to
):
    duplicates = [
        (page_id, f"http://a.invalid/{page_id}", "same")
        for page_id in range(500, 9, -1)
    ]
    rows = [
        *duplicates,
        duplicates[-1],
        (None, None, "same"),
        (9, None, None),
        (8, None, ""),
    ]
    records = scan_archives(
        write_archives(make_table(spark, "pages", rows), out, min_bytes)
    ).collect()
    refers_to = {8: None, 9: empty_refers_to, 10: None}
    expected = Counter(
        (page_id, len(html or ""), f"sha1:{digest(html)}", refers_to.get(page_id, 10))
        for page_id, _, html in rows
    )
    assert (
        Counter(
            (row.page_id, row.payload_bytes, row.payload_digest, row.refers_to)
            for row in records
        )
        == expected
    )
    response_page_ids = {
        row.record_id: row.page_id for row in records if row.record_type == "response"
    }
    assert all(
        response_page_ids.get(row.refers_to_record) == row.refers_to for row in records
    )
    assert all(
        (row.record_type, row.payload) == ("revisit", b"")
        for row in records
        if row.refers_to
    )


def test_archives_roll_over_and_are_deterministic(spark, tmp_path):
    pages_df = make_table(
        spark,
        "pages",
        [(page_id, None, generate_text(page_id)) for page_id in range(60)],
    )
    for name in "ab":
        write_archives(
            pages_df,
            str(tmp_path / name),
            captured_at=BASE_TIMESTAMP,
            archive_bytes=3000,
        )
    files = read_visible_files(tmp_path / "a" / "files")
    assert len(files) > 6 and files == read_visible_files(tmp_path / "b" / "files")
    assert (
        sum(gzip.decompress(data).count(b"WARC/1.1\r\n") for data in files.values())
        == 60
    )


def test_recovery_writes_records_and_gap_log(spark, tmp_path, out):
    archive_dir = tmp_path / "old crawl"
    archive_dir.mkdir()
    (archive_dir / "a.warc").write_bytes(record(0) + record(1)[:90] + record(2))
    (archive_dir / "b.warc.gz").write_bytes(compress_gzip_member(record(3), 1))
    records_df, gaps_df = recover_archives(list_archives(spark, str(archive_dir)), out)
    assert sorted(collect_multiset(records_df, "record_id", "after_gap")) == [
        (f"<urn:test:{n}>", n == 2) for n in (0, 2, 3)
    ]
    assert [
        (Path(gap.archive).name, gap.offset, gap.length) for gap in gaps_df.collect()
    ] == [("a.warc", len(record(0)), 90)]


def test_empty_input_yields_no_records(spark, tmp_path):
    archives = write_archives(make_table(spark, "pages", []), str(tmp_path / "none"))
    assert all(
        df.isEmpty() for df in recover_archives(archives, str(tmp_path / "read"))
    )


def test_page_archives_matches_python_reference_on_sample_data(spark, sample_dir):
    first_id_by_html, expected = {}, Counter()
    for page_id, _, html in (
        read_corpus(spark, sample_dir, "pages").orderBy("page_id").collect()
    ):
        type_and_ref = (
            ("response", None)
            if first_id_by_html.setdefault(html or "", page_id) == page_id
            else ("revisit", first_id_by_html[html or ""])
        )
        expected[page_id, len((html or "").encode()), digest(html), *type_and_ref] += 1
    assert collect_multiset(page_archives(spark, sample_dir)) == expected
