"""Test reading WARC archives with the library, a standard Zstandard reader and index lookups."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
import uuid

import pyarrow as pa
import pytest
import zstandard

from tests.llm.support import (
    SCHEMAS,
    write_corpus,
    sort_rows,
    generate_text,
    make_df,
    load_shared_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from weekboard.llm.queries import seekable_warc
from weekboard.llm.seekable import (
    CorruptArchiveError,
    SeekableZstdReader,
    encode_seekable_chunks,
)
from weekboard.llm.warc import WarcArchive
from weekboard.llm.warc_records import format_record, parse_record

# Synthetic test data, including a page body and a URL that mimic WARC record headers.
EDGE_CASE_PAGES = [
    (1001, "https://a.example/", None),
    (1002, None, ""),
    (
        1003,
        "https://a.example/ü x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (1004, "https://a.example/long", generate_text(50_000)),
    (1006, "https://a.example/same", "<p>same</p>"),
    (1006, "https://a.example/same", "<p>same</p>"),
    (1005, "https://b.example/same", "<p>same</p>"),
    (None, "https://c.example/same", "<p>same</p>"),
    *((n, f"https://hot.example/{n}", "<p>Not found</p>") for n in range(2000, 2040)),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = load_shared_rows("pages") + EDGE_CASE_PAGES
    archive = WarcArchive(spark, str(archive_dir))
    pages_df = with_conflicting_columns(
        make_df(spark, pages, SCHEMAS["pages"]), "payload address page original"
    )
    archive.write(pages_df, frame_bytes=10_000, bundle_bytes=40_000)
    return archive, archive_dir / "bundles", pages


def test_payloads_round_trip(archived):
    archive, _, pages = archived
    records = archive.read().collect()
    payloads = {record.record_id: record.payload for record in records}
    actual = [
        (record.page_id, payloads[record.refers_to or record.record_id].decode())
        for record in records
    ]
    assert sort_rows(actual) == sort_rows(
        (page_id, html or "") for page_id, _, html in pages
    )
    assert len({uuid.UUID(record_id) for record_id in payloads}) == len(set(pages))
    assert {record.url for record in records if record.page_id in (1002, 1003)} == {
        "about:blank",
        "https://a.example/%C3%BC%20x%0D%0AWARC-Type:%20revisit",
    }


def test_standard_zstd_reader_locates_records_via_seek_table_and_index(archived):
    archive, bundles_dir, _ = archived
    entries = archive.index.read().collect()
    assert (
        len(os.listdir(bundles_dir)) > 4 and max(entry.frame for entry in entries) > 1
    )
    for entry in entries:
        compressed = (bundles_dir / entry.bundle).read_bytes()
        frame_count, _, magic = struct.unpack("<IBI", compressed[-9:])
        frame_sizes = list(
            struct.iter_unpack("<II", compressed[-9 - 8 * frame_count : -9])
        )
        start = sum(size for size, _ in frame_sizes[: entry.frame])
        content = zstandard.decompress(
            compressed[start : start + frame_sizes[entry.frame][0]]
        )
        record = content[entry.offset : entry.offset + entry.length]
        assert magic == 0x8F92EAB1 and len(content) <= max(10_000, entry.length)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: <{entry.record_id}>".encode() in record
        assert (
            record
            in zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .readall()
        )


def test_fetches_records_by_id(spark, archived):
    archive, bundles_dir, _ = archived
    expected = (
        archive.read().filter("page_id IN (3, 1004, 1006, 2001)").distinct().collect()
    )
    (bundles_dir / "left-by-a-lost-task.warc.zst").write_bytes(b"half a file")
    record_ids = [(record.record_id,) for record in expected] * 2 + [
        (None,),
        ("urn:uuid:unknown",),
    ]
    assert sorted(
        archive.fetch(make_df(spark, record_ids, "record_id STRING")).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_report_deduplicates_payloads_to_max_page_id(spark, tmp_path, pages):
    def build_expected_row(page_id: int | None, html: str) -> tuple:
        canonical_id = max(
            other_id or 0
            for other_id, _, other_html in pages
            if (other_html or "") == html
        )
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        return (page_id, len(html.encode()), digest, *type_and_reference)

    report_df = seekable_warc(spark, write_corpus(tmp_path, pages=pages))
    assert collect_sorted_rows(report_df) == sort_rows(
        build_expected_row(page_id, html or "") for page_id, _, html in pages
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(make_df(spark, EDGE_CASE_PAGES, SCHEMAS["pages"]), revisit_bytes=12)
    revisits_df = archive.read().filter("refers_to IS NOT NULL")
    assert collect_sorted_rows(revisits_df, "page_id") == [
        (n,) for n in range(2000, 2039)
    ]


def test_detects_corruption():
    # These inputs are intentionally corrupted.
    with pytest.raises(CorruptArchiveError):
        SeekableZstdReader(
            pa.BufferReader(b"".join(encode_seekable_chunks([b"one", b"two"], 3))[:-1])
        )
    page = {
        "page_id": 1,
        "url": "u",
        "payload": b"true text",
        "record_id": "r",
        "refers_to": None,
    }
    with pytest.raises(CorruptArchiveError):
        parse_record(
            format_record(page, "2024-01-01T00:00:00Z").replace(b"true", b"fake"), 0
        )
