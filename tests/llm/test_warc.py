"""Tests for WARC round trips and recovery of intact records from corrupt archives. All corruption is synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlake.llm.jobs import archived_pages
from tellerlake.llm.warc import index_archives, read_archives, write_archives
from tellerlake.llm.warc_format import (
    Gap,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
)
from tests.llm.corpora import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, make_df, run_spec

PAGE_SCHEMA = "page_id long, url string, html string"


def record(record_id: int) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return serialize_record(
        fields,
        f"{record_id} WARC/1.1\r\n\r\n\x1f\x8b\x08 {generate_prose(record_id, 30)}".encode(
            "latin-1"
        ),
    )


def read(content: bytes, **options) -> tuple[list[int], list[Gap]]:
    """Parse an archive and return the recovered record IDs and the gaps."""
    items = list(recover_records(pa.BufferReader(content), **options))
    record_ids = [
        int(item.block.split()[0]) for item in items if isinstance(item, Record)
    ]
    return record_ids, [item for item in items if isinstance(item, Gap)]


def expected_capture(
    page_id: int | None, html: str | None, refers_to: int | None = None
) -> tuple:
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_archived_pages_matches_sql_spec(spark, small_corpus):
    assert_same_rows(
        archived_pages(spark, small_corpus), run_spec("archived_pages", small_corpus)
    )


def test_pages_round_trip_with_revisit_records_for_duplicate_payloads(spark, tmp_path):
    shared_html = generate_prose(1)
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    large_html = "long " * 4_000_000
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\0" * 20
    expected = {
        (5, "http://a.example/5", shared_html): 2,
        (2, "http://a.example/é\r\nContent-Length: 1", shared_html): None,
        (None, None, shared_html): 2,
        (7, "", at_threshold): None,
        (8, "x", at_threshold): 7,
        (9, "x", below_threshold): None,
        (10, "x", below_threshold): None,
        (11, "x", None): None,
        (12, "x" * 100_000, ""): None,
        (13, "x", large_html): None,
        (13, "x", warc_like_html): None,
    }
    pages = [*expected, *list(expected)[:2]]
    with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result = archived_pages(spark, str(tmp_path), str(tmp_path / "archives"))
    assert_same_rows(
        result, [expected_capture(page[0], page[2], expected[page]) for page in pages]
    )

    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "archives").glob("part*.warc.gz")
    )
    assert (
        content.count(b"\r\nWARC-Type: ") == len(pages)
        and content.count(at_threshold.encode()) == 1
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    make_df(spark, PAGE_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("streamed", [False, True])
def test_recovers_records_after_corruption_and_reports_gap(spark, tmp_path, streamed):
    pages = [(page_id, "x", generate_prose(page_id % 4)) for page_id in range(6)]
    write_archives(
        make_df(spark, PAGE_SCHEMA, pages).coalesce(1), str(tmp_path / "whole")
    )
    content = bytearray(
        b"".join(
            file.read_bytes() for file in (tmp_path / "whole").glob("part*.warc.gz")
        )
    )
    target_record = next(
        item
        for item in recover_records(pa.BufferReader(bytes(content)))
        if item.fields["page-id"] == "1"
    )
    content[target_record.start + 50] ^= 0xFF
    (tmp_path / "damaged é.warc.gz").write_bytes(content)

    captures, gaps = index_archives(
        read_archives(spark, str(tmp_path / "*.warc.gz"), streamed)
    )
    intact_captures = [
        *(expected_capture(page_id, generate_prose(page_id)) for page_id in (0, 2, 3)),
        expected_capture(4, generate_prose(0), 0),
    ]
    assert_same_rows(
        captures.select(captures.columns[:5]),
        [*intact_captures, (5, None, None, "revisit", None)],
    )
    assert_same_rows(
        gaps.select("start", "end"), [(target_record.start, target_record.end)]
    )


@pytest.mark.parametrize("pack", [bytes, gzip_member], ids=["plain", "gzipped"])
@settings(max_examples=200, deadline=None, derandomize=True)
@given(place=st.floats(0, 1), removed=st.integers(0, 500), added=st.integers(0, 20_000))
def test_recovery_keeps_intact_records_and_covers_every_byte(
    pack, place, removed, added
):
    parts = [pack(record(record_id)) for record_id in range(6)]
    archive = b"".join(parts)
    boundaries = list(accumulate(map(len, parts), initial=0))
    offset = int(place * len(archive))
    corrupted = (
        archive[:offset]
        + random.Random(added).randbytes(added)
        + archive[offset + removed :]
    )

    intact_ids = {
        record_id
        for record_id, (start, end) in enumerate(pairwise(boundaries))
        if end <= offset or start >= offset + removed
    }
    assert intact_ids <= set(read(corrupted)[0])
    items = list(recover_records(pa.BufferReader(corrupted)))
    assert [0, *(item.end for item in items)] == [
        *(item.start for item in items),
        len(corrupted),
    ]


@pytest.mark.parametrize(
    ("damaged", "damage"),
    [
        (
            record(1).replace(b"Content-Length: ", b"Content-Length: 9"),
            "block does not end where its length says",
        ),
        (record(1).replace(b"\x8b", b"?"), "block does not fit its digest"),
        (record(1).replace(b"WARC-Date", b"Date"), "header lacks a mandatory field"),
        (record(1)[:30], "header is malformed"),
        (b"noise", "version line is missing"),
        (gzip_member(record(1))[:-8] + bytes(8), "gzip member is corrupt"),
        (gzip_member(b"no record"), "version line is missing"),
        (gzip_member(bytes(10**6)), "gzip member is too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(damaged, damage):
    gap = Gap(len(record(0)), len(record(0)) + len(damaged), damage)
    assert read(record(0) + damaged + record(2), max_bytes=10**5) == ([0, 2], [gap])


def test_reads_single_member_gzip_and_empty_files():
    assert read(gzip.compress(record(0) + record(1))) == ([0, 1], [])
    assert read(b"") == ([], [])
