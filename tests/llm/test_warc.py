"""The pages here are made up, and many archives are damaged on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import datetime
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import duckdb_sql, queries
from martwright.llm.shared_files import create_file
from martwright.llm.warc import read_archives, write_archives
from martwright.llm.warc_records import format_record, scan_archive
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.support.frames import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    b"first",
    b"",
    b"looks like a start: WARC/1.1\r\n\x1f\x8b\x08\r\n\r\n",
    bytes(range(256)),
    b"last",
]


def record(block, compress):
    return format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x>", "WARC-Date": "2025"},
        block,
        compress,
    )


def read(archive, max_bytes=1 << 20):
    """Return an archive's content blocks and gaps, asserting that every byte belongs to exactly one segment."""
    segments = list(scan_archive(io.BytesIO(archive), max_bytes))
    offsets = list(accumulate((segment.length for segment in segments), initial=0))
    assert offsets == [*(segment.offset for segment in segments), len(archive)]
    blocks = [
        parsed_record.block for segment in segments for parsed_record in segment.records
    ]
    return blocks, [
        (gap.offset, gap.length, gap.problem) for gap in segments if gap.problem
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.booleans(), min_size=5, max_size=5), st.integers(0, 4), st.data())
def test_corrupt_record_does_not_affect_other_records(
    compress_flags, corrupt_index, data
):
    records = list(map(record, BLOCKS, compress_flags))
    start = data.draw(st.integers(0, len(records[corrupt_index])))
    end = data.draw(st.integers(start, len(records[corrupt_index])))
    records[corrupt_index] = (
        records[corrupt_index][:start]
        + data.draw(st.binary(max_size=9))
        + records[corrupt_index][end:]
    )
    blocks, gaps = read(b"".join(records))
    assert (
        blocks in (BLOCKS, BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :])
        and len(gaps) <= 1
    )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"\0" * 50_000, "no version line"),
        (record(b"body", False).replace(b"body", b"BODY"), "wrong digest"),
        (record(b"body", False).replace(b"Length: 4", b"Length: 9"), "wrong length"),
        (record(b"body", False).replace(b"Length: 4", b"Length: 99999"), "cut off"),
        (record(b"body", False).replace(b"WARC-Date", b"Date"), "missing field"),
        (record(b"body", False).replace(b"WARC-Date:", b"?"), "broken header"),
        (record(b"body", True)[:-8] + bytes(8), "broken gzip member"),
        (record(bytes(2 << 20), True), "too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_error(damaged, problem):
    first = record(b"first", True)
    last = record(b"last", False)
    assert read(first + damaged + last) == (
        [b"first", b"last"],
        [(len(first), len(damaged), problem)],
    )


def test_reads_records_from_other_warc_writers():
    external_record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:y>\r\nWARC-Date: 2009\r\n"
    external_record += (
        b"WARC-Block-Digest: sha256:%s\r\n" % hashlib.sha256(b"hi").hexdigest().encode()
    )
    external_record += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    assert read(gzip.compress(external_record * 2)) == ([b"hi", b"hi"], [])
    assert read(b"") == ([], [])


def test_size_limit_applies_per_record_within_gzip_stream():
    blocks = [bytes([byte_value]) * 900_000 for byte_value in range(20)]
    records = [record(block, False) for block in (bytes(2 << 20), *blocks)]
    archive = gzip.compress(b"".join(records))
    assert read(archive) == (
        blocks,
        [(0, 0, f"too large in unpacked bytes 0 to {len(records[0])}")],
    )


@pytest.mark.parametrize("level", [0, 9])
def test_truncated_or_corrupt_gzip_stream_yields_each_valid_record_once(level):
    records = [record(block, False) for block in BLOCKS]
    archive = gzip.compress(b"".join(records), level)
    blocks, gaps = read(archive[:-20])
    assert blocks == BLOCKS[:-1] and [problem for *_, problem in gaps] == ["cut off"]
    blocks, gaps = read(archive[:-8] + bytes(8) + record(b"next", True))
    assert blocks == [*BLOCKS, b"next"] and [problem for *_, problem in gaps] == [
        "broken gzip member"
    ]
    missing_digest_archive = gzip.compress(
        b"".join(records).replace(b"WARC-Block-Digest", b"Other", 1), level
    )
    assert (
        read(missing_digest_archive)[0] == BLOCKS
        and read(missing_digest_archive[:-8] + bytes(8))[0] == BLOCKS[1:]
    )


def test_corrupt_record_within_gzip_stream_does_not_affect_other_records(
    spark, tmp_path
):
    first, middle, last = (
        record(block, False) for block in (b"first", b"doomed", b"last")
    )
    size = (tmp_path / "one.warc.gz").write_bytes(
        gzip.compress(first + middle.replace(b"doomed", b"DOOMED") + last)
    )
    records_df, gaps_df = read_archives(spark, str(tmp_path))
    assert_rows(
        records_df.select("offset", "length", "payload"),
        [(0, size, b"first"), (0, size, b"last")],
    )
    assert_rows(
        gaps_df.drop("file"),
        [
            (
                0,
                size,
                f"wrong digest in unpacked bytes {len(first)} to {len(first + middle)}",
            )
        ],
    )


def expected_record_summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    payload_and_type = (None, "revisit") if refers_to else (payload, "response")
    return page_id, len(payload), digest, *payload_and_type, refers_to


def summarize_records(records_df):
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "payload",
        "record_type",
        "refers_to",
    )


def test_round_trip_deduplicates_payloads(strained, tmp_path):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\0"
    output_dir = tmp_path / "a folder"
    rows = [
        (1, None, None),
        (2, "http://a/ b\r\nWARC-Type: x", ""),
        (3, "http://c/é", edge_case_html),
        (4, "", LONG_TEXT),
    ]
    rows += [(page_id, "http://hot/", "same") for page_id in (None, *range(10, 40), 39)]
    pages_df = with_conflicting_columns(
        make_df(strained, PAGES_SCHEMA, rows), "payload", "size", "original"
    )
    files = collect_sorted_rows(
        write_archives(pages_df, str(output_dir), datetime(2025, 4, 1), file_bytes=3000)
    )
    records_df, gaps_df = read_archives(strained, str(output_dir))

    expected = [
        expected_record_summary(1, None, 2),
        expected_record_summary(2, ""),
        expected_record_summary(3, edge_case_html),
        expected_record_summary(4, LONG_TEXT),
    ]
    expected += [
        expected_record_summary(page_id, "same", 39)
        for page_id in (None, *range(10, 39))
    ] + [expected_record_summary(39, "same")] * 2
    assert_rows(summarize_records(records_df), expected)
    expected_urls = [
        "about:blank",
        "http://a/%20b%0D%0AWARC-Type:%20x",
        "http://c/é",
        "about:blank",
    ]
    assert_rows(
        records_df.filter("page_id < 5").select("url", "date"),
        [(url, "2025-04-01T00:00:00Z") for url in expected_urls],
    )
    assert (
        records_df.select("refers_to_record")
        .dropna()
        .subtract(records_df.select("record_id"))
        .isEmpty()
    )
    assert gaps_df.isEmpty() and len(files) > 3
    assert sorted(size for *_, size in files) == sorted(
        path.stat().st_size for path in output_dir.iterdir()
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in output_dir.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_small_payloads_are_not_deduplicated_and_corruption_is_reported(
    spark, tmp_path
):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (1, "u", "ab"),
            (2, "u", "ab"),
            (3, "u", "abc"),
            (4, "u", "abc"),
            (5, "u", "doomed"),
        ],
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=3, compress=False)
    for path in tmp_path.iterdir():
        path.write_bytes(path.read_bytes().replace(b"doomed", b"DOOMED"))
    records_df, gaps_df = read_archives(spark, str(tmp_path))
    assert_rows(
        summarize_records(records_df),
        [
            expected_record_summary(1, "ab"),
            expected_record_summary(2, "ab"),
            expected_record_summary(3, "abc", 4),
            expected_record_summary(4, "abc"),
        ],
    )
    ((file, offset, length, problem),) = collect_sorted_rows(gaps_df)
    corrupt_bytes = (tmp_path / file.rpartition("/")[2]).read_bytes()[
        offset : offset + length
    ]
    assert (
        problem == "wrong digest"
        and corrupt_bytes.startswith(b"WARC/1.1")
        and corrupt_bytes.endswith(b"DOOMED\r\n\r\n")
    )


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).records.isEmpty()


def test_create_file_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(ZeroDivisionError), create_file(f"{tmp_path}/part") as stream:
        stream.write(b"half" * (1 // 0))
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with create_file(f"file:{tmp_path}/part") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, medium_dir),
        medium_dir,
        duckdb_sql.ARCHIVED_PAGES,
    )
