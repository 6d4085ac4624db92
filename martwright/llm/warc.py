"""Write pages to WARC files with payload deduplication, and recover records from possibly corrupt archives."""

from __future__ import annotations

import base64
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.columns import join_lookup
from martwright.llm.shared_files import create_file, create_output_folder, open_file
from martwright.llm.tasks import iter_slices, ship_package, utf8_bytes
from martwright.llm.warc_records import Record, digest, format_record, scan_archive
from martwright.sources.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,18})[ \t\r]*$")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_DEFAULT_URL = "about:blank"

_FILE_SCHEMA = pa.schema(
    {"file": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page, with ``payload`` set for responses and ``original`` set for revisits.

    Duplicates are detected by hash, without shuffling payloads, and removed with an anti join keyed on page id. This
    keeps the HTML evenly distributed across tasks, however many pages share a payload.
    """
    payload = utf8_bytes("html")
    hashed_df = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        # SHA-1 collisions can be crafted, so deduplicate on SHA-256.
        F.unhex(F.sha2(payload, 256)).alias("identity"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    candidates = materialize(
        hashed_df.where(F.col("size") >= min_revisit_bytes).drop("payload")
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    groups = candidates.groupBy("identity").agg(original, F.count("*").alias("n"))
    joined_df = join_lookup(
        candidates, {"identity": F.col("identity")}, groups.where("n > 1").drop("n")
    )
    revisits = materialize(
        joined_df.where("original IS NOT NULL AND NOT page_id <=> original.page_id")
    )

    revisit_keys = revisits.select(
        F.col("page_id").alias("taken_id"), F.col("identity").alias("taken_identity")
    )
    responses = hashed_df.join(
        revisit_keys,
        F.expr("page_id <=> taken_id AND identity = taken_identity"),
        "left_anti",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("identity")


def _record_id(page_id: int | None, sha1: bytes, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{sha1.hex()}').urn}>"


def _target_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or _DEFAULT_URL)


def _format_page_record(page: dict[str, Any], date: str, compress: bool) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha1"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": _record_id(original["page_id"], page["sha1"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return format_record(
        fields, _HTTP_HEAD % page["size"] + (page["payload"] or b""), compress
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to an empty or new folder and return the file listing.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is the response
    and the others are revisits that refer to it. Rows that share this id are all responses, and null ids sort lowest.
    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and spaces and control
    characters in a URL are percent-encoded. Other columns are ignored, and empty input produces no files.

    Each task rolls over to a new file after ``file_bytes``. Filenames and contents are deterministic, so a retried
    task overwrites its own files. ``captured_at`` defaults to now, and a naive datetime is treated as UTC.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = create_output_folder(spark, folder)
    date = (
        "%04d-%02d-%02dT%02d:%02d:%02dZ"
        % (captured_at or datetime.now(timezone.utc)).utctimetuple()[:6]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (_format_page_record(page, date, compress) for page in rows)
        for file_index, first_record in zip(count(), records):
            path = f"{folder}/part-{TaskContext.get().partitionId():07d}-{file_index:03d}.warc{'.gz' * compress}"
            file_stats = {"file": path, "n_records": 0, "n_bytes": 0}
            with create_file(path) as stream:
                for record in chain([first_record], records):
                    file_stats["n_records"] += 1
                    file_stats["n_bytes"] += stream.write(record)
                    if file_stats["n_bytes"] >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([file_stats], _FILE_SCHEMA)

    sorted_df = _plan_records(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "sha1", "url"
    )
    return materialize(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_FILE_SCHEMA))
    )


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _record_to_row(record: Record, with_payloads: bool) -> dict[str, Any]:
    get_field = record.fields.get
    http_headers, payload = record.http_parts()
    if get_field("warc-type") == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        payload = None
        size = length_match and int(length_match[1])
        payload_digest = (
            get_field("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        size = len(payload)
        payload_digest = digest(payload)
    return {
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "page_id": _parse_int64(get_field("warc-page-id")),
        "refers_to_record": get_field("warc-refers-to"),
        "refers_to": _parse_int64(get_field("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": payload_digest,
        "payload": payload if with_payloads else None,
    }


class ArchiveReadResult(NamedTuple):
    """The valid ``records`` and quarantined ``gaps`` (file, offset, length and problem) from an archive scan."""

    records: DataFrame
    gaps: DataFrame


def read_archives(
    spark: SparkSession,
    folder: str,
    with_payloads: bool = True,
    max_record_bytes: int = 1 << 30,
) -> ArchiveReadResult:
    """Stream each ``.warc`` and ``.warc.gz`` file under a folder once and materialize the results.

    Each record's gzip member, version line, header fields, length and block digest are validated. On failure, the
    reader resynchronizes at the next valid member or version line and reports the skipped bytes as a gap. Records
    larger than ``max_record_bytes`` are reported the same way.

    A multi-record member, such as an archive gzipped as one stream, is scanned likewise, spilling to a temporary
    file if it is large. Its records and gaps all carry the member's ``offset`` and ``length``, and a gap's
    ``problem`` gives its decompressed byte range. If the member is truncated, the records before that point are kept.
    If it fails the gzip check, records with a valid block digest are kept, although no digest covers their headers.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload. A revisit has no payload and reports the
    values of the one it refers to. Disable ``with_payloads`` to index archives without storing their content again.
    """
    ship_package(spark)

    def scan_file(path: str) -> Iterator[dict[str, Any]]:
        with io.BufferedReader(open_file(path), 1 << 20) as stream:
            for segment in scan_archive(stream, max_record_bytes):
                location = {
                    "file": path,
                    "offset": segment.offset,
                    "length": segment.member_length or segment.length,
                }
                yield from (
                    location | _record_to_row(record, with_payloads)
                    for record in segment.records
                )
                if segment.problem:
                    yield location | {"problem": segment.problem}

    def estimate_row_bytes(row: dict[str, Any]) -> int:
        return sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in scan_file(path)
        )
        for chunk in iter_slices(rows, estimate_row_bytes):
            yield pa.RecordBatch.from_pylist(chunk, _SCAN_SCHEMA)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    scan_df = materialize(
        reader.load(folder)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(_SCAN_SCHEMA))
    )
    gaps = scan_df.where("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    )
    return ArchiveReadResult(scan_df.where("problem IS NULL").drop("problem"), gaps)
