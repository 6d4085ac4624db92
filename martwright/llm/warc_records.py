"""WARC record serialization (ISO 28500) and a reader that recovers from corruption."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Generator, Iterator, Mapping
from functools import partial
from tempfile import SpooledTemporaryFile
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_FIELD = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n", re.DOTALL)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BROKEN_MEMBER = "broken gzip member"
_READ_BYTES = 1 << 14
# Gzip members that decompress to more than this spill from memory to a temporary file.
_SPOOL_BYTES = 1 << 24


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers and payload. The headers are empty for a non-HTTP block."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        headers, _, payload = self.block.partition(_BLANK_LINE)
        return headers, payload


class ArchiveSegment(NamedTuple):
    """A contiguous byte range of an archive, with either valid records or the first ``problem`` encountered.

    A gzip member produces one segment per record or gap. All share its ``offset`` and ``member_length``, and its
    bytes count toward the ``length`` of the last segment only.
    """

    offset: int
    length: int
    records: list[Record]
    problem: str | None = None
    member_length: int | None = None


# Consumes and yields the segments at the stream's position. Returns the problem if corruption is known to follow.
_SegmentGenerator = Generator[ArchiveSegment, None, str | None]


class _CorruptRecordError(Exception):
    pass


def digest(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting null fields. With ``compress``, the result is a standalone gzip member."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        (_VERSION_LINES[-1], headers.encode(), b"\r\n", block, _BLANK_LINE)
    )
    if not compress:
        return record
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    return compressor.compress(record) + compressor.flush()


def _verify_digest(expected: str, block: bytes) -> bool:
    """Check a block against a base32 or hex digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def _read_record(stream: BinaryIO, end: int, max_bytes: int) -> Record:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = {}
    name = None
    remaining_bytes = max_bytes
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if field := _FIELD.fullmatch(line):
            name = field[1].decode().lower()
            fields[name] = field[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".lstrip()
            )
        else:
            raise _CorruptRecordError("broken header")
    if not fields.keys() >= _REQUIRED_FIELDS or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("missing field")

    size = int(fields["content-length"])
    if stream.tell() + size + len(_BLANK_LINE) > end:
        raise _CorruptRecordError("cut off")
    if size > remaining_bytes:
        raise _CorruptRecordError("too large")
    block = stream.read(size)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    if not _verify_digest(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong digest")
    return Record(fields, block)


def _read_plain(
    stream: BinaryIO, end: int, max_bytes: int, needs_digest: bool = False
) -> _SegmentGenerator:
    offset = stream.tell()
    record = _read_record(stream, end, max_bytes)
    if (
        needs_digest
        and record.fields.get("warc-block-digest", "").lower().partition(":")[0]
        not in _DIGEST_ALGORITHMS
    ):
        raise _CorruptRecordError("no digest")
    yield ArchiveSegment(offset, stream.tell() - offset, [record])


def _decompress_member(stream: BinaryIO, output: BinaryIO) -> str | None:
    """Decompress as much of a gzip member as possible into ``output``. Return the problem, if any."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    chunk_size = _READ_BYTES
    while not decompressor.eof:
        if not (chunk := stream.read(chunk_size)):
            return "cut off"
        snapshot = decompressor.copy()
        try:
            output.write(decompressor.decompress(chunk))
        except zlib.error:
            if len(chunk) == 1:
                return _BROKEN_MEMBER
            # A failed call returns no output, so retry with smaller chunks to recover the data before the corruption.
            decompressor, chunk_size = snapshot, len(chunk) // 2
            stream.seek(-len(chunk), io.SEEK_CUR)
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return None


def _find_compressed_end(stream: BinaryIO, offset: int, size: int) -> int:
    """Return the stream position at which the gzip member at ``offset`` has produced ``size`` decompressed bytes."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    stream.seek(offset)
    while size:
        size -= len(decompressor.decompress(stream.read(_READ_BYTES), size))
        stream.seek(-len(decompressor.unconsumed_tail), io.SEEK_CUR)
    return stream.tell()


def _read_member(stream: BinaryIO, max_bytes: int) -> _SegmentGenerator:
    """Yield the records and gaps of one gzip member, which may be an entire archive.

    A truncated or corrupt member is discarded if it holds a single record. Otherwise its records are validated
    individually. In a corrupt member they must have a block digest, since any of them could be affected.
    """
    offset = stream.tell()
    with SpooledTemporaryFile(_SPOOL_BYTES) as content:
        problem = _decompress_member(stream, content)
        end, size = stream.tell(), content.tell()
        read_segments = partial(
            _read_plain, max_bytes=max_bytes, needs_digest=problem == _BROKEN_MEMBER
        )
        if problem:
            record_ends = (
                seg.offset + seg.length
                for seg in _scan_segments(content, read_segments)
                if seg.records and seg.length < size
            )
            size = max(record_ends, default=0)
            # Stop one byte short, or zlib would read ahead into the corrupt data.
            end = _find_compressed_end(stream, offset, max(size - 1, 0))
        if not size:
            raise _CorruptRecordError(problem or "no version line")
        for segment in _scan_segments(content, read_segments):
            if segment.problem and segment.length == size:
                raise _CorruptRecordError(segment.problem)
            segment_end = segment.offset + segment.length
            message = (
                segment.problem
                and f"{segment.problem} in unpacked bytes {segment.offset} to {segment_end}"
            )
            yield ArchiveSegment(
                offset,
                end - offset if segment_end == size else 0,
                segment.records,
                message,
                end - offset,
            )
            if segment_end == size:
                break
    return problem


def _find_next_record_start(stream: BinaryIO, offset: int, end: int) -> int:
    """Return the position of the next gzip magic number or version line from ``offset``, or ``end`` if none."""
    while offset < end:
        stream.seek(offset)
        if match := _RECORD_START.search(
            stream.read(_READ_BYTES + len(_VERSION_LINES[0]))
        ):
            return offset + match.start()
        offset += _READ_BYTES
    return end


def _scan_segments(
    stream: BinaryIO, read_segments: Callable[[BinaryIO, int], _SegmentGenerator]
) -> Iterator[ArchiveSegment]:
    """Yield every segment that ``read_segments`` parses from a stream, and the gaps between them.

    After a validation failure, scanning resumes one byte past the record's start rather than at its declared end,
    since the declared length may itself be corrupt. All bytes up to the next valid record form one gap.
    """
    end = stream.seek(0, io.SEEK_END)
    offset, last_valid_end, problem = 0, 0, None
    while offset < end:
        stream.seek(offset)
        segments = read_segments(stream, end)
        try:
            first_segment = next(segments)
        except _CorruptRecordError as error:
            offset, problem = _find_next_record_start(
                stream, offset + 1, end
            ), problem or str(error)
            continue
        if problem:
            yield ArchiveSegment(last_valid_end, offset - last_valid_end, [], problem)
        yield first_segment
        problem = yield from segments
        offset = last_valid_end = stream.tell()
    if problem:
        yield ArchiveSegment(last_valid_end, end - last_valid_end, [], problem)


def scan_archive(stream: BinaryIO, max_bytes: int) -> Iterator[ArchiveSegment]:
    """Yield segments covering every byte of an archive, loading one record of at most ``max_bytes`` at a time."""

    def read_segments(stream: BinaryIO, end: int) -> _SegmentGenerator:
        magic = stream.read(len(_GZIP_MAGIC))
        stream.seek(-len(magic), io.SEEK_CUR)
        return (
            _read_member(stream, max_bytes)
            if magic == _GZIP_MAGIC
            else _read_plain(stream, end, max_bytes)
        )

    return _scan_segments(stream, read_segments)
