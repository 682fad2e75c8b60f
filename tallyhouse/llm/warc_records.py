"""Serialize and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 1 << 16
MAX_HEADER_BYTES = 1 << 20
MAX_BLOCK_BYTES = 1 << 30
PARTIAL_PAYLOAD_HEADERS = {"warc-truncated", "warc-segment-number"}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a gzip member is not exactly one complete WARC record with matching digests."""


@dataclass
class Record:
    """A record read from the gzip member at ``offset``.

    Header names are lowercased. Corrupt records have ``problem`` set and no headers.
    """

    offset: int
    length: int = 0
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    problem: str | None = None

    @property
    def is_revisit(self) -> bool:
        return self.headers.get("warc-type") == "revisit"


def gzip_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Serialize a record as a gzip member.

    Adds the Content-Length and block digest headers, and omits headers whose value is None.
    """
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    compressor = zlib.compressobj(level, wbits=GZIP_WINDOW_BITS)
    return compressor.compress(record) + compressor.flush()


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def parse_digest(digest_header: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest header into its algorithm and digest bytes."""
    label, _, value = digest_header.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in DIGEST_ALGORITHMS:
        raise CorruptRecordError(f"unknown digest algorithm {label!r}")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptRecordError("unreadable digest") from error


def read_records(
    stream: BinaryIO, max_block_bytes: int = MAX_BLOCK_BYTES
) -> Iterator[Record]:
    """Yield records from a seekable stream in order, buffering one record and one chunk at a time.

    A corrupt member yields a record with ``problem`` set, and reading resumes at the next gzip
    header. Consecutive corrupt members are reported as a single byte range.
    """
    offset, unread = 0, b""
    corrupt_record: Record | None = None
    while unread := unread or stream.read(CHUNK_BYTES):
        member = _GzipMemberReader(stream, unread)
        try:
            record = _read_record(member, offset, max_block_bytes)
        except (CorruptRecordError, zlib.error) as error:
            corrupt_record = corrupt_record or Record(offset, problem=str(error))
            offset, unread = _seek_next_member(stream, offset + 1), b""
            corrupt_record.length = offset - corrupt_record.offset
            continue
        if corrupt_record:
            yield corrupt_record
        corrupt_record, unread = None, member.unread
        record.length = stream.tell() - len(unread) - offset
        offset += record.length
        yield record
    if corrupt_record:
        yield corrupt_record


class _GzipMemberReader:
    """Reader that decompresses a single gzip member on demand."""

    def __init__(self, stream: BinaryIO, first_chunk: bytes) -> None:
        self._stream = stream
        self._compressed = first_chunk
        self._inflater = zlib.decompressobj(GZIP_WINDOW_BITS)
        self._content = bytearray()

    @property
    def unread(self) -> bytes:
        """The bytes read from the stream past the end of this member."""
        return self._inflater.unused_data

    def read(self, size: int) -> bytes:
        while len(self._content) < size and not self._inflater.eof:
            self._inflate()
        data = bytes(self._content[:size])
        del self._content[:size]
        return data

    def read_head(self) -> bytes:
        while (end := self._content.find(BLANK_LINE)) < 0:
            if self._inflater.eof or len(self._content) > MAX_HEADER_BYTES:
                raise CorruptRecordError("the header does not end")
            self._inflate()
        return self.read(end + len(BLANK_LINE))

    def _inflate(self) -> None:
        chunk = self._compressed or self._stream.read(CHUNK_BYTES)
        decompressed = self._inflater.decompress(chunk, CHUNK_BYTES)
        if not chunk and not decompressed:
            raise CorruptRecordError("the file ends inside a record")
        self._content += decompressed
        self._compressed = self._inflater.unconsumed_tail


def _read_record(
    member: _GzipMemberReader, offset: int, max_block_bytes: int
) -> Record:
    head = member.read_head()
    if not head.startswith(b"WARC/"):
        raise CorruptRecordError("not a WARC record")
    record = Record(offset, headers=_fields(head))
    size = parse_int64(record.headers.get("content-length"))
    if size is None or not 0 <= size <= max_block_bytes:
        raise CorruptRecordError("Content-Length is missing or too large")
    block = record.payload = member.read(size)
    # Request one extra byte to reach the end of the member, where zlib verifies the CRC.
    if len(block) != size or member.read(len(BLANK_LINE) + 1) != BLANK_LINE:
        raise CorruptRecordError("Content-Length does not fit the gzip member")
    if record.headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, record.payload = block.partition(BLANK_LINE)
        record.http_headers = _fields(http_head)
    _verify_digest(record, "block", block)
    lacks_full_payload = (
        record.is_revisit or record.headers.keys() & PARTIAL_PAYLOAD_HEADERS
    )
    _verify_digest(record, "payload", None if lacks_full_payload else record.payload)
    return record


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if missing or invalid."""
    is_valid = (
        re.fullmatch("-?[0-9]{1,19}", value or "") and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_valid else None


def _verify_digest(record: Record, part: str, content: bytes | None) -> None:
    if digest_header := record.headers.get(f"warc-{part}-digest"):
        algorithm, expected_digest = parse_digest(digest_header)
        if (
            content is not None
            and hashlib.new(algorithm, content).digest() != expected_digest
        ):
            raise CorruptRecordError(f"the {part} digest differs")


def _fields(head: bytes) -> dict[str, str]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _seek_next_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the first gzip header at or after ``offset``, or to EOF, and return that position."""
    while True:
        stream.seek(offset)
        chunk = stream.read(CHUNK_BYTES)
        if (magic_index := chunk.find(GZIP_MAGIC)) >= 0:
            stream.seek(offset + magic_index)
            return offset + magic_index
        if len(chunk) < len(GZIP_MAGIC):
            return offset + len(chunk)
        offset += len(chunk) - len(GZIP_MAGIC) + 1
