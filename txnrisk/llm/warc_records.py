"""Serialize and parse WARC records (ISO 28500), recovering all valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FRAMING = 16 + zlib.MAX_WBITS
HEADER_TERMINATOR = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(GZIP_MAGIC + b"|" + VERSION_LINE.pattern)
FIELD_LINE = re.compile(r"([A-Za-z0-9_.-]+):[ \t]*([^\x00-\x08\x0A-\x1F]*)")
REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}

# HTTP/1.1 framing (RFC 9112). Some servers terminate header lines with a bare LF instead of CRLF.
HTTP_HEADER_END = re.compile(rb"\n\r?\n")
CHUNKED_CODING = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")

READ_BUFFER_BYTES = 1 << 20
READ_CHUNK_BYTES = 1 << 14

# read(position, count) returns `count` bytes starting at `position`, or fewer only at EOF.
Reader = Callable[[int, int], bytes]


class Record(NamedTuple):
    """A valid record: its file offset and length, header fields keyed by lowercase name, and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers and chunked framing removed. It is not decompressed."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        if not (header_end := HTTP_HEADER_END.search(self.block)):
            return b""
        body = self.block[header_end.end() :]
        return (
            _decode_chunked_body(body)
            if CHUNKED_CODING.search(self.block, 0, header_end.start())
            else body
        )


class CorruptRange(NamedTuple):
    """A byte range outside any valid record. `damage` is the validation failure at the start of the range."""

    offset: int
    length: int
    damage: str


class CorruptRecordError(Exception):
    """Raised when the bytes at a position are not a valid record."""


def format_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, adding its length and block digest. If `compress` is set, return it as a gzip member."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in {**fields, **integrity_fields}.items()
            ),
        ]
    )
    record = b"".join([header.encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR])
    return compress_gzip_member(record) if compress else record


def compress_gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, so it can be read independently of earlier records."""
    return zlib.compress(record, 3, GZIP_FRAMING)


def salvage(
    archive: pa.NativeFile, largest_record: int, start: int = 0
) -> Iterator[Record | CorruptRange]:
    """Yield a file's valid records and corrupt ranges, which together cover every byte from `start` to EOF.

    After a validation failure, the scan for the next gzip member or version line resumes one byte into the
    corrupt record, because its declared length may itself be wrong.
    """
    read = _make_buffered_reader(archive)
    size = archive.size()
    position, corrupt_range = start, None
    while position < size:
        try:
            records = _read_records_at(read, position, largest_record)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(
                position, size - position, str(error)
            )
            position = _find_next_record_start(read, position + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=position - corrupt_range.offset)
        yield from records
        position = position + records[0].length
        corrupt_range = None
    if corrupt_range:
        yield corrupt_range


def _make_buffered_reader(archive: pa.NativeFile) -> Reader:
    size, buffer_start, buffer = archive.size(), 0, b""

    def read(position: int, count: int) -> bytes:
        nonlocal buffer_start, buffer
        count = min(count, size - position)
        if (
            count > 0
            and not buffer_start <= position <= buffer_start + len(buffer) - count
        ):
            buffer_start, buffer = position, archive.read_at(
                max(count, READ_BUFFER_BYTES), position
            )
        return buffer[position - buffer_start : position - buffer_start + max(count, 0)]

    return read


def _find_next_record_start(read: Reader, position: int) -> int:
    """Return the first candidate record offset at or after `position`, or an offset at or past EOF if none exists."""
    while window := read(position, READ_CHUNK_BYTES + len(b"WARC/1.1\r\n")):
        if match := RECORD_START.search(window):
            return position + match.start()
        position += READ_CHUNK_BYTES
    return position


def _read_records_at(read: Reader, position: int, max_bytes: int) -> list[Record]:
    """Read one uncompressed record, or all records in a gzip member, each with the member's offset and length."""
    if read(position, len(GZIP_MAGIC)) != GZIP_MAGIC:
        return [_parse_record(read, position, max_bytes)]
    content, length = _decompress_member(read, position, max_bytes)
    records, parsed_bytes = [], 0
    while parsed_bytes < len(content) or not records:
        record = _parse_record(
            lambda start, count: content[start : start + count], parsed_bytes, max_bytes
        )
        records.append(record._replace(offset=position, length=length))
        parsed_bytes += record.length
    return records


def _decompress_member(
    read: Reader, position: int, max_bytes: int
) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(GZIP_FRAMING)
    content = bytearray()
    end = position
    while not decompressor.eof:
        if not (data := read(end, READ_CHUNK_BYTES)):
            raise CorruptRecordError("cut off")
        try:
            content += decompressor.decompress(data)
        except zlib.error:
            raise CorruptRecordError("bad gzip member") from None
        if len(content) > max_bytes:
            raise CorruptRecordError("too large")
        end += len(data)
    return bytes(content), end - len(decompressor.unused_data) - position


def _parse_record(read: Reader, position: int, max_bytes: int) -> Record:
    header = _read_header(read, position, max_bytes)
    fields = _fields(header)
    length = int(fields["content-length"])
    block_start = position + len(header) + len(HEADER_TERMINATOR)
    if (
        terminator := read(block_start + length, len(HEADER_TERMINATOR))
    ) != HEADER_TERMINATOR:
        raise CorruptRecordError(
            "wrong length" if len(terminator) == len(HEADER_TERMINATOR) else "cut off"
        )
    if length > max_bytes:
        raise CorruptRecordError("too large")
    block = read(block_start, length)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise CorruptRecordError("wrong digest")
    return Record(
        position,
        block_start + length + len(HEADER_TERMINATOR) - position,
        fields,
        block,
    )


def _read_header(read: Reader, position: int, max_bytes: int) -> bytes:
    size = 1024
    while VERSION_LINE.match(window := read(position, size)):
        header, terminator, _ = window.partition(HEADER_TERMINATOR)
        if terminator:
            return header
        if len(window) < size or size > max_bytes:
            raise CorruptRecordError("cut off")
        size *= 8
    raise CorruptRecordError("no version line")


def _fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    matches = list(map(FIELD_LINE.fullmatch, lines))
    if not all(matches):
        raise CorruptRecordError("bad header")
    names = [match[1].lower() for match in matches]
    fields = {name: match[2].rstrip(" \t") for name, match in zip(names, matches)}
    # A duplicate required field indicates a truncated header that runs into the next record's header.
    is_complete = all(names.count(name) == 1 for name in REQUIRED_FIELDS)
    if not is_complete or not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("bad header")
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return it unchanged if the framing is invalid, as some crawlers store it decoded."""
    chunks, position = [], 0
    while size_line := CHUNK_SIZE_LINE.match(body, position):
        start = size_line.end()
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        position = start + size + 2
        if body[start + size : position] != b"\r\n":
            break
        chunks.append(body[start : start + size])
    return body


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check a block against a hex or Base32 digest. Missing digests and unsupported algorithms are accepted."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
