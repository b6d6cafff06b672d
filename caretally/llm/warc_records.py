"""Parse and serialize WARC records (ISO 28500), uncompressed or as gzip members.

A record's header is parsed eagerly and its block is read lazily. Members written by this module
store their length in the gzip extra field ``sl``, so a reader can seek past blocks it does not
need. Members without that field are skipped by decompressing them in chunks and discarding the output.
"""

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property

VERSION = "WARC/1.1"
END_OF_RECORD = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with no timestamp and one eight-byte extra field, "sl", for the member's sizes.
_SKIPPABLE_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_MEMBER_SIZES_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_SKIPPABLE_MEMBER_PREFIX) + struct.calcsize(
    _MEMBER_SIZES_FORMAT
)
# Approximate size of a record header. Skipping a record decompresses little more than this.
_HEADER_BYTES = 1024
_READ_CHUNK_BYTES = 1 << 16

_BLANK_LINES = (b"\r\n", b"\n")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


class WarcError(ValueError):
    """Raised when an archive is malformed or a record cannot be serialized as valid WARC."""


class HeaderFields:
    """Header fields with case-insensitive names. Values of a repeated field are joined with commas."""

    def __init__(self, lines: Iterable[bytes]) -> None:
        self._fields: dict[str, list[str]] = {}
        field = None
        for line in lines:
            text = line.decode(errors="replace")
            if text[0] in " \t" and field:
                field[1] += " " + text.strip(" \t\r\n")
            elif ":" in text:
                name, value = (part.strip(" \t\r\n") for part in text.split(":", 1))
                field = self._fields.setdefault(name.lower(), [name, ""])
                field[1] = f"{field[1]}, {value}" if field[1] else value

    def get(self, name: str) -> str | None:
        """Return the value of a field, or None if it is missing."""
        field = self._fields.get(name.lower())
        return field and field[1]

    def items(self) -> list[tuple[str, str]]:
        """Return all (name, value) pairs in their original order."""
        return [(name, value) for name, value in self._fields.values()]


class Record:
    """The record at the current stream position. Its block is readable until the scan advances."""

    def __init__(
        self, stream: io.BufferedReader, version: bytes, file: str, offset: int
    ) -> None:
        self.file, self.offset = file, offset
        self._stream = stream
        lines = _read_header_lines(stream)
        self.headers = HeaderFields(lines)
        content_length = self.headers.get("Content-Length") or ""
        if not content_length.isdecimal():
            raise WarcError("a record has no Content-Length")
        self.unread = int(content_length)
        self.size = (
            len(version) + sum(map(len, lines)) + self.unread + len(END_OF_RECORD)
        )

    @property
    def http_status(self) -> int | None:
        """The status code, or None if the block is not an HTTP response."""
        status_match = _STATUS_LINE_PATTERN.match(b"".join(self._http_head[:1]))
        return status_match and int(status_match[1])

    @cached_property
    def http_headers(self) -> HeaderFields:
        """The HTTP headers, which are empty if the block is not an HTTP message."""
        return HeaderFields(self._http_head[1:])

    @property
    def payload(self) -> bytes:
        """The HTTP body with chunked encoding removed, or the whole block if it is not HTTP."""
        is_chunked = (
            "chunked" in (self.http_headers.get("Transfer-Encoding") or "").lower()
        )
        return _decode_chunked_body(self._body) if is_chunked else self._body

    @property
    def block(self) -> bytes:
        """The raw content block."""
        return b"".join([*self._http_head, self._body])

    def pass_over(self) -> None:
        """Advance the stream to the end of the record."""
        if self._stream.seekable():
            self._stream.seek(self.unread, io.SEEK_CUR)
        else:
            while self.unread:
                self._take(min(self.unread, _READ_CHUNK_BYTES))
        if self._stream.readline(2) not in _BLANK_LINES:
            raise WarcError("a record does not end where its Content-Length says")

    @cached_property
    def _http_head(self) -> list[bytes]:
        if (
            not (self.headers.get("Content-Type") or "")
            .lower()
            .startswith("application/http")
        ):
            return []
        lines = _read_header_lines(self._stream, self.unread)
        self.unread -= sum(map(len, lines))
        return lines

    @cached_property
    def _body(self) -> bytes:
        """The bytes after the HTTP headers. ``_http_head`` must be read first."""
        return self._take(self.unread)

    def _take(self, n_bytes: int) -> bytes:
        data = self._stream.read(n_bytes)
        if len(data) < n_bytes:
            raise WarcError("a record is cut off")
        self.unread -= n_bytes
        return data


def scan_records(
    stream: io.BufferedReader, file: str, start: int, stop: int
) -> Iterator[Record]:
    """Yield the records between two offsets, each at a record or member boundary or at EOF."""
    stream.seek(start)
    while _skip_blank_lines(stream) and (offset := stream.tell()) < stop:
        prefix = stream.read(_MEMBER_HEADER_BYTES)
        stream.seek(offset)
        if not prefix.startswith(_GZIP_MAGIC):
            record = _read_record(stream, file, offset)
            yield record
            record.pass_over()
            continue
        compressed_size, uncompressed_size = _parse_member_sizes(prefix)
        member = io.BufferedReader(_GzipMemberReader(stream), _HEADER_BYTES)
        while _skip_blank_lines(member):
            record = _read_record(member, file, offset)
            yield record
            if (
                record.unread
                and record.size == uncompressed_size
                and 0 < compressed_size <= stop - offset
            ):
                stream.seek(offset + compressed_size)
                break
            record.pass_over()


def encode(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, setting Content-Length from the block and omitting fields set to None."""
    lines = [
        f"{name}: {value}"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    if invalid_lines := [line for line in lines if "\r" in line or "\n" in line]:
        raise WarcError(f"a header holds a line break: {invalid_lines[0]!r}")
    header = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, END_OF_RECORD])


def as_member(record: bytes) -> bytes:
    """Compress a record into a gzip member that stores its own length."""
    deflated = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    body_and_trailer = deflated + struct.pack(
        _MEMBER_SIZES_FORMAT, zlib.crc32(record), len(record)
    )
    sizes = struct.pack(
        _MEMBER_SIZES_FORMAT, _MEMBER_HEADER_BYTES + len(body_and_trailer), len(record)
    )
    return _SKIPPABLE_MEMBER_PREFIX + sizes + body_and_trailer


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. Once it is exhausted, the stream is at the member's end."""

    def __init__(self, stream: io.BufferedReader) -> None:
        self._packed = stream
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressor, decompressed = self._inflater, b""
        while not decompressed and not decompressor.eof:
            compressed = decompressor.unconsumed_tail or self._packed.read(
                min(len(buffer), _READ_CHUNK_BYTES)
            )
            try:
                decompressed = decompressor.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise WarcError(f"a gzip member is damaged: {error}") from error
            if decompressor.eof:
                self._packed.seek(-len(decompressor.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise WarcError("a gzip member is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_record(stream: io.BufferedReader, file: str, offset: int) -> Record:
    version = stream.readline(_HEADER_BYTES)
    if not version.startswith(b"WARC/"):
        raise WarcError(f"a record starts with {version[:20]!r}")
    return Record(stream, version, file, offset)


def _read_header_lines(
    stream: io.BufferedReader, max_bytes: int = 1 << 62
) -> list[bytes]:
    """Read lines up to and including the first blank line."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in _BLANK_LINES:
            break
    return lines


def _skip_blank_lines(stream: io.BufferedReader) -> bool:
    """Skip line breaks and return whether any data remains."""
    while (next_byte := stream.peek(1)[:1]) in (b"\r", b"\n"):
        stream.read(1)
    return bool(next_byte)


def _parse_member_sizes(header: bytes) -> tuple[int, int]:
    if (
        len(header) == _MEMBER_HEADER_BYTES
        and header[3] & 4
        and header[12:16] == _SKIPPABLE_MEMBER_PREFIX[12:]
    ):
        return struct.unpack_from(
            _MEMBER_SIZES_FORMAT, header, len(_SKIPPABLE_MEMBER_PREFIX)
        )
    return 0, 0


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it is not chunked.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
        if not chunks[-1] or position >= len(body):
            return b"".join(chunks)
    return body
