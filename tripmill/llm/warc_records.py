"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or one gzip member per record."""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_HEADER_CHUNK_BYTES = 512
_SKIP_CHUNK_BYTES = 1024 * 1024

# A gzip header whose extra field `sl` stores the member's compressed and uncompressed size. Wget
# writes the same field; readers that support it can skip a record without decompressing it.
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_HEADER_PREFIX = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00"
_SKIP_FIELD = "<4sII"
_SKIP_FIELD_NAME = b"sl\x08\x00"
_GZIP_TRAILER = "<II"
_GZIP_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + struct.calcsize(_SKIP_FIELD)

_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


def format_record(
    headers: Mapping[str, object], block: bytes, level: int | None
) -> bytes:
    """Serialize a record, compressing it as a gzip member unless `level` is None.

    Headers set to None are omitted, and control characters in values are percent-encoded.
    """
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    lines = ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    warc_header = "\r\n".join(
        _CONTROL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    record = warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE
    if level is None:
        return record
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    member_size = _GZIP_HEADER_BYTES + len(compressed) + struct.calcsize(_GZIP_TRAILER)
    gzip_header = _GZIP_HEADER_PREFIX + struct.pack(
        _SKIP_FIELD, _SKIP_FIELD_NAME, member_size, len(record)
    )
    return (
        gzip_header
        + compressed
        + struct.pack(_GZIP_TRAILER, zlib.crc32(record), len(record))
    )


class Record:
    """A WARC record with parsed `headers` (lowercase keys) and a lazily read content block."""

    def __init__(self, file: BinaryIO, offset: int):
        file.seek(offset)
        leading_bytes = file.read(_GZIP_HEADER_BYTES)
        file.seek(offset)
        self.offset = offset
        self._source = (
            _GzipMemberReader(file, leading_bytes)
            if leading_bytes.startswith(_GZIP_MAGIC)
            else _UncompressedReader(file)
        )
        buffer = bytearray()
        while (
            header_end := buffer.find(
                _BLANK_LINE, max(0, len(buffer) - 2 * _HEADER_CHUNK_BYTES)
            )
        ) < 0:
            chunk = self._source.read(_HEADER_CHUNK_BYTES)
            buffer += chunk
            if (
                not chunk
                or not buffer.startswith(b"WARC/")
                or len(buffer) > _MAX_HEADER_BYTES
            ):
                raise ValueError(f"no WARC header at byte {offset}")
        lines = _LINE_FOLD_PATTERN.sub(
            " ", buffer[:header_end].decode(errors="replace")
        ).split("\r\n")[1:]
        fields = (line.partition(":") for line in lines)
        self.headers = {
            name.strip().lower(): value.strip(" \t") for name, _, value in fields
        }
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError(f"the record at byte {offset} has no length")
        self.length = int(self.headers["content-length"])
        self._taken = bytes(buffer[header_end + len(_BLANK_LINE) :])

    def block(self) -> bytes:
        """Read the content block. A gzip member is read to its end, which verifies its checksum."""
        self._taken += self._source.read(
            max(0, self.length + len(_BLANK_LINE) - len(self._taken))
        )
        if self._taken[self.length : self.length + len(_BLANK_LINE)] != _BLANK_LINE:
            raise ValueError(
                f"the record at byte {self.offset} is not as long as it says"
            )
        return self._taken[: self.length]

    def end(self) -> int:
        """Return the offset of the next record, reading as little data as possible."""
        return self._source.end(self.length + len(_BLANK_LINE) - len(self._taken))


def iter_records(file: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records in the byte range [start, stop)."""
    while start < stop:
        record = Record(file, start)
        yield record
        start = record.end()
    if start > stop:
        raise ValueError(f"the last record before byte {stop} is cut off")


class _UncompressedReader:
    def __init__(self, file: BinaryIO):
        self._file = file

    def read(self, size: int) -> bytes:
        return self._file.read(size)

    def end(self, remaining_bytes: int) -> int:
        return self._file.tell() + remaining_bytes


class _GzipMemberReader:
    """Decompresses a gzip member incrementally, only as far as requested."""

    def __init__(self, file: BinaryIO, gzip_header: bytes):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._end = None
        if len(gzip_header) == _GZIP_HEADER_BYTES and gzip_header[3] & 0x04:
            name, size, _ = struct.unpack_from(
                _SKIP_FIELD, gzip_header, len(_GZIP_HEADER_PREFIX)
            )
            if name == _SKIP_FIELD_NAME and size > _GZIP_HEADER_BYTES:
                self._end = file.tell() + size

    def read(self, size: int) -> bytes:
        chunks = []
        while size and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(size, 4096)
            )
            chunks.append(self._inflater.decompress(compressed, size))
            if not compressed and not chunks[-1]:
                raise ValueError("a gzip member is cut off")
            size -= len(chunks[-1])
        return b"".join(chunks)

    def end(self, remaining_bytes: int) -> int:
        if self._end is not None:
            return self._end
        while not self._inflater.eof:
            remaining_bytes -= len(self.read(_SKIP_CHUNK_BYTES))
        if remaining_bytes < 0:
            raise ValueError(
                "a gzip member holds several records; compress them one by one"
            )
        return self._file.tell() - len(self._inflater.unused_data)
