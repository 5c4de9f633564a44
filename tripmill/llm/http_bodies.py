"""Decode crawled HTTP responses into page text (RFC 9110 and 9112)."""

import codecs
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

_PAGE_TYPES = ("", "text/html", "application/xhtml+xml")

# Maps HTTP content encodings to Arrow codec names.
_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets as their supersets.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
}
# A page must declare its charset within this many bytes of the start.
_CHARSET_SNIFF_BYTES = 1024

_SUCCESS_STATUS_PATTERN = re.compile(r"HTTP/\S+ +2\d\d\b")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+) *(?:;[^\n]*)?\r?\n")
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""


class Response:
    """The status line and headers of an HTTP response. Repeated headers are joined by commas."""

    def __init__(self, head: str):
        self._status, *header_lines = head.split("\r\n")
        self._fields = [line.lower().partition(":") for line in header_lines]

    @property
    def is_page(self) -> bool:
        """Whether the status is 2xx and the content type is HTML or unspecified."""
        media_type = re.split("[;,]", self._field("content-type"))[0].strip()
        return (
            bool(_SUCCESS_STATUS_PATTERN.match(self._status))
            and media_type in _PAGE_TYPES
        )

    def text(self, body: bytes, max_bytes: int) -> str:
        """Dechunk, decompress and decode the body, or raise a ValueError with the reason."""
        encodings = (
            f"{self._field('content-encoding')},{self._field('transfer-encoding')}"
        )
        for encoding in reversed(encodings.replace(",", " ").split()):
            body = _decode_content(encoding, body, max_bytes) if body else body
        for charset in self._charsets(body):
            try:
                codec_name = codecs.lookup(charset).name
                return body.decode(
                    _CHARSET_SUPERSETS.get(codec_name, codec_name), "replace"
                )
            except (LookupError, UnicodeError):
                continue
        try:
            return body.decode()
        except UnicodeDecodeError:
            return body.decode("cp1252", "replace")

    def _field(self, header_name: str) -> str:
        return ",".join(
            value.strip() for name, _, value in self._fields if name == header_name
        )

    def _charsets(self, body: bytes) -> Iterator[str]:
        """Yield declared charsets in order of precedence: BOM, Content-Type header, meta tag."""
        yield from (
            name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
        )
        yield from re.findall(_CHARSET_PATTERN, self._field("content-type"))
        prefix = body[:_CHARSET_SNIFF_BYTES].decode("ascii", "replace").lower()
        # Ignore UTF-16 declarations: a meta tag readable as ASCII cannot be UTF-16 encoded.
        meta_charsets = re.findall(f"<meta[^>]*?{_CHARSET_PATTERN}", prefix)
        yield from (name for name in meta_charsets if not name.startswith("utf-16"))


def _decode_content(encoding: str, body: bytes, max_bytes: int) -> bytes:
    if encoding == "identity":
        return body
    if encoding == "chunked":
        return _decode_chunked(body)
    if encoding != "deflate" and encoding not in _CODECS:
        raise ValueError(f"unknown coding {encoding}")
    try:
        decompressed = _decompress(encoding, body, max_bytes + 1)
    except (OSError, zlib.error) as error:
        raise ValueError(f"damaged {encoding} body") from error
    if len(decompressed) > max_bytes:
        raise ValueError(f"inflates to over {max_bytes} bytes")
    return decompressed


def _decompress(encoding: str, body: bytes, read_limit: int) -> bytes:
    if encoding == "deflate":
        # Servers send deflate with or without the two-byte zlib header.
        has_zlib_header = (
            body[0] & 0x0F == zlib.DEFLATED and int.from_bytes(body[:2]) % 31 == 0
        )
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
        )
        decompressed = decompressor.decompress(body, read_limit)
        if len(decompressed) < read_limit and not decompressor.eof:
            raise zlib.error("cut off")
        return decompressed
    decompressed = bytearray()
    with pa.CompressedInputStream(pa.BufferReader(body), _CODECS[encoding]) as stream:
        while len(decompressed) < read_limit and (chunk := stream.read(256 * 1024)):
            decompressed += chunk
    return bytes(decompressed)


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Some crawlers store it already decoded but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    if chunks:
        raise ValueError("damaged chunked body")
    return body
