"""Tests for decoding crawled HTTP responses. All responses, even corrupt ones, are synthetic."""

import gzip
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripmill.llm.cli import main
from tripmill.llm.http_bodies import Response
from tripmill.llm.warc import PAGE_ID_HEADER, read_pages
from tripmill.llm.warc_records import format_record

PAGE = "<p>café €5</p>"
BODY = PAGE.encode()
CYRILLIC = '<META Charset="koi8-r">мир'


def encode_chunked(body: bytes) -> bytes:
    return b"3;note\r\n%b\r\n%X\r\n%b\r\n0\r\n\r\n" % (
        body[:3],
        len(body) - 3,
        body[3:],
    )


def decode_body(headers: str, body: bytes) -> str:
    return Response(f"HTTP/1.1 200 OK\r\n{headers}").text(body, max_bytes=1000)


@pytest.mark.parametrize(
    ("fields", "body"),
    [
        ("Transfer-Encoding: chunked", encode_chunked(BODY)),
        ("Transfer-Encoding: chunked", BODY),
        (
            "Transfer-Encoding: Chunked\r\ncontent-encoding: gzip",
            encode_chunked(gzip.compress(BODY)),
        ),
        ("Content-Encoding: deflate", zlib.compress(BODY)),
        ("Content-Encoding: deflate", zlib.compress(BODY, wbits=-zlib.MAX_WBITS)),
        ("Content-Encoding: br", pa.compress(BODY, "brotli", asbytes=True)),
        ("Content-Encoding: identity, zstd", pa.compress(BODY, "zstd", asbytes=True)),
        ("Content-Type: text/html; charset=ISO-8859-1", PAGE.encode("cp1252")),
        ("Content-Type: text/html; charset=koi8-r", PAGE.encode("utf-16")),
        ("Content-Type: text/html; charset=unheard-of", BODY),
        ("Content-Type: text/html; charset=base64", PAGE.encode("cp1252")),
    ],
)
def test_decodes_http_encodings_and_charsets(fields, body):
    assert decode_body(fields, body) == PAGE
    assert decode_body(fields, b"") == ""


def test_uses_meta_charset_unless_header_overrides_it():
    assert decode_body("", CYRILLIC.encode("koi8-r")) == CYRILLIC
    assert (
        decode_body("Content-Type: text/html; charset=utf-8", CYRILLIC.encode())
        == CYRILLIC
    )


@pytest.mark.parametrize(
    ("fields", "body", "problem"),
    [
        ("Transfer-Encoding: chunked", encode_chunked(BODY)[:-9], "damaged"),
        ("Content-Encoding: gzip", gzip.compress(BODY)[:-12], "damaged"),
        ("Content-Encoding: deflate", zlib.compress(BODY)[:-8], "damaged"),
        ("Content-Encoding: gzip", gzip.compress(bytes(10**4)), "over 1000 bytes"),
        ("Content-Encoding: squeeze", BODY, "unknown"),
    ],
)
def test_raises_instead_of_returning_partial_body(fields, body, problem):
    with pytest.raises(ValueError, match=problem):
        decode_body(fields, body)


def test_pages_command_writes_one_row_per_fetched_page(spark, tmp_path):
    records = [
        (
            "response",
            1,
            "200 OK\r\nContent-Encoding: gzip",
            gzip.compress(BODY * 200_000),
        ),
        ("response", None, "200 OK\r\nContent-Type: text/html", BODY),
        ("response", 3, "200 OK\r\nContent-Encoding: gzip", BODY),
        ("response", 4, "404 Not Found", BODY),
        ("response", 5, "200 OK\r\nContent-Type: image/png", BODY),
        ("revisit", 6, "200 OK", b""),
    ]
    archive = tmp_path / "crawl.warc.gz"
    with archive.open("wb") as file:
        for index, (record_type, page_id, head, body) in enumerate(records):
            headers = {
                "WARC-Type": record_type,
                "WARC-Target-URI": f"<http://a.example/{index}>",
            }
            headers |= {PAGE_ID_HEADER: page_id, "Content-Type": "application/http"}
            file.write(
                format_record(headers, f"HTTP/1.1 {head}\r\n\r\n".encode() + body, 1)
            )

    main(["pages", "--input", str(archive), "--output", f"{tmp_path}/pages"], spark)

    pages = pq.read_table(tmp_path / "pages").sort_by("url").to_pydict()
    assert pages["url"] == [f"http://a.example/{index}" for index in range(3)]
    assert pages["html"] == [PAGE * 200_000, PAGE, None]
    assert pages["problem"] == [None, None, "damaged gzip body"]
    assert pages["page_id"][::2] == [1, 3] and None not in pages["page_id"]
    assert read_pages(spark, str(archive), "target_uri LIKE '%/3>'").collect() == []
