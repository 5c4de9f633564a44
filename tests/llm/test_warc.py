"""Test WARC archives: round trips, third-party files, splitting and filter pushdown."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource as sources
from pyspark.sql import functions as F

from tests.llm.texts import make_dataframe, generate_text, write_tables
from tripmill.llm.jobs import archived_pages
from tripmill.llm.warc import read_warc, write_warc
from tripmill.llm.warc_records import format_record
from tripmill.llm.warc_source import WarcReader

# Synthetic pages, including a payload that mimics a WARC record and a header injection URL.
PAGES = [
    (1, "http://a.example/é", "<p>same</p>"),
    (7, "http://b.example/\r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (4, "http://c.example/", None),
    (5, "http://c.example/", ""),
    (6, "http://d.example/", "😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://e.example/", generate_text(random.Random(1), 200_000)),
]


def make_warc_record(
    record_type: str, block: bytes, level: int | None = None, **headers
) -> bytes:
    return format_record(
        {"WARC-Type": record_type, "WARC-Target-URI": headers.get("uri")}, block, level
    )


def read(folder, *filters, partition_bytes: int = 10**9) -> list[dict]:
    reader = WarcReader(str(folder), True, partition_bytes)
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.usefixtures("either_join")
def test_duplicate_payloads_become_revisits_of_highest_page_id(spark, tmp_path):
    pages = [*PAGES, PAGES[0], PAGES[1], (None, "u", "")]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_page_id = max(
            other[0] for other in PAGES if (other[2] or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if page_id == max_page_id else ("revisit", max_page_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    archived_df = archived_pages(spark, write_tables(tmp_path, pages=pages))
    assert Counter(archived_df.collect()) == Counter(expected)


@pytest.mark.parametrize("level", [None, 1])
def test_split_archives_return_each_payload_exactly_once(spark, tmp_path, level):
    pages = make_dataframe(spark, PAGES, "pages").coalesce(1)
    date = datetime(2020, 1, 2, tzinfo=UTC)
    options = {
        "min_revisit_bytes": 100,
        "date": date,
        "gzip_level": level,
        "split_bytes": 1,
    }
    assert write_warc(pages, str(tmp_path), **options) == len(PAGES)

    rows = read(tmp_path, partition_bytes=100)

    assert len(WarcReader(str(tmp_path), True, 100).partitions()) == len(PAGES)
    assert [row["payload"].decode() for row in rows] == [
        page[2] or "" for page in PAGES
    ]
    assert {(row["record_type"], row["date"]) for row in rows} == {("response", date)}
    (archive,) = tmp_path.glob("part-*")
    data = archive.read_bytes()
    assert (gzip.decompress(data) if level else data).count(b"\nWARC-Record-ID") == len(
        PAGES
    )


def test_reads_gzip_members_without_skip_length(tmp_path):
    folded_record = b"WARC/1.0\r\nwarc-type: metadata\r\nNote: a\r\n  b\r\n"
    folded_record += b"Content-Length: 1\r\n\r\nx\r\n\r\n"
    members = [
        make_warc_record("resource", random.Random(2).randbytes(3_000_000)),
        folded_record,
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, members * 2)))
    rows = read(tmp_path, sources.EqualTo(("record_type",), "metadata"))
    assert [(dict(row["headers"])["note"], row["payload"]) for row in rows] == [
        ("a b", b"x")
    ] * 2
    assert [len(row["payload"]) for row in read(tmp_path)] == [3_000_000, 1] * 2


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    skipped_record = make_warc_record("resource", random.Random(3).randbytes(50_000), 1)
    # Corrupt only the end of the record so that the headers remain readable.
    corrupt_record = skipped_record[:-1000] + bytes(1000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + make_warc_record("metadata", b"fine", 1)
    )
    filtered_df = read_warc(
        spark, str(tmp_path), "record_type = 'metadata' AND length(payload) > 0"
    )
    assert filtered_df.select("payload").collect() == [(b"fine",)]
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 2
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read(tmp_path)


@pytest.mark.parametrize("level", [None, 1])
def test_truncated_archive_raises_on_read(tmp_path, level):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("resource", random.Random(4).randbytes(9000), level)[:-50]
    )
    for filters in ([], [sources.IsNull(("record_type",))]):
        with pytest.raises(ValueError, match="damaged"):
            read(tmp_path, *filters)


def test_filter_pushdown_uses_sql_null_semantics_for_missing_headers(spark, tmp_path):
    records = [
        make_warc_record("a", b"0", uri="http://x"),
        make_warc_record("b", b"11", uri="ftp://y"),
        make_warc_record("c", b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    for condition, expected_types in {
        "NOT target_uri LIKE 'http%'": "b",
        "NOT target_uri <=> 'http://x' AND record_type IN ('a', 'c')": "c",
        "content_length >= 1 AND date IS NULL": "ab",
    }.items():
        rows = read_warc(spark, str(tmp_path), condition).collect()
        assert "".join(row.record_type for row in rows) == expected_types


def test_filters_do_not_leak_between_queries_on_same_dataframe(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("a", b"") + make_warc_record("b", b"") * 2
    )
    records = read_warc(spark, str(tmp_path))
    first, second = (
        records.filter(F.col("record_type") == record_type) for record_type in "ab"
    )
    assert [first.count(), records.count(), first.union(second).count()] == [1, 3, 3]
