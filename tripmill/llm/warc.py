"""Read and write WARC archives, deduplicating payloads on write."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.llm.http_bodies import Response
from tripmill.llm.task_files import create_output_folder, task_file_name, whole_file
from tripmill.llm.warc_records import format_record
from tripmill.llm.warc_source import WarcDataSource, split_index_name
from tripmill.llm.words import SLICE_BYTES, slice_text_batches
from tripmill.operators.evaluation import compute_metrics
from tripmill.operators.joins import materialize_lookup
from tripmill.storage import Location

PAGE_ID_HEADER = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "problem": pa.string(),
    }
)

# Spark's `conv` and RFC 4648 use different Base32 alphabets.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 of a binary column, as used in WARC digest headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = [F.substring(hex_digest, start, 10) for start in range(1, 41, 10)]
        return F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in chunks))

    # A lambda's argument is evaluated once, which avoids rehashing the payload for each chunk.
    base32_digest = F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]
    return F.translate(base32_digest, _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET)


def write_warc(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    gzip_level: int | None = 1,
    split_bytes: int = 8 * 1024 * 1024,
) -> int:
    """Write one record per page to a new folder, one archive per task, and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the greatest (id, URL)
    is written as a response and the others as revisits of it. Only digests are shuffled to find
    duplicates. Records are timestamped with `date` (default: now) and store the id as
    `WARC-Page-ID`. A hidden index next to each archive lets readers split it about every
    `split_bytes`, and `_SUCCESS` is written last.

    The payload is the full page in UTF-8, or empty if null. A null URL becomes `about:blank`, and a
    null id sorts lowest. Duplicate rows produce identical records. Empty input writes no archives.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, path)
    url = F.make_valid_utf8(F.col(url_col).cast("string"))
    hashed_pages = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", payload_digest("payload"))
    originals = (
        hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("id", "url")).alias("original"), F.count("*").alias("copies")
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_archive, folder, timestamp, gzip_level, split_bytes)
    record_counts = hashed_pages.join(
        materialize_lookup(originals), "digest", "left"
    ).mapInArrow(write, "records long")
    total = compute_metrics(record_counts, records=F.zeroifnull(F.sum("records")))[
        "records"
    ]
    Location(spark, f"{path}/_SUCCESS").make_empty_file()
    return total


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    payloads: bool = True,
    partition_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Read the WARC records that match `where`. See `WarcDataSource` for details.

    Predicates on `record_type` and the other header columns are evaluated before a payload is read
    or decompressed. This enables `spark.sql.python.filterPushdown.enabled`, which Spark requires
    for Python sources with filter pushdown. A folder without archives returns no rows.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = spark.read.format("warc").options(
        payloads=payloads, partition_bytes=partition_bytes
    )
    records = reader.load(Location(spark, path).uri)
    filtered = records if where is None else records.where(where)
    # Spark reuses the filters last pushed into a loaded Python source for all later queries on it.
    # This always-true predicate blocks further pushdown, so the result is safe to filter and reuse.
    return filtered.where(F.spark_partition_id() >= 0)


def read_pages(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    max_inflated_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Return `page_id`, `url`, `html` and `problem` for each HTML page in a crawl.

    Bodies are dechunked, decompressed and decoded with the charset declared by the response or the
    page. If a body is corrupt or decompresses beyond `max_inflated_bytes`, its row is kept with a
    null `html` and the error in `problem`. Revisits, failed requests and non-HTML responses are
    skipped. `where` is pushed down as in `read_warc`. The id is the one stored by `write_warc`,
    falling back to a hash of the record's id and URI. Duplicate records produce duplicate rows.
    """
    predicate = (F.col("record_type") == "response") & (
        F.expr(where) if isinstance(where, str) else where
    )
    stored_id = F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long")
    responses = read_warc(spark, path, predicate).select(
        F.coalesce(stored_id, F.xxhash64("record_id", "target_uri")).alias("page_id"),
        # WARC 1.0 writers may wrap the URI in angle brackets.
        F.regexp_replace("target_uri", "^<(.*)>$", "$1").alias("url"),
        "http_headers",
        "payload",
    )
    return responses.mapInArrow(
        partial(_extract_pages, max_inflated_bytes), from_arrow_schema(_PAGE_SCHEMA)
    )


def _extract_pages(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, column="payload"):
        pages, buffered_bytes = [], 0
        for row in batch.to_pylist():
            response = Response(row["http_headers"] or "")
            if not response.is_page:
                continue
            try:
                html = response.text(row["payload"], max_bytes).encode(errors="replace")
            except ValueError as error:
                pages.append(row | {"problem": str(error)})
                continue
            pages.append(row | {"html": html})
            if (buffered_bytes := buffered_bytes + len(html)) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def _write_archive(
    folder: str,
    date: str,
    level: int | None,
    split_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_text_batches(batches, column="payload")
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = task_file_name(".warc" if level is None else ".warc.gz")
    split_offsets, offset, count = [0], 0, 0
    with whole_file(folder, file_name) as archive:
        for page in chain([first_page], pages):
            if offset - split_offsets[-1] >= split_bytes:
                split_offsets.append(offset)
            offset += archive.write(
                format_record(*_build_record_headers(page, date), level)
            )
            count += 1
    with whole_file(folder, split_index_name(file_name)) as index_file:
        index_file.write("".join(f"{split}\n" for split in split_offsets).encode())
    yield pa.record_batch({"records": [count]})


def _build_record_headers(page: dict, date: str) -> tuple[dict, bytes]:
    page_key = {"id": page["id"], "url": page["url"]}
    is_revisit = page["original"] not in (None, page_key)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_key, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        PAGE_ID_HEADER: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADERS.format(len(page["payload"])).encode()
    if not is_revisit:
        return headers, http_headers + page["payload"]
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _record_id(page["original"], page["digest"])
    headers["WARC-Refers-To-Target-URI"] = page["original"]["url"]
    headers["WARC-Refers-To-Date"] = date
    return headers, http_headers


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page['url']} {page['id']} {digest}').urn}>"
