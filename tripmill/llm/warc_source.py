"""The `warc` data source: one row per record, with filters on headers applied before payloads."""

import io
import operator
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import datasource as sources

from tripmill.llm.task_files import resolve_uri
from tripmill.llm.warc_records import Record, iter_records

SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")

_TEXT_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_HEADER_COLUMNS = {
    **dict.fromkeys(_TEXT_HEADERS, ("string", pa.string())),
    "date": ("timestamp", pa.timestamp("us", "UTC")),
    "content_length": ("long", pa.int64()),
    "file": ("string", pa.string()),
    "offset": ("long", pa.int64()),
}
_COLUMNS = _HEADER_COLUMNS | {
    "headers": ("map<string, string>", pa.map_(pa.string(), pa.string())),
    "http_headers": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
}

_COMPARISONS = {
    sources.EqualTo: operator.eq,
    sources.GreaterThan: operator.gt,
    sources.GreaterThanOrEqual: operator.ge,
    sources.LessThan: operator.lt,
    sources.LessThanOrEqual: operator.le,
    sources.StringStartsWith: str.startswith,
    sources.StringEndsWith: str.endswith,
    sources.StringContains: operator.contains,
    sources.In: lambda value, listed: value in listed
    or (None if None in listed else False),
}
_NULL_AWARE_FILTERS = (sources.IsNull, sources.IsNotNull, sources.EqualNullSafe)

_BATCH_BYTES = 4 * 1024 * 1024
_HEADER_BYTES = 1024
_BUFFER_BYTES = 256 * 1024


def split_index_name(archive_name: str) -> str:
    """Name the hidden file that lists offsets at which an archive can be split, one per line."""
    return f".{archive_name}.splits"


class WarcDataSource(sources.DataSource):
    """Reads an archive, or all archives in a folder and below it.

    Options: `path`, a URI or an absolute path; `payloads`, false to read headers only and leave
    `http_headers` and `payload` null; `partition_bytes`, about how much one task reads.

    The payload of an HTTP record is what follows its HTTP headers, as it was sent. That of any
    other record is its block. A damaged archive fails the read, naming the file and the place.

    Load it anew for each filter, or go through `read_warc`, whose result is safe to use again.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"`{name}` {kind}" for name, (kind, _) in _COLUMNS.items())

    def reader(self, schema) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            self.options.get("payloads", "true").lower() == "true",
            int(self.options.get("partition_bytes", 128 * 1024 * 1024)),
        )


@dataclass
class WarcPartition(sources.InputPartition):
    """What one task reads: (path, start, stop) of one or more archives, cut between records."""

    value: list[tuple[str, int, int]]


class WarcReader(sources.DataSourceReader):
    """Plans the partitions and reads them."""

    def __init__(self, uri: str, payloads: bool, partition_bytes: int):
        self._uri = uri
        self._payloads = payloads
        self._partition_bytes = partition_bytes
        self._filters: list[sources.Filter] = []

    def pushFilters(self, filters: list[sources.Filter]) -> Iterable[sources.Filter]:
        """Take over the filters that a record's headers decide, and hand back the others."""
        self._filters = [test for test in filters if _is_header_filter(test)]
        return [test for test in filters if not _is_header_filter(test)]

    def partitions(self) -> list[WarcPartition]:
        """Pack small archives together, and cut large ones where their list of splits allows."""
        planned, room = [], 0
        for path, start, stop in self._stretches():
            if stop - start > room:
                planned.append(WarcPartition([]))
                room = self._partition_bytes
            planned[-1].value.append((path, start, stop))
            room -= stop - start
        return planned or [WarcPartition([])]

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        """Yield the wanted records in batches of bounded size."""
        schema = pa.schema((name, kind) for name, (_, kind) in _COLUMNS.items())
        rows, size = [], 0
        for row in self._rows(partition):
            rows.append(row)
            size += _HEADER_BYTES + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _stretches(self) -> Iterator[tuple[str, int, int]]:
        files, root = resolve_uri(self._uri)
        for archive in _list_archives(files, root):
            splits = posixpath.join(
                posixpath.dirname(archive.path), split_index_name(archive.base_name)
            )
            cuts = {0, archive.size}
            if (
                archive.size > self._partition_bytes
                and files.get_file_info(splits).is_file
            ):
                with files.open_input_file(splits) as listing:
                    cuts.update(map(int, listing.read().split()))
            yield from ((archive.path, *stretch) for stretch in pairwise(sorted(cuts)))

    def _rows(self, partition: WarcPartition) -> Iterator[dict]:
        files, _ = resolve_uri(self._uri)
        for path, start, stop in partition.value:
            try:
                with io.BufferedReader(
                    files.open_input_file(path), _BUFFER_BYTES
                ) as file:
                    for record in iter_records(file, start, stop):
                        row = _header_row(record, path)
                        if all(_evaluate_filter(test, row) for test in self._filters):
                            yield row | _read_content(record) if self._payloads else row
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _list_archives(files: FileSystem, root: str) -> list[FileInfo]:
    if (given := files.get_file_info(root)).is_file:
        return [given]

    def is_archive(found: FileInfo) -> bool:
        names = posixpath.relpath(found.path, root).split("/")
        hidden = any(name.startswith(("_", ".")) for name in names)
        return found.is_file and found.path.endswith(SUFFIXES) and not hidden

    listed = files.get_file_info(FileSelector(root, recursive=True))
    return sorted(filter(is_archive, listed), key=operator.attrgetter("path"))


def _header_row(record: Record, path: str) -> dict:
    row = {
        column: record.headers.get(header) for column, header in _TEXT_HEADERS.items()
    }
    row |= {
        "date": _parse_timestamp(record.headers.get("warc-date", "")),
        "content_length": record.length,
    }
    return row | {
        "file": path,
        "offset": record.offset,
        "headers": list(record.headers.items()),
    }


def _parse_timestamp(text: str) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.replace(tzinfo=parsed.tzinfo or UTC)


def _read_content(record: Record) -> dict:
    block = record.block()
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": block}
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    return {"http_headers": http_headers.decode("latin-1"), "payload": payload}


def _is_header_filter(test: sources.Filter) -> bool:
    if isinstance(test, sources.Not):
        return _is_header_filter(test.child)
    known = type(test) in _COMPARISONS or isinstance(test, _NULL_AWARE_FILTERS)
    return known and len(test.attribute) == 1 and test.attribute[0] in _HEADER_COLUMNS


def _evaluate_filter(test: sources.Filter, row: dict) -> bool | None:
    """Evaluate a filter as SQL does: a comparison with a missing header gives None."""
    if isinstance(test, sources.Not):
        holds = _evaluate_filter(test.child, row)
        return None if holds is None else not holds
    value = row[test.attribute[0]]
    if isinstance(test, sources.EqualNullSafe):
        return value == test.value
    if isinstance(test, _NULL_AWARE_FILTERS):
        return (value is None) == isinstance(test, sources.IsNull)
    return None if value is None else _COMPARISONS[type(test)](value, test.value)
