"""Read a storage zone's file listing, headers and lines as DataFrames.

Spark's built-in file sources skip empty and hidden files, provide no line numbers and cannot read
just a header. Here Spark distributes folders, files or byte ranges, and tasks open them with Arrow.
"""

import codecs
import io
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.storage import Location

RANGE_BYTES = 16 * 1024 * 1024

# Folders down to this depth are listed in parallel; each deeper subtree is listed by one task.
_PARALLEL_LISTING_DEPTH = 2

Batches = Iterator[pa.RecordBatch]


def list_files(
    spark: SparkSession, zone: str, folder: str = "", deep: bool = True
) -> DataFrame:
    """List each file's `file_path`, relative to the zone root, and `size_bytes`.

    Empty and hidden files are included. A missing folder returns no rows.
    """
    uri = Location(spark, zone).uri
    schema = "file_path string, size_bytes long"
    # A null size marks a folder that has not been listed yet.
    entries = spark.range(1, numPartitions=1).select(
        F.lit(folder).alias("file_path"), F.lit(None).cast("long").alias("size_bytes")
    )
    for _ in range(_PARALLEL_LISTING_DEPTH if deep else 0):
        entries = _repartition_for_io(
            entries.mapInArrow(partial(_expand_folders, uri, False), schema)
        )
    return entries.mapInArrow(partial(_expand_folders, uri, deep), schema).dropna()


def read_headers(zone: str, files: DataFrame) -> DataFrame:
    """Return `file_path`, `header` and `has_records`, reading only the start of each listed file.

    The header is the first non-blank line, or null if there is none.
    """
    read_partition = partial(_read_headers, Location(files.sparkSession, zone).uri)
    return _repartition_for_io(files).mapInArrow(
        read_partition, "file_path string, header string, has_records boolean"
    )


def read_lines(
    zone: str, files: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return one row per line of the listed files: `file_path`, 1-based `line_no` and `line_text`.

    Joining a file's lines with line feeds reproduces its exact text. Large files are read in parallel
    byte ranges, after a first pass has counted the line feeds before each range.
    """
    uri = Location(files.sparkSession, zone).uri
    start_offsets = F.sequence(F.lit(0).cast("long"), "size_bytes", F.lit(range_bytes))
    ranges = files.select("file_path", F.explode(start_offsets).alias("start"))
    line_feed_counts = _repartition_for_io(ranges).mapInArrow(
        partial(_count_line_feeds, uri, range_bytes),
        "file_path string, start long, feeds long",
    )
    running_total = F.sum("feeds").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    return _repartition_for_io(
        line_feed_counts.withColumn("feeds_before", running_total - F.col("feeds"))
    ).mapInArrow(
        partial(_read_ranges, uri, range_bytes),
        "file_path string, line_no long, line_text string",
    )


def open_zone(uri: str) -> tuple[fs.FileSystem, str]:
    """Return a zone's Arrow file system and its root path, with a trailing slash."""
    filesystem, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return filesystem, root.rstrip("/") + "/"


def _repartition_for_io(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, since each row is tiny but triggers heavy I/O."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)


def _expand_folders(uri: str, recursive: bool, batches: Batches) -> Batches:
    filesystem, root = open_zone(uri)
    for batch in batches:
        yield batch.drop_null()
        for folder in batch.filter(pc.is_null(batch["size_bytes"]))[
            "file_path"
        ].to_pylist():
            selector = fs.FileSelector(
                root + folder, allow_not_found=True, recursive=recursive
            )
            entries = filesystem.get_file_info(selector)
            paths = [entry.path.removeprefix(root) for entry in entries]
            sizes = [entry.size if entry.is_file else None for entry in entries]
            yield pa.record_batch([paths, sizes], schema=batch.schema)


def _read_headers(uri: str, batches: Batches) -> Batches:
    filesystem, root = open_zone(uri)
    for batch in batches:
        headers, has_records = [], []
        for path in batch["file_path"].to_pylist():
            with io.BufferedReader(filesystem.open_input_file(root + path)) as stream:
                lines = _iter_non_blank_lines(stream)
                headers.append(next(lines, None))
                has_records.append(next(lines, None) is not None)
        yield pa.record_batch(
            {
                "file_path": batch["file_path"],
                "header": pa.array(headers, pa.string()),
                "has_records": pa.array(has_records, pa.bool_()),
            }
        )


def _iter_non_blank_lines(stream: io.BufferedReader) -> Iterator[str]:
    for index, line in enumerate(stream):
        text = line.removesuffix(b"\n").removesuffix(b"\r")
        if index == 0:
            text = text.removeprefix(codecs.BOM_UTF8)
        if text.strip(b" "):
            yield text.decode(errors="replace")


def _count_line_feeds(uri: str, range_bytes: int, batches: Batches) -> Batches:
    filesystem, root = open_zone(uri)
    for batch in batches:
        line_feed_counts = []
        for byte_range in batch.to_pylist():
            with filesystem.open_input_file(root + byte_range["file_path"]) as stream:
                line_feed_counts.append(
                    stream.read_at(range_bytes, byte_range["start"]).count(b"\n")
                )
        yield batch.append_column("feeds", pa.array(line_feed_counts, pa.int64()))


def _read_ranges(uri: str, range_bytes: int, batches: Batches) -> Batches:
    """Read the line after each line feed in a byte range; a file's first range also yields line 1."""
    filesystem, root = open_zone(uri)
    for batch in batches:
        for byte_range in batch.to_pylist():
            with io.BufferedReader(
                filesystem.open_input_file(root + byte_range["file_path"])
            ) as stream:
                stream.seek(byte_range["start"])
                data = stream.read(range_bytes) + stream.readline().removesuffix(b"\n")
            lines = pc.split_pattern(data.decode(errors="replace"), "\n").values
            first_line_no = byte_range["feeds_before"] + 1
            line_batch = pa.record_batch(
                {
                    "file_path": pa.repeat(byte_range["file_path"], len(lines)),
                    "line_no": pa.arange(first_line_no, first_line_no + len(lines)),
                    "line_text": lines,
                }
            )
            yield line_batch.slice(1) if byte_range["start"] else line_batch
