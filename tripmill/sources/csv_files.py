"""CSV readers that map columns by position (trip files) or by header name (any layout)."""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripmill.functions import csv_text
from tripmill.functions.csv_text import EXTERNAL_FOLDER, TRIPS_FOLDER, is_trip_file
from tripmill.operators.evaluation import (
    materialize_with_metrics,
    with_pushdown_barrier,
)
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.lines import records_with_header
from tripmill.schema import RECORD_COLUMNS, REQUIRED_COLUMNS
from tripmill.sinks.datasets import replace_dataset
from tripmill.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from tripmill.sources.zones import list_files, read_headers, read_lines
from tripmill.storage import Location, create_work_folder

log = logging.getLogger(__name__)

_READABLE_STATUSES = ("ok", "reordered", "other_columns")
# Recursive lookup disables partition discovery for subfolders named like `day=1`.
_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
# Names reserved for the columns that staging adds.
_RESERVED_NAMES = ("source_file", "is_record")


def read_csv(
    spark: SparkSession, pattern: str, separator: str = ",", check_headers: bool = True
) -> DataFrame:
    """Read the files matching a glob pattern as string columns named by the header.

    Columns are aligned by position. With `check_headers`, a header mismatch fails the read instead
    of silently misaligning columns.
    """
    records = spark.read.csv(
        pattern, header=True, sep=separator, enforceSchema=not check_headers
    )
    # Spark skips most hidden files automatically, but not those with "=" in their name.
    return records.filter(~F.col("_metadata.file_name").startswith("_"))


def read_trip_records(
    spark: SparkSession,
    zone: str,
    columns: Sequence[str] = RECORD_COLUMNS,
    stream: bool = False,
    modified_from_micros: int | None = None,
) -> DataFrame:
    """Read every record in a zone's trip files with its `source_file`, ignoring header names.

    Fields map to `columns` by position; missing fields are null and extra fields are dropped. If
    `modified_from_micros` is set, files last modified before it are not opened.
    """
    reader = (
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS) if stream else spark.read
    )
    source_file = _decode_uri(F.col("_metadata.file_name")).alias("source_file")
    file_filter = is_trip_file(_encoded_relative_path(spark, zone))
    if modified_from_micros is not None:
        file_filter &= (
            F.unix_micros("_metadata.file_modification_time") >= modified_from_micros
        )
    records = _scan_csv_records(
        reader, f"{zone}/{TRIPS_FOLDER}", file_filter, source_file
    )
    fields = (
        _field(F.lit(index)).alias(column) for index, column in enumerate(columns)
    )
    return records.select("source_file", *fields)


def list_trip_file_versions(spark: SparkSession, zone: str) -> DataFrame:
    """Return the current `uri`, `size_bytes` and `modified_at` of each non-empty trip file."""
    files = spark.read.format("binaryFile").load(
        f"{zone}/{TRIPS_FOLDER}", **_LISTING_OPTIONS
    )
    return files.filter(is_trip_file(_encoded_relative_path(spark, zone))).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def check_trip_files(
    spark: SparkSession,
    zone: str,
    columns: Sequence[str] = RECORD_COLUMNS,
    report_path: str | None = None,
    allow_none: bool = False,
) -> DataFrame:
    """Return each trip file's header and validation `status`, and report header mismatches.

    The full list of mismatched files is written to `report_path`, or to a work folder by default.
    Unless `allow_none` is set, a zone without trip files raises `FileNotFoundError`, so that a wrong
    or unmounted zone cannot wipe the published tables.
    """
    status = csv_text.header_status(csv_text.column_names(F.col("header")), columns)
    is_mismatched = ~F.col("status").isin("ok", "empty")
    headers, metrics = materialize_with_metrics(
        _read_trip_file_headers(spark, zone).withColumn("status", status),
        files=F.count("*"),
        differing=F.count_if(is_mismatched),
    )
    if not metrics["files"] and not allow_none:
        raise FileNotFoundError(f"no trip file in {zone}/{TRIPS_FOLDER}")
    mismatched = headers.filter(is_mismatched).select("file_path", "status", "header")
    _write_file_report(
        mismatched,
        metrics["differing"],
        "read by position despite their header",
        report_path,
    )
    return headers


def columns_with_extras(spark: SparkSession, zone: str) -> Sequence[str]:
    """Return the standard columns in order, followed by any extra columns in a zone's trip files.

    Only headers that start with the required columns can add columns, and standard columns are never
    reordered or renamed. Conflicting, blank, duplicate or reserved names become `_field_<position>`.
    """
    header_names = csv_text.column_names(F.col("header"))
    trimmed_name = F.trim("name")
    extra_columns = (
        _read_trip_file_headers(spark, zone)
        .filter(
            F.slice(header_names, 1, len(REQUIRED_COLUMNS))
            == F.lit(list(REQUIRED_COLUMNS))
        )
        .select(
            F.posexplode(csv_text.split_fields(F.col("header"))).alias("place", "name")
        )
        .filter(F.col("place") >= len(RECORD_COLUMNS))
        .groupBy("place")
        .agg(
            F.when(
                F.min(F.lower(trimmed_name)) == F.max(F.lower(trimmed_name)),
                F.min(trimmed_name),
            )
        )
    )
    columns = list(RECORD_COLUMNS)
    used_names = {*RECORD_COLUMNS, *_RESERVED_NAMES}
    for index, name in sorted(extra_columns.collect()):
        columns.append(
            name if name and name.lower() not in used_names else f"_field_{index + 1}"
        )
        used_names.add(columns[-1].lower())
    return columns


def read_csv_by_name(
    spark: SparkSession, zone: str, report_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the trip files and all CSV files under `files/external`, mapping columns by header name.

    Matching ignores case, column order and surrounding spaces. Non-empty fields of unknown columns
    go to `extras` as `name=value`. A file is rejected if a column name is empty or duplicated, or a
    required column is missing. Returns the records and the list of rejected files with their
    `status`. That list is also written to `report_path`, or to a work folder by default.
    """
    path = F.col("file_path")
    is_external = path.startswith(f"{EXTERNAL_FOLDER}/") & path.endswith(".csv")
    is_readable = F.col("status").isin(*_READABLE_STATUSES)
    is_hidden = path.rlike("/[_.]")
    files = list_files(spark, zone, "files").filter(is_trip_file(path) | is_external)
    headers = _validate_header_names(read_headers(zone, files))
    headers, metrics = materialize_with_metrics(
        headers,
        hidden=F.count_if(is_readable & is_hidden),
        rejected=F.count_if(~is_readable),
    )
    rejected = headers.filter(~is_readable).select(path, "status")
    rejected = _write_file_report(
        rejected, metrics["rejected"], "rejected for their header", report_path
    )

    records = _map_fields_by_name(
        _read_visible_records(spark, zone), headers.filter(is_readable & ~is_hidden)
    )
    if metrics["hidden"]:
        hidden_records = records_with_header(read_lines(zone, files.filter(is_hidden)))
        records = records.union(
            _map_fields_by_name(hidden_records, headers.filter(is_readable))
        )
    return records, rejected


def _scan_csv_records(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    file_filter: Column,
    file_name: Column,
) -> DataFrame:
    """Return the `file_name` and `fields` of every record in the files matching `file_filter`.

    Spark's CSV source drops tab-only lines, splits on carriage returns and limits the fields per
    line. Files are instead read as splittable text and parsed with the same rules as the file checks.
    """
    lines = reader.text(folder, lineSep="\n", **_LISTING_OPTIONS).filter(file_filter)
    first_split_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    )
    lines = lines.select(
        file_name, "value", first_split_id.otherwise(0).alias("opened")
    )
    # The text source has already stripped the byte order mark, so no line is treated as line 1.
    non_blank = with_pushdown_barrier(
        lines, value=csv_text.clean_line(F.col("value"), F.lit(0))
    ).dropna()
    # The UDF depends on the previous row, so Spark must not push other filters below it.
    is_header = F.arrow_udf(_flag_header_rows, "boolean").asNondeterministic()
    records = non_blank.filter(~is_header("opened")).drop("opened")
    return with_pushdown_barrier(
        records, fields=csv_text.split_fields(F.col("value"))
    ).drop("value")


def _flag_header_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each file's first row, given the path hash for rows in a first split and 0 otherwise.

    The text source provides no line numbers, so built-in functions would need a full shuffle.
    Only one integer per line leaves the JVM, not the line's text.
    """
    previous_id = 0
    for batch in filter(len, batches):
        split_ids = batch.to_numpy()
        yield pa.array(
            (split_ids != 0) & (np.diff(split_ids, prepend=previous_id) != 0)
        )
        previous_id = split_ids[-1]


def _field(index: Column) -> Column:
    return F.when(F.get("fields", index) != "", F.get("fields", index))


def _read_trip_file_headers(spark: SparkSession, zone: str) -> DataFrame:
    files = list_files(spark, zone, TRIPS_FOLDER, deep=False)
    return read_headers(zone, files.filter(is_trip_file(F.col("file_path"))))


def _validate_header_names(headers: DataFrame) -> DataFrame:
    names = F.col("names")
    has_blank = F.array_contains(names, "")
    status = F.when(has_blank, "empty_name").otherwise(csv_text.header_status(names))
    parsed_headers = headers.select(
        "file_path", csv_text.column_names(F.col("header")).alias("names")
    )
    return parsed_headers.withColumn("status", status)


def _read_visible_records(spark: SparkSession, zone: str) -> DataFrame:
    """Read records from the trip and external files that are visible to Spark's file listing."""
    path = _encoded_relative_path(spark, zone)
    file_filter = is_trip_file(path) | path.startswith(f"{EXTERNAL_FOLDER}/")
    return _scan_csv_records(
        spark.read, f"{zone}/files", file_filter, _decode_uri(path).alias("file_path")
    )


def _map_fields_by_name(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Map each record's `fields` to columns using the header `names` of its file."""
    indexed_names = F.transform(
        "names", lambda name, index: F.struct(name.alias("name"), index.alias("at"))
    )
    column_mappings = headers.select(
        "file_path",
        *(
            (F.array_position("names", name) - 1).cast("int").alias(name)
            for name in RECORD_COLUMNS
        ),
        F.filter(
            indexed_names, lambda column: ~column["name"].isin(*RECORD_COLUMNS)
        ).alias("others"),
    )

    def format_extra_field(column: Column) -> Column:
        return F.concat(column["name"], F.lit("="), _field(column["at"]))

    return records.join(broadcast_if_small(column_mappings), "file_path").select(
        "file_path",
        *(_field(F.col(name)).alias(name) for name in RECORD_COLUMNS),
        F.array_compact(F.transform("others", format_extra_field)).alias("extras"),
    )


def _encoded_relative_path(spark: SparkSession, zone: str) -> Column:
    """Return the scanned file's path relative to the zone root. Filters on it prune whole files."""
    file_uri = F.col("_metadata.file_path")
    root = F.substring_index(file_uri, "/", Location(spark, zone).depth)
    return F.substr(file_uri, F.length(root) + 2)


def _decode_uri(uri_text: Column) -> Column:
    decoded = F.url_decode(F.replace(uri_text, F.lit("+"), F.lit("%2B")))
    return F.when(uri_text.contains("%"), decoded).otherwise(uri_text)


def _write_file_report(
    files: DataFrame, file_count: int, description: str, path: str | None
) -> DataFrame:
    """Write the full file list and, if it is not empty, log the file count and report path."""
    path = path or f"{create_work_folder(files.sparkSession, 'report')}/files"
    report = replace_dataset(files, path)
    if file_count:
        log.warning(
            "%d files are %s; all are listed in %s", file_count, description, path
        )
    return report
