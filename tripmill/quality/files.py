"""File-level checks: zone inventories, zone comparison and CSV validation.

Most operate on the line tables produced by `tripmill.sources.zones.read_lines`.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.csv_text import (
    TRIPS_FOLDER,
    column_names,
    header_status,
    is_trip_file,
)
from tripmill.functions.keys import set_checksum
from tripmill.operators.lines import extract_file_headers, records_with_header
from tripmill.operators.overlap import find_overlapping_sets
from tripmill.operators.trips import filter_valid_timestamps, filter_valid_positions
from tripmill.schema import RECORD_COLUMNS
from tripmill.sinks.datasets import replace_dataset
from tripmill.sources.tables import read_reports, read_table
from tripmill.sources.zones import list_files
from tripmill.storage import create_work_folder


def list_zones(spark: SparkSession, zones: Mapping[str, str]) -> DataFrame:
    """List every file in the given zones with its size, flagging those read by the trip jobs."""
    listings = [
        list_files(spark, root).select(F.lit(name).alias("zone"), "*")
        for name, root in zones.items()
    ]
    files = reduce(DataFrame.unionByName, listings)
    return files.withColumn("is_trip_file", is_trip_file(F.col("file_path")))


def compare_zones(landing_lines: DataFrame, processing_lines: DataFrame) -> DataFrame:
    """Classify each file as `new`, `stale`, `same` or `changed`; `to_copy` flags those to sync.

    Contents are compared by size and by a 128-bit checksum of the numbered lines. Both support
    partial aggregation, so no text is shuffled regardless of file size.
    """

    def summarise_files(lines: DataFrame, zone: str) -> DataFrame:
        return lines.groupBy("file_path").agg(
            (F.sum(F.octet_length("line_text") + 1) - 1).alias(f"{zone}_bytes"),
            set_checksum("line_no", "line_text").alias(f"{zone}_checksum"),
        )

    files = summarise_files(landing_lines, "landing").join(
        summarise_files(processing_lines, "processing"), "file_path", "full"
    )
    same_size = F.col("landing_bytes") == F.col("processing_bytes")
    status = (
        F.when(F.isnull("processing_bytes"), "new")
        .when(F.isnull("landing_bytes"), "stale")
        .when(
            same_size & (F.col("landing_checksum") == F.col("processing_checksum")),
            "same",
        )
        .otherwise("changed")
    )
    to_copy = status.isin("new", "changed") & F.col("file_path").startswith(
        f"{TRIPS_FOLDER}/"
    )
    return files.select(
        "file_path",
        status.alias("status"),
        "landing_bytes",
        "processing_bytes",
        to_copy.alias("to_copy"),
    )


def zone_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landing and processing zones by content to find unsynced and stale files."""
    return compare_zones(
        read_table(spark, data_dir, "landing_lines"),
        read_table(spark, data_dir, "processing_lines"),
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate the header of every `.csv` file and count its columns and records."""
    files = extract_file_headers(lines.filter(F.col("file_path").endswith(".csv")))
    return files.withColumn("names", column_names(F.col("header"))).select(
        "file_path",
        header_status(F.col("names")).alias("status"),
        F.zeroifnull(F.array_size("names")).alias("column_count"),
        "record_count",
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed CSV header to catch columns that would be silently misread."""
    return check_headers(read_table(spark, data_dir, "landing_lines"))


def load_with_quarantine(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Split trip file records into accepted and quarantine datasets, overwriting both.

    A record is quarantined if it repeats its file's header or has a different number of fields.
    """
    fields = F.col("fields")
    header = F.col("header_fields")
    reason = (
        F.when(fields == header, "repeated_header")
        .when(F.size(fields) < F.size(header), "too_few_fields")
        .when(F.size(fields) > F.size(header), "too_many_fields")
    )
    records = records_with_header(lines.filter(is_trip_file(F.col("file_path"))))
    positional_cols = [
        F.nullif(F.get(fields, index), F.lit("")).alias(name)
        for index, name in enumerate(RECORD_COLUMNS)
    ]
    accepted = records.filter(reason.isNull()).select(*positional_cols)
    malformed = records.filter(reason.isNotNull()).select(
        "file_path",
        "line_no",
        reason.alias("reason"),
        F.size(fields).alias("field_count"),
        "line_text",
    )
    return replace_dataset(accepted, accepted_path), replace_dataset(
        malformed, quarantine_path
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined by a strict load, with their file, line number and reason."""
    folder = create_work_folder(spark, "strict-load")
    lines = read_table(spark, data_dir, "landing_lines")
    _, quarantine = load_with_quarantine(
        lines, f"{folder}/accepted", f"{folder}/quarantine"
    )
    return quarantine


def find_resent_files(reports: DataFrame, min_containment: float = 0.5) -> DataFrame:
    """Find pairs of files that share at least `min_containment` of the smaller file's trips.

    Only trips with a valid origin and timestamp count, because placeholders appear in every file.
    """
    valid_reports = filter_valid_positions(
        filter_valid_timestamps(reports), ["origin"]
    ).withColumnRenamed("source_file", "file")
    containment = F.col("shared_keys") / F.least("keys_a", "keys_b")
    pairs = find_overlapping_sets(valid_reports, "file", min_containment)
    return pairs.withColumn("containment", containment)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source files that are duplicates or near-duplicates of a file with another name."""
    return find_resent_files(read_reports(spark, data_dir))
