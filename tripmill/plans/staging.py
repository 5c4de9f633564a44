"""Stage a snapshot of the landed trip files that downstream steps can read while new files arrive.

Records are staged as Parquet with their source file name. Unlike a raw file copy, this splits a
large file across many tasks and parses the CSV only once.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.csv_text import TRIPS_FOLDER
from tripmill.operators.evaluation import compute_metrics
from tripmill.schema import RECORD_COLUMNS, quoted, string_schema
from tripmill.sinks.datasets import replace_dataset, replace_partitions
from tripmill.sources.csv_files import (
    check_trip_files,
    list_trip_file_versions,
    read_trip_records,
)
from tripmill.sources.tables import read_if_present
from tripmill.storage import Location

# Sync metadata lives in a hidden folder of the staged dataset so that both share a lifecycle.
_SYNCED_VERSIONS_PATH = "_sync/versions"
_MISMATCHED_HEADERS_PATH = "_sync/differing_headers"


def stage_trip_files(
    spark: SparkSession,
    landing_zone: str,
    folder: str,
    columns: Sequence[str] = RECORD_COLUMNS,
    report_path: str | None = None,
) -> DataFrame:
    """Stage a snapshot of the landing zone's trip files for one run and return the staged records.

    Raises `FileNotFoundError` before writing anything if the zone has no trip files.
    """
    check_trip_files(spark, landing_zone, columns, report_path)
    records = read_trip_records(spark, landing_zone, columns)
    return replace_dataset(records, f"{folder}/{TRIPS_FOLDER}")


def sync_trip_files(
    spark: SparkSession,
    landing_zone: str,
    processing_zone: str,
    columns: Sequence[str] = RECORD_COLUMNS,
    trust_times: bool = False,
) -> None:
    """Overwrite the staged copy of each landed trip file, retaining files no longer in landing.

    Data is partitioned by source file. A file without records is staged as one placeholder row so
    that its partition is still overwritten. `trust_times` skips files older than the earliest new
    or changed file; enable it only if rewriting a file always changes its size or modification time.
    """
    folder = f"{processing_zone}/{TRIPS_FOLDER}"
    report_path = f"{folder}/{_MISMATCHED_HEADERS_PATH}"
    files = check_trip_files(spark, landing_zone, columns, report_path, allow_none=True)
    if files.isEmpty():
        return
    landed_versions = list_trip_file_versions(spark, landing_zone)
    cutoff_micros = None
    if trust_times:
        synced_versions = read_if_present(
            spark, f"{folder}/{_SYNCED_VERSIONS_PATH}", landed_versions.schema
        )
        cutoff_micros = compute_metrics(
            landed_versions.subtract(synced_versions),
            first=F.unix_micros(F.min("modified_at")),
        )["first"]
        cutoff_micros = sys.maxsize if cutoff_micros is None else cutoff_micros

    records = read_trip_records(
        spark, landing_zone, columns, modified_from_micros=cutoff_micros
    )
    placeholders = files.filter(~F.col("has_records")).select(
        F.substring_index("file_path", "/", -1).alias("source_file"),
        F.lit(False).alias("is_record"),
    )
    staged = records.withColumn("is_record", F.lit(True)).unionByName(
        placeholders, allowMissingColumns=True
    )
    replace_partitions(staged, folder, ["source_file"])
    versions = landed_versions.withColumn("columns", F.lit(list(columns)))
    replace_dataset(versions, f"{folder}/{_SYNCED_VERSIONS_PATH}")


def is_synced(spark: SparkSession, zone: str) -> bool:
    """Return whether trip files have been synced to the zone."""
    return Location(spark, f"{zone}/{TRIPS_FOLDER}/{_SYNCED_VERSIONS_PATH}").exists()


def synced_columns(spark: SparkSession, processing_zone: str) -> Sequence[str]:
    """Return the columns written by the last sync."""
    path = f"{processing_zone}/{TRIPS_FOLDER}/{_SYNCED_VERSIONS_PATH}"
    version = read_if_present(spark, path, "columns array<string>").dropna().first()
    return version.columns if version else RECORD_COLUMNS


def read_staged(
    spark: SparkSession, processing_zone: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read all records synced to the processing zone, including their `source_file`."""
    columns = columns or synced_columns(spark, processing_zone)
    schema = f"{string_schema(columns)}, is_record boolean, source_file string"
    staged = read_if_present(spark, f"{processing_zone}/{TRIPS_FOLDER}", schema)
    return staged.filter("is_record").select("source_file", *map(quoted, columns))
