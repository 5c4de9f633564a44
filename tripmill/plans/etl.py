"""The batch ETL job that builds the two curated Parquet datasets from trip CSV files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.dedup import repartition_by_key
from tripmill.operators.trips import YearBasis, count_weekly_trips, curate
from tripmill.plans.curation import curate_trips, weekly_region_counts
from tripmill.plans.staging import is_synced, read_staged
from tripmill.schema import RECORD_COLUMNS, REQUIRED_COLUMNS, require_columns
from tripmill.sinks.datasets import replace_dataset
from tripmill.sources.csv_files import check_trip_files, read_trip_records
from tripmill.sources.tables import read_dataset
from tripmill.storage import create_work_folder

TRIPS = "trips"
# The summary holds counts, not averages; downstream consumers depend on this name.
SUMMARY = "avg_trips_region"


class Published(NamedTuple):
    """The two outputs of a run, as stored."""

    trips: DataFrame
    summary: DataFrame


def dataset_path(curated_zone: str, name: str) -> str:
    """Return the path of a curated dataset."""
    return f"{curated_zone}/ds_trips/{name}"


def header_report_path(curated_zone: str) -> str:
    """Return the path of the dataset listing files with mismatched headers in the last run."""
    return f"{curated_zone}/reports/differing_headers"


def write_curated(
    records: DataFrame, curated_zone: str, year_basis: YearBasis = "calendar"
) -> Published:
    """Overwrite both curated datasets.

    The summary is aggregated from three columns of the written trips, so the two stay consistent
    and the records are shuffled only once. The records are counted and sampled first, to give each
    task a bounded range of keys.
    """
    require_columns(records, REQUIRED_COLUMNS)
    return _replace_curated(repartition_by_key(records), curated_zone, year_basis)


def _replace_curated(
    records: DataFrame, curated_zone: str, year_basis: YearBasis
) -> Published:
    trips = replace_dataset(
        curate(records, year_basis), dataset_path(curated_zone, TRIPS)
    )
    summary = replace_dataset(
        count_weekly_trips(trips), dataset_path(curated_zone, SUMMARY)
    )
    return Published(trips, summary)


def run_etl(
    spark: SparkSession,
    input_zone: str,
    curated_zone: str,
    columns: Sequence[str] = RECORD_COLUMNS,
    year_basis: YearBasis = "calendar",
) -> Published:
    """Rebuild both curated datasets from the trip files in `input_zone`, read as `columns`.

    The zone holds either CSV files or records staged by a sync. Before any trip is written, CSV
    files with mismatched headers are listed at `header_report_path`, and the run fails if the zone
    has no trip files.
    """
    if is_synced(spark, input_zone):
        records = read_staged(spark, input_zone, columns)
        return write_curated(records.drop("source_file"), curated_zone, year_basis)
    check_trip_files(spark, input_zone, columns, header_report_path(curated_zone))
    records = read_trip_records(spark, input_zone, columns)
    # Skip repartitioning: plain-text splits are small enough, and counting needs a second scan.
    return _replace_curated(records.drop("source_file"), curated_zone, year_basis)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw reports using the schema stored in their Parquet files."""
    return read_dataset(spark, f"{data_dir}/trips_raw.parquet")


def parquet_sink_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the curated trips as a Parquet dataset and read it back."""
    path = dataset_path(create_work_folder(spark, "curated"), TRIPS)
    return replace_dataset(curate_trips(spark, data_dir), path)


def parquet_sink_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the weekly summary as a Parquet dataset and read it back."""
    path = dataset_path(create_work_folder(spark, "curated"), SUMMARY)
    return replace_dataset(weekly_region_counts(spark, data_dir), path)
