"""The published trips and their weekly summary, computed from a table of raw reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.functions.keys import nulls_last_key
from tripmill.operators.dedup import deduplicate, aggregate_by_key
from tripmill.operators.trips import (
    count_weekly_trips,
    curate,
    distinct_trips,
    trip_regions,
    with_points,
    with_timestamp,
    with_week,
)
from tripmill.schema import ENDPOINT_COLUMNS, LABEL_COLUMNS, RECORD_COLUMNS, TRIP_KEY
from tripmill.sinks.datasets import replace_dataset
from tripmill.sources.tables import read_reports
from tripmill.storage import create_work_folder


def curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip, with all input columns plus calendar and coordinate columns."""
    return curate(read_reports(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by origin, destination and time, keeping the one that sorts first."""
    return deduplicate(read_reports(spark, data_dir))


def weekly_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips per region, calendar year and ISO week for the published summary."""
    return count_weekly_trips(with_week(trip_regions(read_reports(spark, data_dir))))


def count_trips_by_iso_week(reports: DataFrame) -> DataFrame:
    """Count trips as in the published summary, but by ISO year instead of calendar year."""
    grouped_by_week = with_timestamp(trip_regions(reports)).groupBy(
        "region",
        times.iso_year("timestamp").alias("iso_year"),
        times.week_number("timestamp").alias("iso_week"),
        times.week_start("timestamp").alias("week_start"),
    )
    return grouped_by_week.agg(F.count("region").alias("count_region"))


def iso_weekly_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips per region, ISO year and week, so no week splits or merges at year end."""
    return count_trips_by_iso_week(read_reports(spark, data_dir))


def publish_typed_trips(reports: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at `path` with trips with numeric coordinates, partitioned by ISO year."""
    trips = with_timestamp(distinct_trips(reports)).withColumns(
        {
            "iso_year": times.iso_year("timestamp"),
            "iso_week": times.week_number("timestamp"),
        }
    )
    return replace_dataset(with_points(trips), path, partition_by=["iso_year"])


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips with numeric coordinates and ISO weeks, allowing partition pruning by year."""
    path = f"{create_work_folder(spark, 'curated')}/typed_trips"
    return publish_typed_trips(read_reports(spark, data_dir), path)


def deduplicate_by_parsed_key(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by parsed coordinates and timestamp, keeping the one that sorts first.

    Unparseable values match only identical strings. `row_count` counts the merged reports and
    `spellings` their distinct raw keys. Exact duplicates are merged first, so each raw key is
    parsed once.
    """
    raw_keys = aggregate_by_key(
        reports,
        F.min(nulls_last_key(*LABEL_COLUMNS)).alias("kept"),
        F.count("*").alias("rows"),
    )
    parsed = with_points(
        with_timestamp(raw_keys.select(*TRIP_KEY, "kept.region", "kept.feed", "rows"))
    )
    fallback_keys = {
        f"unparsed_{raw_column}": F.when(F.isnull(parsed_column), F.col(raw_column))
        for raw_column, parsed_column in zip(
            TRIP_KEY, ("origin_x", "destination_x", "timestamp")
        )
    }
    groups = parsed.withColumns(fallback_keys).groupBy(
        "timestamp", *ENDPOINT_COLUMNS, *fallback_keys
    )
    return groups.agg(
        F.min(nulls_last_key(*LABEL_COLUMNS, *TRIP_KEY)).alias("kept"),
        F.sum("rows").alias("row_count"),
        F.count("*").alias("spellings"),
    ).select(*(f"kept.{name}" for name in RECORD_COLUMNS), "row_count", "spellings")


def dedup_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by parsed key, which also catches differently formatted duplicates."""
    return deduplicate_by_parsed_key(read_reports(spark, data_dir))
