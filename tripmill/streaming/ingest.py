"""Streaming ingestion of trip files and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions import times
from tripmill.functions.points import is_valid_position
from tripmill.functions.sphere import coordinate_columns
from tripmill.operators.trips import with_points, with_timestamp, with_week
from tripmill.schema import RECORD_COLUMNS, RECORD_SCHEMA, REPORT_SCHEMA, TRIP_KEY
from tripmill.sinks.stores import Store, Table
from tripmill.sources.csv_files import read_trip_records
from tripmill.sources.tables import read_if_present
from tripmill.streaming.dedup import deduplicate_stream
from tripmill.streaming.runner import (
    StreamSettings,
    append_to_dataset,
    upsert_into_table,
)

_STATUS_TABLE = Table(
    "status",
    "source_file string, row_count long, no_region_rows long, no_time_rows long, "
    "no_position_rows long, latest_time timestamp, last_landed_at timestamp",
    ["source_file"],
)


def start_landing_ingest(
    spark: SparkSession, landing_zone: str, settings: StreamSettings
) -> StreamingQuery:
    """Ingest each new trip file exactly once. Files must land atomically and be immutable."""
    return append_to_dataset(
        read_trip_records(spark, landing_zone, stream=True), settings
    )


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Return the records ingested so far, each with its `source_file`."""
    return read_if_present(spark, output, f"source_file string, {RECORD_SCHEMA}")


def start_first_reports(reports: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Append each trip's first report on arrival and drop duplicates, however late they arrive."""
    first_reports = deduplicate_stream(reports.select(*RECORD_COLUMNS), TRIP_KEY)
    return append_to_dataset(with_week(first_reports), settings)


def read_first_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return the deduplicated trips appended so far."""
    schema = f"{RECORD_SCHEMA}, timestamp timestamp, week_year int, year int"
    return read_if_present(spark, output, schema)


def start_late_routing(
    reports: DataFrame, settings: StreamSettings, open_days: int = 8
) -> StreamingQuery:
    """Route each report to the `arrival=on_time`, `arrival=late` or `arrival=undated` partition.

    A week's cutoff is `open_days` after the start of its Monday. Routing depends only on the
    report's event time and `landed_at`, so it is deterministic on replay. A single sink commits
    all three partitions atomically.
    """
    week_start = times.week_start(times.valid_time_or_null(F.col("timestamp")))
    days_late = F.datediff(times.utc_date("landed_at"), week_start) - open_days
    arrival = (
        F.when(week_start.isNull(), "undated")
        .when(days_late >= 0, "late")
        .otherwise("on_time")
    )
    routed_reports = with_timestamp(reports).withColumns(
        {
            "week_start": week_start,
            "days_late": F.when(days_late >= 0, days_late),
            "arrival": arrival,
        }
    )
    return append_to_dataset(
        routed_reports.drop("timestamp"), settings, partition_by=["arrival"]
    )


def read_routed(spark: SparkSession, output: str, arrival: str) -> DataFrame:
    """Return the reports in one `arrival` partition: `on_time`, `late` or `undated`."""
    schema = f"{REPORT_SCHEMA}, week_start date, days_late int, arrival string"
    return (
        read_if_present(spark, output, schema)
        .filter(F.col("arrival") == arrival)
        .drop("arrival")
    )


def start_ingest_status(reports: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Maintain one status row per source file, with its row count and missing-value counts."""
    has_valid_positions = is_valid_position(
        *coordinate_columns("origin")
    ) & is_valid_position(*coordinate_columns("destination"))
    reports_by_file = with_points(with_timestamp(reports)).groupBy("source_file")
    status = reports_by_file.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("region")).alias("no_region_rows"),
        F.count_if(F.isnull("timestamp")).alias("no_time_rows"),
        F.count_if(~has_valid_positions).alias("no_position_rows"),
        F.max(times.valid_time_or_null(F.col("timestamp"))).alias("latest_time"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return upsert_into_table(status, settings, _STATUS_TABLE)


def read_ingest_status(spark: SparkSession, output: str) -> DataFrame:
    """Return the status rows as of the last completed batch."""
    return Store(spark, output, _STATUS_TABLE).read(_STATUS_TABLE)
