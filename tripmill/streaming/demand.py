"""Trip counts, updated incrementally as reports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.incremental.counts import WeeklyCounts
from tripmill.operators.trips import filter_valid_timestamps
from tripmill.schema import REQUIRED_COLUMNS
from tripmill.sinks.stores import Store, Table
from tripmill.streaming.dedup import deduplicate_stream
from tripmill.streaming.runner import StreamSettings, apply_updates, upsert_into_table

_WINDOWS_TABLE = Table(
    "windows",
    "region string, window_start timestamp, window_end timestamp, trips long",
    ["region", "window_start"],
    bucket_by=["region", "window_start"],
)


def start_weekly_counts(reports: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Update the published weekly summary so it matches a full recompute of all reports so far.

    A later report can move a counted trip to another region, and streaming aggregations do not
    support retractions. Each batch is instead loaded into `WeeklyCounts`, whose tables hold the
    job's state.
    """

    def process_batch(batch_df: DataFrame) -> None:
        WeeklyCounts(batch_df.sparkSession, settings.output).add(batch_df)

    return apply_updates(reports, settings, process_batch)


def read_weekly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the weekly summary as of the last completed batch."""
    return WeeklyCounts(spark, output).read()


def start_sliding_demand(
    reports: DataFrame,
    settings: StreamSettings,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Maintain distinct trip counts per reported region and sliding window."""
    reports_with_region = reports.filter(F.isnotnull("region")).select(
        *REQUIRED_COLUMNS
    )
    window_counts = (
        filter_valid_timestamps(
            deduplicate_stream(reports_with_region, REQUIRED_COLUMNS)
        )
        .groupBy("region", F.window("timestamp", length, step))
        .agg(F.count("*").alias("trips"))
        .select(
            "region",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "trips",
        )
    )
    return upsert_into_table(window_counts, settings, _WINDOWS_TABLE)


def read_sliding_demand(spark: SparkSession, output: str) -> DataFrame:
    """Return trip counts per region and window as of the last completed batch."""
    return Store(spark, output, _WINDOWS_TABLE).read(_WINDOWS_TABLE)
