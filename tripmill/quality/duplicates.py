"""Audits of what deduplication removes and how the choice of retained record affects results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.keys import nulls_last_key
from tripmill.operators.dedup import aggregate_by_key
from tripmill.operators.joins import join_null_safe, materialize_lookup
from tripmill.operators.trips import count_weekly_trips, with_week
from tripmill.schema import LABEL_COLUMNS, SUMMARY_KEY, TRIP_KEY
from tripmill.sources.tables import read_reports


def audit_duplicates(reports: DataFrame) -> DataFrame:
    """Summarise each trip reported more than once. Null counts as a distinct region or feed.

    The three distinct counts multiply the shuffled rows, so a first pass over the key hashes
    filters out trips reported only once, which are the vast majority.
    """
    hashed = reports.withColumn("key_hash", F.xxhash64(*TRIP_KEY))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter(F.col("count") > 1).select("key_hash")
    )
    metrics = {
        "row_count": F.count("*"),
        "file_count": F.count_distinct("source_file"),
        "region_count": F.count_distinct("region")
        + F.max(F.isnull("region").cast("long")),
        "feed_count": F.count_distinct("feed") + F.max(F.isnull("feed").cast("long")),
        "first_landed_at": F.min("landed_at"),
        "last_landed_at": F.max("landed_at"),
    }
    trips = aggregate_by_key(
        hashed.join(materialize_lookup(duplicate_hashes), "key_hash", "left_semi"),
        F.min(nulls_last_key(*LABEL_COLUMNS)).alias("kept"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    duplicates = trips.filter(F.col("row_count") > 1)
    return duplicates.select(*TRIP_KEY, "kept.region", "kept.feed", *metrics)


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicated trip's row and file counts, and whether its duplicates conflict."""
    return audit_duplicates(read_reports(spark, data_dir))


def bound_weekly_counts(reports: DataFrame) -> DataFrame:
    """Count the weekly trips reported in each region exclusively (min) and at least once (max)."""
    has_single_region = (F.min("region") == F.max("region")) & F.every(
        F.isnotnull("region")
    )
    exclusive_regions = aggregate_by_key(
        reports, F.when(has_single_region, F.min("region")).alias("region")
    )
    candidate_regions = reports.select(*TRIP_KEY, "region").distinct()

    def count_by_week(trips: DataFrame, count_col: str) -> DataFrame:
        counts = count_weekly_trips(with_week(trips.filter(F.isnotnull("region"))))
        return counts.withColumnRenamed("count_region", count_col)

    bounds = join_null_safe(
        count_by_week(candidate_regions, "max_count"),
        count_by_week(exclusive_regions, "min_count"),
        SUMMARY_KEY,
        "left",
    )
    return bounds.select(
        *SUMMARY_KEY, F.zeroifnull("min_count").alias("min_count"), "max_count"
    )


def weekly_count_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly count bounds for reconciliation that hold whichever duplicate is retained."""
    return bound_weekly_counts(read_reports(spark, data_dir))


def measure_contributions(reports: DataFrame) -> DataFrame:
    """Count each file's reports, first-seen trips (`new_trips`) and exclusive trips (`sole_trips`).

    Exclusive trips appear in no other file, so they would be lost if the file were removed. Ties
    on landing time are broken by file name, ascending.
    """
    trips = aggregate_by_key(
        reports,
        F.min(F.struct("landed_at", "source_file")).alias("first"),
        (F.min("source_file") == F.max("source_file")).alias("is_sole"),
    )
    contributions = trips.groupBy("first.source_file").agg(
        F.count("*").alias("new_trips"), F.count_if("is_sole").alias("sole_trips")
    )
    row_counts = reports.groupBy("source_file").agg(F.count("*").alias("row_count"))
    return row_counts.join(contributions, "source_file", "left").fillna(0)


def file_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips each source file added and how many would be lost without it."""
    return measure_contributions(read_reports(spark, data_dir))
