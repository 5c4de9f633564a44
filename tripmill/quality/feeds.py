"""Health metrics for the upstream feeds that report trips."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.operators.dedup import deduplicate_within_batches
from tripmill.operators.evaluation import materialize, choose_task_count
from tripmill.operators.overlap import find_overlapping_sets
from tripmill.operators.trips import filter_valid_timestamps, with_timestamp
from tripmill.quality.values import with_rejection_reason
from tripmill.schema import LABEL_COLUMNS, TRIP_KEY
from tripmill.sources.tables import read_reports


def measure_lateness(reports: DataFrame, grace_days: int = 1) -> DataFrame:
    """Compute exact percentiles of the lag in days between trip time and landing time, per feed.

    Lags are whole days, so percentiles come from a small histogram without sorting the reports.
    """
    lag_days = F.datediff(times.utc_date("landed_at"), times.utc_date("timestamp"))
    feed_window = Window.partitionBy("feed")
    histogram = (
        filter_valid_timestamps(reports)
        .groupBy("feed", lag_days.alias("lag"))
        .agg(F.count("*").alias("rows"))
        .withColumn("so_far", F.sum("rows").over(feed_window.orderBy("lag")))
        .withColumn("in_all", F.sum("rows").over(feed_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("in_all") * percent, F.col("lag"))
        )

    return histogram.groupBy("feed").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("lag") > grace_days, F.col("rows")).otherwise(0)).alias(
            "late_rows"
        ),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        percentile(99).alias("p99_days"),
        F.max("lag").alias("max_days"),
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's delivery lag, which indicates when weekly counts become reliable."""
    return measure_lateness(read_reports(spark, data_dir))


def find_outages(reports: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Find gaps longer than `max_gap_hours` between a feed's consecutive trips.

    Such a gap cannot fit inside a time bucket of that length, so each bucket is pre-aggregated to
    its minimum and maximum timestamp.
    """
    buckets = (
        filter_valid_timestamps(reports.filter(F.isnotnull("feed")))
        .groupBy("feed", times.time_bucket("timestamp", max_gap_hours * 3600))
        .agg(
            F.min("timestamp").alias("next_seen"), F.max("timestamp").alias("span_end")
        )
    )
    last_seen = F.lag("span_end").over(Window.partitionBy("feed").orderBy("next_seen"))
    gap_hours = times.micros_between("last_seen", "next_seen") / times.MICROS_PER_HOUR
    return (
        buckets.select("feed", last_seen.alias("last_seen"), "next_seen")
        .withColumn("gap_hours", gap_hours)
        .filter(F.col("gap_hours") > max_gap_hours)
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of more than a day in each feed's trips, which cause weekly undercounts."""
    return find_outages(read_reports(spark, data_dir))


def measure_overlap(reports: DataFrame) -> DataFrame:
    """Find pairs of feeds that share trips. `overlap` is the Jaccard similarity of their trips."""
    pairs = find_overlapping_sets(reports.filter(F.isnotnull("feed")), "feed")
    union_size = F.col("keys_a") + F.col("keys_b") - F.col("shared_keys")
    return pairs.withColumn("overlap", F.col("shared_keys") / union_size)


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds share trips, to trace the source of duplicates."""
    return measure_overlap(read_reports(spark, data_dir))


def measure_coverage(reports: DataFrame) -> DataFrame:
    """Count each feed's trips per region, and their share of all trips reported for the region."""
    labelled = reports.dropna(subset=list(LABEL_COLUMNS)).select(
        *TRIP_KEY, *LABEL_COLUMNS
    )
    # Most reports are unique, so repartition before distinct() to bound per-task memory.
    num_partitions = choose_task_count(reports.sparkSession, 2 * labelled.count())
    # Count each report under its own feed and under a null feed that represents the region total.
    trip_labels = (
        deduplicate_within_batches(labelled, labelled.columns)
        .repartition(num_partitions, *TRIP_KEY, "region")
        .select(
            *TRIP_KEY, "region", F.explode(F.array("feed", F.lit(None))).alias("feed")
        )
        .distinct()
    )
    valid_time = times.valid_time_or_null(F.col("timestamp"))
    counts = (
        with_timestamp(trip_labels)
        .groupBy("feed", "region")
        .agg(
            F.count("*").alias("trip_keys"),
            F.min(valid_time).alias("first_time"),
            F.max(valid_time).alias("last_time"),
        )
    )
    counts = materialize(counts)
    region_totals = counts.filter(F.isnull("feed")).select(
        "region", F.col("trip_keys").alias("in_region")
    )
    return (
        counts.filter(F.isnotnull("feed"))
        .join(region_totals, "region")
        .withColumn("coverage", F.col("trip_keys") / F.col("in_region"))
        .select("feed", "region", "trip_keys", "coverage", "first_time", "last_time")
    )


def feed_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's coverage and first and last trip times per region."""
    return measure_coverage(read_reports(spark, data_dir))


def track_rejections(
    reports: DataFrame, lookback_weeks: int = 8, z_threshold: float = 4.0
) -> DataFrame:
    """Count rejected reports by feed and landing week, and compare them with a rolling baseline.

    `usual_share` is the rejection rate over the feed's previous `lookback_weeks` weeks with
    deliveries. `is_worse` flags weeks that exceed the expected count by more than `z_threshold`
    Poisson standard deviations.
    """
    lookback_window = (
        Window.partitionBy("feed")
        .orderBy("week_start")
        .rowsBetween(-lookback_weeks, -1)
    )
    baseline_rate = F.sum("rejected_rows").over(lookback_window) / F.sum(
        "row_count"
    ).over(lookback_window)
    expected = F.col("usual_share") * F.col("row_count")
    exceeds_threshold = F.col("rejected_rows") > expected + z_threshold * F.sqrt(
        expected + 1
    )
    return (
        with_rejection_reason(reports)
        .groupBy("feed", times.week_start("landed_at").alias("week_start"))
        .agg(F.count("*").alias("row_count"), F.count("reason").alias("rejected_rows"))
        .withColumn("usual_share", baseline_rate)
        .withColumn("is_worse", exceeds_threshold.eqNullSafe(True))
    )


def feed_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly rejections per feed, to detect a broken release or a format change."""
    return track_rejections(read_reports(spark, data_dir))
