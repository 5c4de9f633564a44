"""Weekly averages, trends and revisions. Window functions run over aggregates, not raw trips."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.functions.sphere import coordinate_columns
from tripmill.operators.areas import join_tiles, tile_boxes
from tripmill.operators.dedup import aggregate_by_key
from tripmill.operators.evaluation import materialize_with_metrics
from tripmill.operators.series import fill_gaps, trips_per_week
from tripmill.operators.trips import (
    filter_valid_timestamps,
    distinct_keys,
    filter_valid_positions,
    with_week,
)
from tripmill.schema import SUMMARY_KEY, TRIP_KEY
from tripmill.sources.tables import read_reports, read_table


def average_by_region(reports: DataFrame) -> DataFrame:
    """Average each region's trips from its first week to its last, including empty weeks."""
    by_region = trips_per_week(reports).groupBy("region")
    return by_region.agg(
        F.sum("trips").alias("trips"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count("*").alias("active_weeks"),
    ).withColumn(
        "avg_per_week", F.col("trips") / times.weeks_spanned("first_week", "last_week")
    )


def weekly_average_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average weekly trips per region, which the published summary lacks despite its name."""
    return average_by_region(read_reports(spark, data_dir))


def average_by_box(reports: DataFrame, boxes: DataFrame) -> DataFrame:
    """Average the trips starting in each bounding box over the weeks spanned by all valid trips."""
    origins = filter_valid_positions(
        filter_valid_timestamps(distinct_keys(reports)), ["origin"]
    ).select("origin_x", "origin_y", times.week_start("timestamp").alias("week_start"))
    tiles = tile_boxes(boxes.select("box_id", "west", "south", "east", "north"))
    # Keep unmatched trips under a null box_id, because their weeks count towards the span.
    weekly_counts, metrics = materialize_with_metrics(
        join_tiles(origins, coordinate_columns("origin"), tiles)
        .groupBy("box_id", "week_start")
        .count(),
        span=times.weeks_spanned(F.min("week_start"), F.max("week_start")),
    )
    box_totals = weekly_counts.groupBy("box_id").agg(
        F.sum("count").alias("trips"), F.count("*").alias("active_weeks")
    )
    return (
        boxes.select("box_id")
        .join(box_totals, "box_id", "left")
        .fillna(0, ["trips", "active_weeks"])
        .withColumn("avg_per_week", F.col("trips") / (metrics["span"] or 1))
    )


def weekly_average_by_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of trips per week that start inside each saved map view."""
    boxes = read_table(spark, data_dir, "report_boxes")
    return average_by_box(read_reports(spark, data_dir), boxes)


def trend_by_region(reports: DataFrame) -> DataFrame:
    """Return regional weekly counts with week-over-week change, 4-week mean and 52-week lag."""
    region_window = Window.partitionBy("region").orderBy("week_start")
    previous_week_trips = F.lag("trips").over(region_window)
    change = F.col("trips") - previous_week_trips
    return fill_gaps(trips_per_week(reports), "week_start", step_days=7).withColumns(
        {
            "change": change,
            "growth": F.try_divide(change, previous_week_trips),
            "mean_4_weeks": F.avg("trips").over(region_window.rowsBetween(-3, 0)),
            "trips_year_before": F.lag("trips", 52).over(region_window),
        }
    )


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly series for each region, with its change and moving average."""
    return trend_by_region(read_reports(spark, data_dir))


def build_count_history(reports: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each weekly count, with `valid_from` and `valid_to` dates.

    Counts are a running sum of deltas, which avoids recounting for each date. On the day a trip's
    minimum region is first set or changes, it contributes +1 to the new region and -1 to the
    previous one, if any.
    """
    dated_reports = reports.filter(F.isnotnull("region")).withColumn(
        "valid_from", times.utc_date("landed_at")
    )
    daily_regions = aggregate_by_key(
        dated_reports, F.min("region").alias("offered"), keys=[*TRIP_KEY, "valid_from"]
    )
    prior_days_window = (
        Window.partitionBy(F.xxhash64(*TRIP_KEY), *TRIP_KEY)
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    region_changes = daily_regions.withColumn(
        "held", F.min("offered").over(prior_days_window)
    ).filter(F.isnull("held") | (F.col("offered") < F.col("held")))

    def build_delta(region_column: str, change: int) -> Column:
        return F.struct(
            F.col(region_column).alias("region"), F.lit(change).alias("change")
        )

    revisions = (
        with_week(region_changes)
        .select(
            "*", F.inline(F.array(build_delta("offered", 1), build_delta("held", -1)))
        )
        .filter(F.isnotnull("region"))
        .groupBy(*SUMMARY_KEY, "valid_from")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
    history_window = Window.partitionBy(*SUMMARY_KEY).orderBy("valid_from")
    return revisions.select(
        *SUMMARY_KEY,
        "valid_from",
        F.lead("valid_from").over(history_window).alias("valid_to"),
        F.sum("change").over(history_window).alias("count_region"),
    )


def weekly_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revisions that late-arriving reports made to each published weekly count."""
    return build_count_history(read_reports(spark, data_dir))
