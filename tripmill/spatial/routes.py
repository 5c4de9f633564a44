"""Trip counts and time patterns for routes between 0.01-degree grid cells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.operators.evaluation import materialize
from tripmill.operators.trips import (
    filter_valid_timestamps,
    distinct_keys,
    filter_valid_positions,
    regional_trips,
)
from tripmill.schema import ROUTE_KEY
from tripmill.sources.tables import read_reports


def group_similar_trips(reports: DataFrame) -> DataFrame:
    """Count trips and active days per route and hour of day."""
    hour = times.utc_hour("timestamp").alias("hour_of_day")
    groups = filter_valid_positions(
        filter_valid_timestamps(distinct_keys(reports))
    ).groupBy(*ROUTE_KEY, hour)
    return groups.agg(
        F.count("*").alias("trips"),
        F.count_distinct(times.utc_date("timestamp")).alias("active_days"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def similar_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of trips with a similar origin, destination and time of day."""
    return group_similar_trips(read_reports(spark, data_dir))


def rank_routes(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's `top_n` routes by trip count, with their share of the region's trips.

    Spark applies the rank limit in each task before the shuffle. The totals come from a join rather
    than a second window, which would shuffle all of a region's routes into one partition.
    """
    trips = filter_valid_positions(regional_trips(reports))
    routes = materialize(
        trips.groupBy("region", *ROUTE_KEY).agg(F.count("*").alias("trips"))
    )
    region_totals = routes.groupBy("region").agg(F.sum("trips").alias("in_region"))
    rank_window = Window.partitionBy("region").orderBy(F.desc("trips"), *ROUTE_KEY)
    return (
        routes.withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .join(region_totals, "region")
        .withColumn("share", F.col("trips") / F.col("in_region"))
        .select("region", "route_rank", *ROUTE_KEY, "trips", "share")
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most travelled routes in each region."""
    return rank_routes(read_reports(spark, data_dir))


def find_recurring_routes(reports: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Find runs of consecutive weeks in which a route has a trip on the same weekday and hour."""
    group_keys = [*ROUTE_KEY, "weekday", "hour_of_day"]
    trips = filter_valid_positions(
        filter_valid_timestamps(distinct_keys(reports))
    ).withColumns(
        {
            "weekday": times.weekday("timestamp"),
            "hour_of_day": times.utc_hour("timestamp"),
            "week_start": times.week_start("timestamp"),
        }
    )
    # Gaps and islands: `week_start` minus the row number in weeks is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("week_start")
    )
    return (
        trips.groupBy(*group_keys, "week_start")
        .count()
        .withColumn("run", F.date_sub("week_start", row_number * 7))
        .groupBy(*group_keys, "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").cast("int").alias("weeks"),
            F.sum("count").alias("trips"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .drop("run")
    )


def recurring_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes, such as commutes, that recur on the same weekday and hour for four weeks or more."""
    return find_recurring_routes(read_reports(spark, data_dir))
