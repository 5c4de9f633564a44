"""Trip counts per region over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.operators.trips import filter_valid_timestamps, regional_trips


def trips_per_week(reports: DataFrame) -> DataFrame:
    """Count the `trips` with a region and a valid timestamp per `region` and `week_start`."""
    week = times.week_start("timestamp").alias("week_start")
    return (
        filter_valid_timestamps(regional_trips(reports))
        .groupBy("region", week)
        .agg(F.count("*").alias("trips"))
    )


def trips_per_day(reports: DataFrame) -> DataFrame:
    """Count the `trips` with a region and a valid timestamp per `region` and `trip_date`."""
    day = times.utc_date("timestamp").alias("trip_date")
    return (
        filter_valid_timestamps(regional_trips(reports))
        .groupBy("region", day)
        .agg(F.count("*").alias("trips"))
    )


def fill_gaps(counts: DataFrame, date_column: str, step_days: int) -> DataFrame:
    """Add a row with 0 `trips` for each missing date between a region's first and last dates."""
    next_date = F.lead(date_column).over(
        Window.partitionBy("region").orderBy(date_column)
    )
    gap_days = F.coalesce(F.datediff(next_date, date_column) - 1, F.lit(0))
    return (
        counts.withColumn("gap", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "gap", F.lit(step_days))))
        .select(
            "region",
            F.date_add(date_column, "offset").alias(date_column),
            F.when(F.col("offset") == 0, F.col("trips")).otherwise(0).alias("trips"),
        )
    )
