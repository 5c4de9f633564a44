"""Trip distance statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.sphere import trip_length_km
from tripmill.functions.times import week_start
from tripmill.operators.evaluation import materialize
from tripmill.operators.medians import exact_medians
from tripmill.operators.trips import (
    filter_valid_timestamps,
    filter_valid_positions,
    regional_trips,
)
from tripmill.sources.tables import read_reports


def summarise_lengths(reports: DataFrame) -> DataFrame:
    """Return the sum, mean, exact median and maximum of trip lengths per region and week."""
    group_keys = ["region", "week_start"]
    lengths = materialize(
        filter_valid_positions(filter_valid_timestamps(regional_trips(reports))).select(
            "region",
            week_start("timestamp").alias("week_start"),
            trip_length_km().alias("km"),
        )
    )
    stats = lengths.groupBy(*group_keys).agg(
        F.count("*").alias("trips"),
        F.sum("km").alias("total_km"),
        F.avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
    )
    return stats.join(exact_medians(lengths, group_keys, "km"), group_keys).select(
        *group_keys,
        "trips",
        "total_km",
        "mean_km",
        F.col("median").alias("median_km"),
        "max_km"
    )


def trip_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return straight-line trip distance statistics per region and week."""
    return summarise_lengths(read_reports(spark, data_dir))
