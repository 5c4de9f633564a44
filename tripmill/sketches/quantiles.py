"""Percentiles of trip length from mergeable quantile summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.sphere import trip_length_km
from tripmill.operators.trips import filter_valid_positions, regional_trips
from tripmill.sources.tables import read_reports


def estimate_length_percentiles(
    reports: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Return per-region percentiles as observed lengths, with rank error at most `1 / accuracy`."""
    quantiles = [percentile / 100 for percentile in percentiles]
    region_stats = (
        filter_valid_positions(regional_trips(reports))
        .groupBy("region")
        .agg(
            F.count("*").alias("trips"),
            F.percentile_approx(trip_length_km(), quantiles, accuracy).alias(
                "length_km"
            ),
        )
    )
    percentile_pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("percent"), "length_km"
    )
    return region_stats.select("region", "trips", F.inline(percentile_pairs)).select(
        "region", "percent", "trips", "length_km"
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trip length in each region."""
    return estimate_length_percentiles(read_reports(spark, data_dir))
