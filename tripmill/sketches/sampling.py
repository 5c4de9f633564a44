"""Deterministic sampling of trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.keys import fingerprint
from tripmill.operators.joins import join_null_safe
from tripmill.operators.trips import distinct_trips
from tripmill.schema import RECORD_COLUMNS, TRIP_KEY
from tripmill.sources.tables import read_reports


def sample_trips_by_region(
    reports: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` trips per region and add each row's sampling `weight`.

    The trips with the lowest key hashes are selected, so row order and duplicates do not affect the
    result. Each task applies the limit before the shuffle, provided that `sample_size` is within
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    trips = distinct_trips(reports)
    hash_window = Window.partitionBy("region").orderBy(
        fingerprint(*TRIP_KEY, seed=seed), *TRIP_KEY
    )
    sampled = trips.withColumn("draw", F.row_number().over(hash_window)).filter(
        F.col("draw") <= sample_size
    )
    weight = F.greatest(F.count("*") / sample_size, F.lit(1.0))
    weights = trips.groupBy("region").agg(weight.alias("weight"))
    return join_null_safe(sampled, weights, ["region"]).select(
        *RECORD_COLUMNS, "weight"
    )


def region_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted random sample of 200 trips per region, for maps that cannot load all trips."""
    return sample_trips_by_region(read_reports(spark, data_dir))
