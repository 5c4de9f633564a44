"""Origin-destination counts, spatially generalised to avoid identifying rare journeys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import utc_date
from tripmill.operators.evaluation import materialize
from tripmill.operators.trips import (
    filter_valid_timestamps,
    distinct_keys,
    filter_valid_positions,
)
from tripmill.schema import ROUTE_KEY
from tripmill.sources.tables import read_reports


def generalise_routes(
    reports: DataFrame, min_trips: int = 10, grid_sizes: Sequence[int] = (1, 4, 16, 64)
) -> DataFrame:
    """Count monthly trips per route at the finest grid size that gives at least `min_trips` per row.

    Each grid square is `cells_across` wide and identified by its south-western cell. Each of the
    `grid_sizes` must be a multiple of the previous one. Routes below the threshold roll up to the next
    size. Any remainder is counted with its location suppressed, so every trip is in exactly one row.
    """
    month = F.trunc(utc_date("timestamp"), "month").alias("month")
    trips = filter_valid_positions(filter_valid_timestamps(distinct_keys(reports)))
    remaining = materialize(
        trips.groupBy(month, *ROUTE_KEY).agg(F.count("*").alias("trips"))
    )
    total_trips = F.sum("trips").alias("trips")
    meets_threshold = F.col("trips") >= min_trips
    levels = []
    for size in grid_sizes:
        corners = [(F.col(name) - F.pmod(name, size)).alias(name) for name in ROUTE_KEY]
        aggregated = remaining.groupBy("month", *corners).agg(total_trips)
        levels.append(
            aggregated.filter(meets_threshold).withColumn("cells_across", F.lit(size))
        )
        remaining = aggregated.filter(~meets_threshold)

    flows = remaining.groupBy("month").agg(total_trips)
    for level in levels:
        flows = flows.unionByName(level, allowMissingColumns=True)
    return flows.select("month", "cells_across", *ROUTE_KEY, "trips")


def shareable_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flows for external partners, disclosing no route with fewer than ten trips."""
    return generalise_routes(read_reports(spark, data_dir))
