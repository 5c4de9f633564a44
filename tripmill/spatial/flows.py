"""Origin-destination flows between grid cells and between districts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.points import cell_id, unpack_cell_id
from tripmill.functions.sphere import coordinate_columns
from tripmill.functions.times import utc_hour
from tripmill.graphs.communities import detect_communities
from tripmill.graphs.ranking import page_rank
from tripmill.operators.areas import join_tiles, ring_contains, tile_rings
from tripmill.operators.evaluation import materialize
from tripmill.operators.joins import materialize_lookup
from tripmill.operators.trips import (
    filter_valid_timestamps,
    distinct_keys,
    filter_valid_positions,
)
from tripmill.schema import ENDPOINTS, TRIP_KEY
from tripmill.sources.tables import read_reports, read_table


def _explode_endpoints(*fields: str) -> Column:
    """Explode a trip into one row per endpoint, with `end` and that endpoint's unprefixed columns."""
    endpoint_structs = [
        F.struct(
            F.lit(endpoint).alias("end"),
            *(F.col(f"{endpoint}_{name}").alias(name) for name in fields),
        )
        for endpoint in ENDPOINTS
    ]
    return F.inline(F.array(*endpoint_structs))


def _build_cell_edges(reports: DataFrame) -> DataFrame:
    """Build edges from origin cells to destination cells, with the trip count as `weight`."""
    routes = filter_valid_positions(distinct_keys(reports)).groupBy(
        cell_id(*coordinate_columns("origin_cell")).alias("source"),
        cell_id(*coordinate_columns("destination_cell")).alias("target"),
    )
    return routes.agg(F.count("*").alias("weight"))


def count_cell_flows(reports: DataFrame) -> DataFrame:
    """Count departures and arrivals per cell and hour of day, using the trip's start time for both."""
    return (
        filter_valid_positions(filter_valid_timestamps(distinct_keys(reports)))
        .select(
            _explode_endpoints("cell_x", "cell_y"),
            utc_hour("timestamp").alias("hour_of_day"),
        )
        .groupBy("cell_x", "cell_y", "hour_of_day")
        .agg(
            F.count_if(F.col("end") == "origin").alias("departures"),
            F.count_if(F.col("end") == "destination").alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals minus departures per cell and hour, to show vehicle surpluses and shortages."""
    return count_cell_flows(read_reports(spark, data_dir))


def count_district_flows(reports: DataFrame, districts: DataFrame) -> DataFrame:
    """Count trips by origin and destination district.

    Each endpoint gets the lowest ID of the districts that contain it, or null if none does. The two
    endpoints are regrouped by trip key, which the rows are already partitioned by.
    """
    district_tiles = tile_rings(districts, "district_id", "boundary")
    endpoints = filter_valid_positions(distinct_keys(reports)).select(
        *TRIP_KEY, _explode_endpoints("x", "y")
    )
    point = F.col("x"), F.col("y")
    containing_district = F.when(ring_contains(point), F.col("district_id"))
    min_district_ids = [
        F.min(F.when(F.col("end") == endpoint, F.col("holder"))).alias(
            f"{endpoint}_district_id"
        )
        for endpoint in ENDPOINTS
    ]
    return (
        join_tiles(endpoints, point, district_tiles)
        .withColumn("holder", containing_district)
        .groupBy(*TRIP_KEY)
        .agg(*min_district_ids)
        .groupBy("origin_district_id", "destination_district_id")
        .agg(F.count("*").alias("trips"))
    )


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts between city districts, using a point-in-polygon join on both endpoints."""
    districts = read_table(spark, data_dir, "districts")
    return count_district_flows(read_reports(spark, data_dir), districts)


def rank_cells(reports: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each cell's PageRank in the trip graph."""
    scores = page_rank(_build_cell_edges(reports), iterations)
    return scores.select(*unpack_cell_id("node", "cell"), "score")


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grid cells scored by PageRank over trip flows."""
    return rank_cells(read_reports(spark, data_dir))


def find_service_areas(reports: DataFrame) -> DataFrame:
    """Group cells into communities with mostly internal trips, each labelled by its lowest cell ID."""
    edges = _build_cell_edges(reports).filter(F.col("source") != F.col("target"))
    members = materialize(detect_communities(edges))
    communities = members.groupBy("community").agg(
        F.min("node").alias("least"), F.count("*").alias("community_cells")
    )
    return members.join(materialize_lookup(communities), "community").select(
        *unpack_cell_id("node", "cell"),
        *unpack_cell_id("least", "community"),
        "community_cells",
    )


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service areas derived from trip flows rather than region labels."""
    return find_service_areas(read_reports(spark, data_dir))
