"""Heat map tiles and hotspots of trip origins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.points import cell_id, unpack_cell_id
from tripmill.functions.sphere import coordinate_columns
from tripmill.graphs.components import connected_components
from tripmill.operators.evaluation import materialize, materialize_with_metrics
from tripmill.operators.trips import distinct_keys, filter_valid_positions
from tripmill.sources.tables import read_reports

_MERCATOR_MAX_LATITUDE = 85.0511
# Only four of a cell's eight neighbours are needed, because adjacency is symmetric.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def count_map_tiles(
    reports: DataFrame, zoom_levels: Sequence[int] = (4, 8, 12, 16)
) -> DataFrame:
    """Count origins per Web Mercator tile. Lower zoom levels are rolled up from the highest one."""
    max_zoom = max(zoom_levels)
    x, y = coordinate_columns("origin")
    latitude = F.radians(y)

    def tile_index(normalized_coord: Column) -> Column:
        index = F.floor(normalized_coord * 2**max_zoom)
        return F.least(F.greatest(index, F.lit(0)), F.lit(2**max_zoom - 1)).cast("int")

    def tile_at_zoom(zoom: int) -> Column:
        indices = [
            F.shiftright(name, max_zoom - zoom).alias(name)
            for name in ("tile_x", "tile_y")
        ]
        return F.struct(F.lit(zoom).alias("zoom"), *indices)

    return (
        filter_valid_positions(distinct_keys(reports), ["origin"])
        .filter(F.abs(y) <= _MERCATOR_MAX_LATITUDE)
        .groupBy(
            tile_index((x + 180) / 360).alias("tile_x"),
            tile_index(
                (1 - F.ln(F.tan(latitude) + 1 / F.cos(latitude)) / math.pi) / 2
            ).alias("tile_y"),
        )
        .count()
        .select(F.inline(F.array(*map(tile_at_zoom, zoom_levels))), "count")
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(F.sum("count").alias("trips"))
    )


def origin_heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip origin counts per web map tile at four zoom levels, for a heat map."""
    return count_map_tiles(read_reports(spark, data_dir))


def find_hotspots(
    reports: DataFrame, min_trips: int = 3, share_denominator: int = 5000
) -> DataFrame:
    """Merge adjacent dense cells into hotspots, each labelled by its lowest cell ID.

    A dense cell has at least `min_trips` origins and at least `1 / share_denominator` of all origins.
    """
    origins = filter_valid_positions(distinct_keys(reports), ["origin"])
    cells = origins.groupBy(cell_id(*coordinate_columns("origin_cell")).alias("node"))
    cells, metrics = materialize_with_metrics(
        cells.agg(F.count("*").alias("trips")), origins=F.zeroifnull(F.sum("trips"))
    )
    trip_count = F.col("trips")
    dense_cells = cells.filter(
        (trip_count >= min_trips)
        & (trip_count * share_denominator >= metrics["origins"])
    )
    members = dense_cells.join(
        connected_components(_build_adjacency_edges(dense_cells)), "node", "left"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    hotspots = members.groupBy("component").agg(
        F.min("node").alias("least"),
        F.count("*").alias("hotspot_cells"),
        F.sum("trips").alias("hotspot_trips"),
    )
    return members.join(hotspots, "component").select(
        *unpack_cell_id("node", "cell"),
        "trips",
        *unpack_cell_id("least", "hotspot"),
        "hotspot_cells",
        "hotspot_trips",
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build edges between cells (`node`) that share a side or a corner."""
    x, y = unpack_cell_id("node", "cell")
    neighbours = F.array(*(cell_id(x + dx, y + dy) for dx, dy in _NEIGHBOUR_OFFSETS))
    edges = cells.select(
        F.col("node").alias("source"), F.explode(neighbours).alias("target")
    )
    return edges.join(
        cells.select(F.col("node").alias("target")), "target", "left_semi"
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense grid cells with their hotspot, a contiguous area of arbitrary shape."""
    return find_hotspots(read_reports(spark, data_dir))
