"""Spatial joins of points to bounding boxes and polygons, implemented as equi-joins on tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sphere import Coordinates
from tripmill.operators.evaluation import (
    materialize_with_metrics,
    with_pushdown_barrier,
)
from tripmill.operators.joins import broadcast_if_small, estimate_broadcast_bytes

# Tile sizes in degrees. Division by a power of two is exact, so points on a box edge map to the
# correct tile.
_TILE_SIZES = (1 / 32, 1 / 2, 8.0, 128.0)
_MAX_TILES_ACROSS = 16
_VERTICES_PER_STRIP = 4
_TILE_KEY = ["tile_size", "tile_x", "tile_y"]


def get_service_circles(service_regions: DataFrame) -> DataFrame:
    """Return each `region` that has both a centre and a radius."""
    return service_regions.select(
        "region", "centre_x", "centre_y", "radius_km"
    ).dropna()


def tile_boxes(boxes: DataFrame) -> DataFrame:
    """Explode each box (`west`, `south`, `east`, `north`) into one row per intersecting tile.

    Larger boxes use larger tiles, so each produces at most a few hundred rows. A box with
    `west > east` crosses the antimeridian and is split in two. Boxes with a null bound are dropped.
    """
    west, south, east, north = map(F.col, ("west", "south", "east", "north"))

    def clamp_span(start: Column, end: Column) -> Column:
        clamped = F.greatest(start, F.lit(-180.0)), F.least(end, F.lit(180.0))
        return F.struct(clamped[0].alias("west"), clamped[1].alias("east"))

    def explode_tiles(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(_tile_number(low), _tile_number(high)))

    spans = F.when(west <= east, F.array(clamp_span(west, east))).otherwise(
        F.array(clamp_span(west, F.lit(180.0)), clamp_span(F.lit(-180.0), east))
    )
    extent = F.greatest(east - west, north - south)
    tile_size = F.coalesce(
        *(F.when(extent <= size * _MAX_TILES_ACROSS, size) for size in _TILE_SIZES)
    )
    return (
        boxes.dropna(subset=["west", "south", "east", "north"])
        .withColumn("span", F.explode(spans))
        .withColumns(
            {
                "west": F.col("span.west"),
                "south": F.greatest(south, F.lit(-90.0)),
                "east": F.col("span.east"),
                "north": F.least(north, F.lit(90.0)),
            }
        )
        .drop("span")
        .filter((west <= east) & (south <= north))
        .withColumn("tile_size", tile_size)
        .withColumn("tile_x", explode_tiles(west, east))
        .withColumn("tile_y", explode_tiles(south, north))
    )


def tile_rings(polygons: DataFrame, key_column: str, ring_column: str) -> DataFrame:
    """Split each polygon into horizontal strips with their `edges`, and tile the strips as boxes.

    Rings with more vertices get thinner strips, so a point is only tested against the edges near
    its latitude. `ring_column` holds an array of (x, y) vertices, open or closed. Rings that are
    null, contain a null or have fewer than three vertices are dropped.
    """
    vertices = F.col(ring_column)
    has_no_nulls = F.forall(
        vertices, lambda vertex: vertex.x.isNotNull() & vertex.y.isNotNull()
    )
    next_vertices = F.concat(
        F.slice(vertices, 2, F.size(vertices)), F.slice(vertices, 1, 1)
    )
    height_per_vertex = (F.array_max(vertices.y) - F.array_min(vertices.y)) / F.size(
        vertices
    )
    rings = with_pushdown_barrier(
        polygons.filter((F.size(vertices) >= 3) & has_no_nulls),
        height=F.pow(2, F.ceil(F.log2(height_per_vertex * _VERTICES_PER_STRIP))),
        edges=F.arrays_zip(vertices.alias("start"), next_vertices.alias("end")),
    )
    height, strip = F.col("height"), F.col("strip")
    min_y = F.least("start.y", "end.y")
    max_y = F.greatest("start.y", "end.y")
    slope = F.try_divide(
        F.col("end.x") - F.col("start.x"), F.col("end.y") - F.col("start.y")
    )
    edge = F.struct(
        min_y.alias("low"), max_y.alias("high"), "start.*", slope.alias("slope")
    )
    strips = (
        rings.select(key_column, height, F.inline("edges"))
        .withColumn(
            "strip",
            F.explode(F.sequence(F.floor(min_y / height), F.floor(max_y / height))),
        )
        .groupBy(key_column, height, strip)
        .agg(
            F.min(F.least("start.x", "end.x")).alias("west"),
            F.greatest(F.min(min_y), strip * height).alias("south"),
            F.max(F.greatest("start.x", "end.x")).alias("east"),
            F.least(F.max(max_y), (strip + 1) * height).alias("north"),
            F.collect_list(edge).alias("edges"),
        )
    )
    return tile_boxes(strips.drop("height", "strip"))


def ring_contains(point: Coordinates) -> Column:
    """Test point-in-polygon by casting a ray east across the row's `edges` (even-odd rule)."""
    x, y = point

    def intersects_ray(edge: Column) -> Column:
        return (
            (y >= edge.low) & (y < edge.high) & (x < edge.x + (y - edge.y) * edge.slope)
        )

    return F.array_size(F.filter("edges", intersects_ray)) % 2 == 1


def join_tiles(df: DataFrame, point: Coordinates, tiled_boxes: DataFrame) -> DataFrame:
    """Left-join rows to the tiled boxes that contain their point, boundaries included.

    Each row is probed once per tile size in use, and yields a null-padded row for each size with
    no match. `df` is not shuffled as long as the tiles are small enough to broadcast.
    """
    tiled_boxes, metrics = materialize_with_metrics(
        tiled_boxes,
        sizes=F.collect_set("tile_size"),
        size=estimate_broadcast_bytes(tiled_boxes),
    )
    x, y = point
    probes = df.withColumn(
        "probe_size", F.explode(F.lit(sorted(metrics["sizes"]) or [_TILE_SIZES[0]]))
    )
    join_conditions = [
        F.col("probe_size") == F.col("tile_size"),
        _tile_number(x, "probe_size") == F.col("tile_x"),
        _tile_number(y, "probe_size") == F.col("tile_y"),
        x.between(F.col("west"), F.col("east")),
        y.between(F.col("south"), F.col("north")),
    ]
    spatial_index = broadcast_if_small(tiled_boxes, metrics["size"])
    return probes.join(spatial_index, join_conditions, "left").drop(
        "probe_size", *_TILE_KEY
    )


def _tile_number(degrees: Column, size_column: str = "tile_size") -> Column:
    return F.floor(degrees / F.col(size_column))
