"""Spatiotemporal joins of trips that are close in time, origin and destination.

A trip is a point on seven axes: its time and the 3D coordinates of both endpoints, which avoid
special cases at the poles and the antimeridian. The axes are split into buckets much wider than the
search range. Build rows stay in their own bucket; probe rows are copied to every bucket in range.

Narrow buckets require many probes. Self-joins therefore shuffle trips once, by tiles much wider
than the buckets, and generate the probes locally within each partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sphere import (
    EARTH_RADIUS_KM,
    distance_km,
    coordinate_columns,
    to_unit_vector,
)
from tripmill.functions.times import micros_between
from tripmill.operators.evaluation import (
    materialize_with_metrics,
    compute_metrics,
    choose_task_count,
)
from tripmill.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    join_skewed,
    materialize_lookup,
    estimate_broadcast_bytes,
)
from tripmill.operators.trips import with_parsed_key
from tripmill.schema import ENDPOINT_COLUMNS, ENDPOINTS, TRIP_KEY

# Buckets with more rows than this are hot, and are joined separately to avoid comparing all pairs.
HOT_BUCKET_THRESHOLD = 256

_AXIS_COLUMNS = [f"axis_{index}" for index in range(7)]
# Bucket widths in time and in space, as multiples of the search range. Wide buckets need fewer
# probes, and narrow ones fewer comparisons.
_GRIDS = ((8, 16), (1, 4))
# Tile widths along the time axis and the spatial axes of a trip's midpoint.
_TILE_SIZE = (8, 64)
# Bytes per trip in a task's hash table, excluding strings, and a task's memory budget as a multiple
# of the broadcast limit.
_TRIP_BYTES = 160
_BROADCASTS_PER_TASK = 4
_MAX_SALTS = 256
# Allows for floating-point error when selecting candidates for the exact predicate.
_TOLERANCE_METRES = 0.001


@dataclass(frozen=True)
class SearchRange:
    """Maximum endpoint distance and allowed time offset in microseconds from trip `a` to `b`."""

    metres: float
    earliest: int
    latest: int

    def holds(self) -> Column:
        """Return the exact join predicate on the struct columns `a` and `b`."""
        in_time_range = micros_between("a.timestamp", "b.timestamp").between(
            self.earliest, self.latest
        )
        within_distance = [
            distance_km(
                coordinate_columns(f"a.{endpoint}"), coordinate_columns(f"b.{endpoint}")
            )
            <= self.metres / 1000
            for endpoint in ENDPOINTS
        ]
        return in_time_range & within_distance[0] & within_distance[1]

    def touches(self, box: Column, trip_axes: Sequence[Column]) -> Column:
        """Return whether a trip's search range intersects a `bounding_box`."""
        (time, *spatial_coords), lower, upper = trip_axes, box["least"], box["greatest"]
        in_time_range = (time + self.earliest <= upper[0]) & (
            time + self.latest >= lower[0]
        )
        squared_gaps = [
            F.greatest(lower[index] - value, value - upper[index], F.lit(0)) ** 2
            for index, value in enumerate(spatial_coords, start=1)
        ]
        squared_radius = (self.metres + _TOLERANCE_METRES) ** 2
        return (
            in_time_range
            & (sum(squared_gaps[:3]) <= squared_radius)
            & (sum(squared_gaps[3:]) <= squared_radius)
        )

    def widths(self, time_factor: float, space_factor: float) -> list[float]:
        """Return a width for each axis by scaling this search range."""
        return [max(self.latest - self.earliest, 1) * time_factor] + [
            self.metres * space_factor
        ] * 6


def trip_coordinates(prefix: str = "") -> list[Column]:
    """Return a trip's time in microseconds and the 3D coordinates of its endpoints in metres."""
    vectors = [
        to_unit_vector(coordinate_columns(prefix + endpoint)) for endpoint in ENDPOINTS
    ]
    spatial_coords = [
        component * EARTH_RADIUS_KM * 1000 for vector in vectors for component in vector
    ]
    return [F.unix_micros(f"{prefix}timestamp"), *spatial_coords]


def bounding_box(trip_axes: Sequence[Column | str]) -> Column:
    """Aggregate trips into their `least` and `greatest` value on each axis."""
    lower = F.array(*map(F.min, trip_axes))
    upper = F.array(*map(F.max, trip_axes))
    return F.struct(lower.alias("least"), upper.alias("greatest"))


def grid_indices(values: Sequence[Column], widths: Sequence[float]) -> list[Column]:
    """Return a trip's grid index on each axis."""
    return [F.floor(value / width) for value, width in zip(values, widths, strict=True)]


def proximity_join(
    left: DataFrame, right: DataFrame, search_range: SearchRange
) -> DataFrame:
    """Pair each left row `a` with every right row `b` in its search range, as two struct columns.

    Both sides need `timestamp` and the x and y of both endpoints, and should be cheap to rescan.
    """
    build_rows = _pack_rows(right, "b")
    widths, hot_buckets = _choose_grid(build_rows, search_range)
    build_rows = build_rows.withColumn("bucket", _bucket_id(widths))
    probes = _explode_probes(left, search_range, widths)
    cold_rows = materialize_lookup(
        _exclude_hot_buckets(build_rows, hot_buckets).select("b", "bucket")
    )
    pairs = probes.select("a", "bucket").join(cold_rows, "bucket").select("a", "b")
    if hot_buckets is not None:
        pairs = pairs.union(
            _join_hot_buckets(
                *_select_hot_buckets(probes, build_rows, hot_buckets), search_range
            )
        )
    return pairs.filter(search_range.holds())


def proximity_self_join(trips: DataFrame, search_range: SearchRange) -> DataFrame:
    """Like `proximity_join`, but self-join rows from `get_valid_trips` in one shuffle."""
    pairs, hot_sides = _join_cold_buckets(trips, search_range, lambda df: df)
    if hot_sides:
        pairs = pairs.union(_join_hot_buckets(*hot_sides, search_range))
    return pairs.filter(search_range.holds())


def self_join_deferring_hot_buckets(
    trips: DataFrame,
    search_range: SearchRange,
    prepare_probe_side: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, tuple[DataFrame, DataFrame] | None]:
    """Like `proximity_self_join`, but defer hot buckets, for callers that need few of their pairs.

    `prepare_probe_side` derives the left rows from the trips; it may filter them and swap their
    endpoints. The second result is None if no bucket is hot. Otherwise it holds the unjoined sides:
    each left row `a` with every `group` that may be in range, and each trip `b` with its `group`.
    """
    pairs, hot_sides = _join_cold_buckets(trips, search_range, prepare_probe_side)
    if not hot_sides:
        return pairs.filter(search_range.holds()), None
    (hot_probes, hot_rows), group = hot_sides, F.col("bucket").alias("group")
    return pairs.filter(search_range.holds()), (
        hot_probes.select("a", group),
        hot_rows.select("b", group),
    )


def _join_cold_buckets(
    trips: DataFrame,
    search_range: SearchRange,
    prepare_probe_side: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, tuple[DataFrame, DataFrame] | None]:
    """Return candidate pairs from cold buckets, and the probe and build rows of any hot buckets."""
    widths, hot_buckets = _choose_grid(_pack_rows(trips, "b"), search_range)

    def make_join_sides(
        df: DataFrame, *passthrough_columns: str
    ) -> tuple[DataFrame, DataFrame]:
        probes = _explode_probes(
            prepare_probe_side(df), search_range, widths, *passthrough_columns
        )
        return probes, _pack_rows(df, "b", *passthrough_columns).withColumn(
            "bucket", _bucket_id(widths)
        )

    partitioned, is_primary_copy, join_hint = _partition_by_tile(trips, search_range)
    probes, build_rows = make_join_sides(partitioned, "task")
    cold_rows = _exclude_hot_buckets(
        build_rows.filter(is_primary_copy), hot_buckets
    ).hint(join_hint)
    pairs = (
        probes.drop(*_AXIS_COLUMNS).join(cold_rows, ["task", "bucket"]).select("a", "b")
    )
    return pairs, (
        None
        if hot_buckets is None
        else _select_hot_buckets(*make_join_sides(trips), hot_buckets)
    )


def _partition_by_tile(
    trips: DataFrame, search_range: SearchRange
) -> tuple[DataFrame, Column, str]:
    """Copy each trip once to each partition (`task`) that holds its own tile or a tile in range.

    Tiles are based on time and the trip's midpoint, which is independent of direction. Only keys
    are shuffled. Also return a predicate for the copy in the trip's own partition, and a join hint
    suited to the partition size.
    """
    num_partitions = choose_task_count(trips.sparkSession, trips.count())
    widths = search_range.widths(*_TILE_SIZE)[:4]
    time, *spatial_coords = map(F.col, _AXIS_COLUMNS)
    midpoint = [
        time,
        *(
            (start + end) / 2
            for start, end in zip(spatial_coords[:3], spatial_coords[3:], strict=True)
        ),
    ]

    def get_partition_id(tile: Sequence[Column]) -> Column:
        return F.pmod(F.xxhash64(*tile), F.lit(num_partitions)).cast("int")

    metres = search_range.metres + _TOLERANCE_METRES
    offsets = [(min(search_range.earliest, 0), max(search_range.latest, 0))] + [
        (-metres, metres)
    ] * 3

    def get_partitions_in_range(*tile: Column) -> Column:
        if (axis := len(tile)) == len(midpoint):
            return F.array(get_partition_id(tile))
        indices = _grid_index_range(midpoint[axis], offsets[axis], widths[axis])
        return F.flatten(
            F.transform(indices, lambda index: get_partitions_in_range(*tile, index))
        )

    primary_partition = get_partition_id(grid_indices(midpoint, widths))
    packed = _pack_rows(trips, "trip")
    row_bytes = (
        sum(F.octet_length(f"trip.key.{name}") for name in TRIP_KEY) + _TRIP_BYTES
    )
    partition_sizes = packed.groupBy(primary_partition).agg(
        F.sum(row_bytes).alias("bytes")
    )
    max_partition_bytes = compute_metrics(
        partition_sizes, most=F.zeroifnull(F.max("bytes"))
    )["most"]
    replicated = packed.select(
        "trip.*", F.explode(F.array_distinct(get_partitions_in_range())).alias("task")
    )
    partitioned = with_parsed_key(
        replicated.drop("timestamp", *ENDPOINT_COLUMNS).repartitionById(
            num_partitions, "task"
        )
    )
    join_hint = (
        "shuffle_hash"
        if can_broadcast(max_partition_bytes // _BROADCASTS_PER_TASK)
        else "merge"
    )
    return (
        partitioned.select(*trips.columns, "task"),
        F.col("task").between(primary_partition, primary_partition),
        join_hint,
    )


def _exclude_hot_buckets(
    build_rows: DataFrame, hot_buckets: DataFrame | None
) -> DataFrame:
    return (
        build_rows
        if hot_buckets is None
        else join_skewed(build_rows, hot_buckets, ["bucket"], "left_anti")
    )


def _select_hot_buckets(
    probes: DataFrame, build_rows: DataFrame, hot_buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    hot_probes = join_skewed(probes, hot_buckets, ["bucket"], "left_semi")
    return hot_probes, join_skewed(build_rows, hot_buckets, ["bucket"], "left_semi")


def max_distinct_timestamps(df: DataFrame, search_range: SearchRange) -> int:
    """Return the maximum number of distinct timestamps in any bucket of the finest grid."""
    bucket = _bucket_id(search_range.widths(*_GRIDS[-1])).alias("bucket")
    bucket_timestamps = _pack_rows(df, "a").select(bucket, _AXIS_COLUMNS[0]).distinct()
    return (
        bucket_timestamps.groupBy("bucket")
        .count()
        .agg(F.zeroifnull(F.max("count")))
        .first()[0]
    )


def _pack_rows(df: DataFrame, struct_name: str, *passthrough_columns: str) -> DataFrame:
    """Pack each row into a struct, with its axis values and `passthrough_columns` at top level."""
    axis_values = [
        value.alias(axis)
        for value, axis in zip(trip_coordinates(), _AXIS_COLUMNS, strict=True)
    ]
    return df.select(
        F.struct(*df.drop(*passthrough_columns).columns).alias(struct_name),
        *passthrough_columns,
        *axis_values,
    )


def _bucket_id(widths: list[float]) -> Column:
    return F.xxhash64(*grid_indices([F.col(axis) for axis in _AXIS_COLUMNS], widths))


def _choose_grid(
    build_rows: DataFrame, search_range: SearchRange
) -> tuple[list[float], DataFrame | None]:
    """Return the coarsest grid widths with no hot buckets, or the finest and their hot buckets."""
    for grid in _GRIDS:
        widths = search_range.widths(*grid)
        bucket_counts = build_rows.groupBy(_bucket_id(widths).alias("bucket")).count()
        hot_buckets, metrics = materialize_with_metrics(
            bucket_counts.filter(F.col("count") > HOT_BUCKET_THRESHOLD),
            rows=F.sum("count"),
            size=estimate_broadcast_bytes(bucket_counts),
        )
        if not metrics["rows"]:
            return widths, None
    return widths, broadcast_if_small(hot_buckets.select("bucket"), metrics["size"])


def _explode_probes(
    df: DataFrame,
    search_range: SearchRange,
    widths: list[float],
    *passthrough_columns: str,
) -> DataFrame:
    """Replicate each row, packed as `a`, for every `bucket` that its search range overlaps."""
    # Rows are packed last, because Catalyst fails to prune a struct through so many generators.
    packed = F.struct(*df.drop(*passthrough_columns).columns).alias("a")
    df = df.withColumns(dict(zip(_AXIS_COLUMNS, trip_coordinates(), strict=True)))
    metres = search_range.metres + _TOLERANCE_METRES
    offsets = [(search_range.earliest, search_range.latest)] + [(-metres, metres)] * 6
    index_columns = [f"{axis}_number" for axis in _AXIS_COLUMNS]
    for axis, index_column, axis_offsets, width in zip(
        _AXIS_COLUMNS, index_columns, offsets, widths, strict=True
    ):
        df = df.withColumn(
            index_column, F.explode(_grid_index_range(F.col(axis), axis_offsets, width))
        )
    return df.select(
        packed,
        *passthrough_columns,
        *_AXIS_COLUMNS,
        F.xxhash64(*index_columns).alias("bucket"),
    )


def _grid_index_range(
    value: Column, offsets: tuple[float, float], width: float
) -> Column:
    """Return the grid indices covering `value + offsets[0]` through `value + offsets[1]`."""
    return F.sequence(*(F.floor((value + offset) / width) for offset in offsets))


def _join_hot_buckets(
    probes: DataFrame, build_rows: DataFrame, search_range: SearchRange
) -> DataFrame:
    """Join each probe only to those cells of a hot bucket whose bounding box is in range.

    A cell (`clump`) is as wide as the search range, so most of its candidate pairs are true
    matches. Large cells are salted to spread those pairs across tasks.
    """
    cell_rows = build_rows.withColumn(
        "clump", F.xxhash64("bucket", _bucket_id(search_range.widths(1, 1)))
    )
    cells = materialize_lookup(
        cell_rows.groupBy("bucket", "clump").agg(
            F.least(
                F.ceil(F.count("*") / HOT_BUCKET_THRESHOLD), F.lit(_MAX_SALTS)
            ).alias("salts"),
            bounding_box(_AXIS_COLUMNS).alias("box"),
        )
    )
    salted_probes = (
        probes.join(cells, "bucket")
        .filter(
            search_range.touches(F.col("box"), [F.col(axis) for axis in _AXIS_COLUMNS])
        )
        .select(
            "a",
            "clump",
            F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        )
    )
    salted_build_rows = cell_rows.join(cells, "clump").select(
        "b", "clump", F.pmod(F.xxhash64("b"), F.col("salts")).alias("salt")
    )
    return salted_probes.join(
        salted_build_rows.hint("merge"), ["clump", "salt"]
    ).select("a", "b")
