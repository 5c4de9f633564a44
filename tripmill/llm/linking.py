"""Link similar nodes within each group without enumerating all pairs."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.graphs.components import label_components
from tripmill.llm.words import slice_text_batches
from tripmill.operators.evaluation import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)
from tripmill.operators.joins import join_skewed, shuffled

# Approximate per-tile limits on member count and value bytes. A task holds two tiles at a time.
TILE_MEMBERS = 1024
TILE_BYTES = 3 * 1024 * 1024

# Outliers get a new pivot only if the previous pivot left at most this many outliers per match.
_MAX_OUTLIERS_PER_MATCH = 8
# Widen distance bounds by this much so rounding errors never prune a valid edge.
_TOLERANCE = 1e-9

_TILE_PAIR_KEY = ("group", "stray_tile", "member_tile")
_EDGE_BATCH_SIZE = 10_000


class SimilarityMetric(Protocol):
    """Matches binary values within `max_distance`. Distances must obey the triangle inequality."""

    max_distance: int

    def distances(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return the element-wise distances between `left` and `right`."""

    def crosswise(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return a boolean match matrix of `left` (rows) against `right` (columns)."""


def link_within_groups(
    members: DataFrame, nodes: DataFrame, likeness: SimilarityMetric
) -> DataFrame:
    """Return edges (`source`, `target`) that connect all similar nodes within each group.

    `members` holds (`group`, `node`) pairs. `nodes` holds each node's binary `value`, its size in
    `bytes` and its `centrality`. Each member is first compared with its group's pivot, the most
    central node, which resolves a cluster of duplicates with one comparison per member. Members
    that do not match are outliers ("strays" in column names). Large sets of outliers get a new
    pivot, as long as each pivot matches enough members.

    That leaves pairs of remaining outliers, and pairs of an outlier and a matched member whose
    pivot distances do not rule out an edge. These are compared tile by tile, so a group of any size
    is distributed across tasks, and each tile pair returns only a spanning forest. Edges are
    materialized in each iteration to limit query plan growth on the driver. No table is broadcast.
    """
    values = shuffled(nodes.select("node", "value"))
    edge_dfs = []
    while True:
        non_pivots = _assign_pivots(members.join(shuffled(nodes.drop("value")), "node"))
        distances = _compute_pivot_distances(non_pivots, values, likeness)
        roles, metrics = materialize_with_metrics(
            _assign_roles(
                non_pivots.join(shuffled(distances), ["node", "pivot"]),
                likeness.max_distance,
            ),
            deferred=F.count_if("deferred"),
        )
        pivot_matches = distances.filter(F.col("distance") <= likeness.max_distance)
        compare = partial(_compare_tile_pairs, likeness)
        tile_edges = _build_tile_pairs(roles, values).mapInArrow(
            compare, "source long, target long"
        )
        edge_dfs.append(
            materialize(tile_edges.union(pivot_matches.select("node", "pivot")))
        )
        release_materialized(non_pivots, distances)
        if not metrics["deferred"]:
            return reduce(DataFrame.union, edge_dfs)
        members = roles.filter("deferred").select("group", "node").distinct()


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Return the non-pivot members, each with its group's `pivot`."""
    pivot = F.max(F.struct("centrality", "node"))["node"].alias("pivot")
    pivots = shuffled(members.groupBy("group").agg(pivot))
    non_pivots = join_skewed(members, pivots, ["group"]).filter(
        F.col("node") != F.col("pivot")
    )
    return materialize(non_pivots.select("group", "node", "bytes", "pivot"))


def _compute_pivot_distances(
    non_pivots: DataFrame, values: DataFrame, likeness: SimilarityMetric
) -> DataFrame:
    """Compute the `distance` from each `node` to its `pivot`, replicating the pivot per tile."""
    pairs = non_pivots.drop("group").distinct()
    tile_counts = pairs.groupBy("pivot").agg(_count_tiles(F.lit(True)).alias("tiles"))
    member_rows = join_skewed(pairs, shuffled(tile_counts), ["pivot"])
    pivot_rows = tile_counts.select("pivot", F.explode(_all_tile_ids("tiles")), "pivot")
    return (
        member_rows.select("pivot", _tile_id("tiles").alias("tile"), "node")
        .union(pivot_rows)
        .join(values, "node")
        .repartition("pivot", "tile")
        .sortWithinPartitions("pivot", F.col("node") != F.col("pivot"))
        .select("pivot", "node", "value")
        .mapInArrow(
            partial(_compute_batch_distances, likeness),
            "node long, pivot long, distance double",
        )
        .transform(materialize)
    )


def _assign_roles(non_pivots: DataFrame, max_distance: int) -> DataFrame:
    """Flag nodes for tile comparison (`as_stray`, `as_member`) or for the next pivot (`deferred`).

    By the triangle inequality, the pivot distances of two matching values differ by at most
    `max_distance`. Members close to the pivot therefore cannot match any outlier, and distant
    outliers cannot match any member of the pivot's cluster.
    """
    distance = F.col("distance")
    radius = max_distance + _TOLERANCE
    is_outlier = distance > max_distance
    group_stats = non_pivots.groupBy("group").agg(
        F.count_if(is_outlier).alias("strays"),
        F.count_if(~is_outlier).alias("settled"),
        F.min(F.when(is_outlier, distance)).alias("nearest_stray"),
        F.max(F.when(~is_outlier, distance)).alias("farthest_settled"),
    )
    n_outliers = F.col("strays")
    n_matched = F.col("settled")
    unresolved_groups = group_stats.filter(
        (n_outliers > 0) & (n_outliers + n_matched > 1)
    )
    needs_pivot = (n_outliers > TILE_MEMBERS) & (
        n_outliers <= n_matched * _MAX_OUTLIERS_PER_MATCH
    )
    near_matched = distance <= F.col("farthest_settled") + radius
    near_outliers = distance >= F.col("nearest_stray") - radius
    return join_skewed(non_pivots, shuffled(unresolved_groups), ["group"]).select(
        "group",
        "node",
        "bytes",
        (is_outlier & (~needs_pivot | near_matched)).alias("as_stray"),
        F.when(is_outlier, ~needs_pivot).otherwise(near_outliers).alias("as_member"),
        (is_outlier & needs_pivot).alias("deferred"),
    )


def _build_tile_pairs(roles: DataFrame, values: DataFrame) -> DataFrame:
    """Replicate and partition rows to co-locate each outlier tile and member tile of a group."""

    def build_assignment(
        outlier_tile: Column, member_tile: Column, as_outlier: bool
    ) -> Column:
        return F.struct(
            outlier_tile.alias("stray_tile"),
            member_tile.alias("member_tile"),
            F.lit(as_outlier).alias("as_stray"),
        )

    def get_target_tiles(role_col: str, count: str) -> Column:
        return F.when(F.col(role_col), _all_tile_ids(count)).otherwise(F.array())

    tile_counts = (
        roles.groupBy("group")
        .agg(
            _count_tiles(F.col("as_stray")).alias("stray_tiles"),
            _count_tiles(F.col("as_member")).alias("member_tiles"),
        )
        .dropna()
        .transform(shuffled)
    )
    member_entries = F.transform(
        get_target_tiles("as_member", "stray_tiles"),
        lambda tile: build_assignment(tile, _tile_id("member_tiles"), False),
    )
    outlier_entries = F.transform(
        get_target_tiles("as_stray", "member_tiles"),
        lambda tile: build_assignment(_tile_id("stray_tiles"), tile, True),
    )
    return (
        join_skewed(
            roles.filter(F.col("as_stray") | F.col("as_member")), tile_counts, ["group"]
        )
        .join(values, "node")
        .select(
            "group",
            F.inline(F.concat(member_entries, outlier_entries)),
            "node",
            "value",
        )
        .repartition(*_TILE_PAIR_KEY)
        .sortWithinPartitions(*_TILE_PAIR_KEY)
    )


def _count_tiles(condition: Column) -> Column:
    """Count the tiles needed for a group's rows matching `condition`; null if none match."""
    tile_fraction = F.greatest(F.col("bytes") / TILE_BYTES, F.lit(1 / TILE_MEMBERS))
    effective_bytes = F.ceil(F.least(tile_fraction, F.lit(1.0)) * TILE_BYTES)
    return F.ceil(F.sum(F.when(condition, effective_bytes)) / TILE_BYTES)


def _tile_id(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), count)


def _all_tile_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _compute_batch_distances(
    likeness: SimilarityMetric, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield node-to-pivot distances. Each pivot's own row must precede its members' rows."""
    current_pivot, pivot_values = None, set()
    for batch in slice_text_batches(batches, column="value"):
        pairs = []
        for pivot, node, value in _rows([batch]):
            if pivot != current_pivot:
                current_pivot, pivot_values = pivot, set()
            if node == pivot:
                pivot_values.add(value)
            else:
                pairs += [
                    (node, pivot, value, pivot_value) for pivot_value in pivot_values
                ]
        if pairs:
            nodes, pivots, left, right = map(list, zip(*pairs, strict=True))
            distances = likeness.distances(left, right)
            yield pa.record_batch(
                {"node": nodes, "pivot": pivots, "distance": distances}
            )


def _compare_tile_pairs(
    likeness: SimilarityMetric, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_pairs = groupby(_rows(batches), itemgetter(slice(len(_TILE_PAIR_KEY))))
    edges = (
        edge for _, rows in tile_pairs for edge in _find_spanning_edges(likeness, rows)
    )
    for edge_batch in batched(edges, _EDGE_BATCH_SIZE):
        yield pa.record_batch(
            list(np.array(edge_batch, np.int64).T), ["source", "target"]
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_text_batches(batches, column="value"):
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        yield from zip(*columns, strict=True)


def _find_spanning_edges(
    likeness: SimilarityMetric, tile_pair: Iterator[tuple]
) -> list[list[int]]:
    outliers, members = [], []
    for *_, as_outlier, node, value in tile_pair:
        (outliers if as_outlier else members).append((node, value))
    if not (outliers and members):
        return []
    (left, left_values), (right, right_values) = zip(*outliers), zip(*members)
    rows, columns = likeness.crosswise(list(left_values), list(right_values)).nonzero()
    nodes, node_indices = np.unique(left + right, return_inverse=True)
    edges = np.column_stack([node_indices[rows], node_indices[len(left) + columns]])
    roots = nodes[label_components(edges, len(nodes))]
    return np.column_stack([nodes, roots])[nodes != roots].tolist()
