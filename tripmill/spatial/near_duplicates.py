"""Detect near duplicates: trips close in time and space, likely one ride reported by several devices."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.times import MICROS_PER_SECOND, micros_between
from tripmill.graphs.components import connected_components
from tripmill.operators.crowds import find_best_pairs_in_range
from tripmill.operators.evaluation import materialize, materialize_with_metrics
from tripmill.operators.joins import (
    broadcast_if_small,
    join_skewed,
    materialize_lookup,
    shuffled,
    estimate_broadcast_bytes,
)
from tripmill.operators.proximity import (
    SearchRange,
    trip_coordinates,
    bounding_box,
    grid_indices,
    proximity_join,
    proximity_self_join,
)
from tripmill.operators.trips import get_valid_trips
from tripmill.schema import ENDPOINT_COLUMNS, TRIP_KEY
from tripmill.sources.tables import read_reports

# Maximum number of trips per clique that take part in the initial near-duplicate search.
MAX_REPRESENTATIVES = 8


def pair_near_duplicates(
    reports: DataFrame, metres: float = 50, seconds: int = 60
) -> DataFrame:
    """Return each pair of trips within both thresholds, with the smaller key in the `a_` columns."""
    trips = materialize(get_valid_trips(reports))
    pairs = _find_ordered_pairs(trips, metres, seconds)
    keys = {"a": F.least("a.key", "b.key"), "b": F.greatest("a.key", "b.key")}
    return pairs.select(
        *(
            key[name].alias(f"{side}_{name}")
            for side, key in keys.items()
            for name in TRIP_KEY
        ),
        (micros_between("a.timestamp", "b.timestamp") / MICROS_PER_SECOND).alias(
            "seconds_apart"
        ),
    )


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of trips within 60 seconds of each other and within 50 metres at both endpoints."""
    return pair_near_duplicates(read_reports(spark, data_dir))


def cluster_near_duplicates(
    reports: DataFrame, metres: float = 50, seconds: int = 60
) -> DataFrame:
    """Map each trip to the earliest trip in its connected component of near duplicates.

    A ride with a million reports has too many pairs to enumerate, so trips are first bucketed into
    cliques: grid cells so small that their trips are all near duplicates and need no comparison.
    Cliques are linked through a few representatives each. The remaining members are only compared
    with nearby trips that are still in a different cluster.
    """
    trips = materialize(get_valid_trips(reports))
    clustered = materialize(_cluster_near_duplicates(trips, metres, seconds))
    earliest_key = F.min(F.struct("timestamp", "key"))["key"]
    cluster_stats = clustered.groupBy("component").agg(
        earliest_key.alias("lead"), F.count("*").alias("size")
    )
    assignments = join_skewed(clustered, cluster_stats, ["component"]).select(
        "key", "lead", "size"
    )
    members = trips.select("key").join(shuffled(assignments), "key", "left")
    canonical_key = F.coalesce("lead", "key")
    return members.select(
        "key.*",
        *(canonical_key[name].alias(f"lead_{name}") for name in TRIP_KEY),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate reports clustered into rides, each with one canonical report."""
    return cluster_near_duplicates(read_reports(spark, data_dir))


def _find_ordered_pairs(trips: DataFrame, metres: float, seconds: int) -> DataFrame:
    """Return each near-duplicate pair once, with the earlier trip as `a` and the later as `b`."""
    pairs = proximity_self_join(
        trips, SearchRange(metres, 0, seconds * MICROS_PER_SECOND)
    )
    return pairs.filter(
        F.struct("a.timestamp", "a.key") < F.struct("b.timestamp", "b.key")
    )


def _cluster_near_duplicates(
    trips: DataFrame, metres: float, seconds: int
) -> DataFrame:
    """Return the `key`, `timestamp` and `component` of each trip that has a near duplicate."""
    cell_widths = SearchRange(metres, 0, seconds * MICROS_PER_SECOND).widths(
        1, 0.99 / math.sqrt(3)
    )

    def clique_id(prefix: str = "") -> Column:
        return F.concat_ws(
            " ", *grid_indices(trip_coordinates(prefix), cell_widths)
        ).alias("node")

    def match_and_cluster(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        pair_columns = [
            F.struct(f"{s}.key", f"{s}.timestamp", clique_id(f"{s}.")).alias(s)
            for s in "ab"
        ]
        pairs = _find_ordered_pairs(candidates.select(trips.columns), metres, seconds)
        pairs = materialize(pairs.select(pair_columns))
        return pairs.select(F.inline(F.array("a", "b"))), _find_clusters(
            _pairs_to_edges(pairs)
        )

    def assign_components(matched: DataFrame, clusters: DataFrame) -> DataFrame:
        return matched.distinct().join(clusters, "node").drop("node")

    hashed = trips.select(
        "*",
        clique_id(),
        F.xxhash64(*grid_indices(trip_coordinates(), cell_widths)).alias("hash"),
    )
    hot_cliques = (
        hashed.groupBy("hash")
        .count()
        .filter(F.col("count") > MAX_REPRESENTATIVES)
        .drop("count")
    )
    hot_cliques, metrics = materialize_with_metrics(
        hot_cliques, size=estimate_broadcast_bytes(hot_cliques)
    )
    if not metrics["size"]:
        return assign_components(*match_and_cluster(trips))

    hot_cliques = broadcast_if_small(hot_cliques, metrics["size"])
    hot_trips = materialize(hashed.join(hot_cliques, "hash", "left_semi").drop("hash"))
    other_trips = hashed.join(hot_cliques, "hash", "left_anti").drop("hash")
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(F.xxhash64("key"))
    )
    representatives = materialize(
        hot_trips.withColumn("seat", row_number).filter(
            F.col("seat") <= MAX_REPRESENTATIVES
        )
    )
    matched, clusters = match_and_cluster(
        other_trips.unionByName(representatives.drop("seat"))
    )

    all_trips = hashed.drop("hash", "key")
    missed_edges = _find_cross_cluster_pairs(
        all_trips, hot_trips.drop("key"), clusters, metres, seconds
    )
    missed_edges, metrics = materialize_with_metrics(
        _pairs_to_edges(missed_edges).distinct(), links=F.count("*")
    )
    matched = matched.union(hot_trips.select(matched.columns))
    if not metrics["links"]:
        return assign_components(matched, clusters)
    source_nodes = materialize_lookup(
        missed_edges.select(F.col("source").alias("node")).distinct()
    )
    matched = matched.union(
        hashed.join(source_nodes, "node", "left_semi").select(matched.columns)
    )
    return assign_components(matched, _find_clusters(missed_edges.union(clusters)))


def _find_cross_cluster_pairs(
    trips: DataFrame,
    hot_trips: DataFrame,
    clusters: DataFrame,
    metres: float,
    seconds: int,
) -> DataFrame:
    """Find one near-duplicate pair for each pair of clusters connected through a hot clique.

    A trip in range of any clique member must be within twice the range of an arbitrary anchor member
    and in range of the clique's bounding box. Only such trips from other clusters probe the clique.
    """
    micros = seconds * MICROS_PER_SECOND
    search_range = SearchRange(metres, -micros, micros)
    double_range = SearchRange(2 * metres, -2 * micros, 2 * micros)
    anchors = hot_trips.groupBy("node").agg(
        F.min(F.struct("timestamp", *ENDPOINT_COLUMNS)).alias("scout"),
        bounding_box(trip_coordinates()).alias("box"),
    )
    anchors = materialize(
        _with_component(anchors.select("node", "scout.*", "box"), clusters)
    )
    nearby = proximity_join(trips, anchors, double_range).filter(
        search_range.touches(F.col("b.box"), trip_coordinates("a."))
    )
    nearby = _with_component(nearby.withColumn("node", F.col("a.node")), clusters)
    candidates = nearby.filter(F.col("component") != F.col("b.component"))
    probe = F.struct("a.*", "component", F.col("b.component").alias("sought"))
    probes = candidates.select(probe.alias("a"), F.xxhash64("b.node").alias("group"))
    members = hot_trips.select(
        F.struct("*").alias("b"), F.xxhash64("node").alias("group")
    )
    cluster_pair = F.sort_array(F.array("a.component", "a.sought"))
    return find_best_pairs_in_range(
        probes, members, search_range, quest=cluster_pair, rank=F.lit(0)
    )


def _with_component(trips: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = trips.join(clusters, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("a.node").alias("source"), F.col("b.node").alias("target")
    )


def _find_clusters(edges: DataFrame) -> DataFrame:
    return materialize_lookup(connected_components(edges))
