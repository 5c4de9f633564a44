"""Best-match range search over dense groups of trips, without comparing every pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.evaluation import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)
from tripmill.operators.joins import join_skewed, materialize_lookup
from tripmill.operators.proximity import SearchRange, trip_coordinates, bounding_box

# Groups up to this size are split directly into individual members.
_SMALL_GROUP_SIZE = 16
_TIME_SLICES = 16


def find_best_pairs_in_range(
    calls: DataFrame,
    members: DataFrame,
    search_range: SearchRange,
    quest: Column,
    rank: Column,
) -> DataFrame:
    """Return the in-range pair of trips `a` and `b` with the lowest `rank` for each search key.

    Each row of `calls` probes a `group` with a trip `a`, and `members` assigns each trip `b` to a
    group. The search key `quest` is derived from `a`, and `rank` from `b`. With a constant rank,
    a search stops at its first match.

    Runs branch and bound for all probes at once. A group's candidate is its lowest-ranked member.
    If the candidate is in range, the other members are pruned. Otherwise the probe descends into
    the subgroups, provided its range intersects the group's bounding box and the candidate ranks
    lower than the current best for that search key. Boxes halve with each iteration, and a probe
    only visits those on the boundary of its range.
    """
    num_partitions = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    calls = calls.select(
        "a",
        F.array(trip_coordinates("a.")).alias("a_axes"),
        F.col("group").alias("parent"),
    )
    members = members.withColumns(
        {"b_axes": F.array(trip_coordinates("b.")), "parent": F.col("group")}
    )
    box = bounding_box(_axes("b"))
    intersects_box = search_range.touches(F.col("box"), _axes("a"))
    decision_columns = (
        search_range.holds().alias("in_reach"),
        _cut(search_range).alias("cut"),
    )
    longest_side = F.greatest(*map(_box_extent, range(1, 7)))
    subgroup_id = _subgroup_id()
    best_pairs = None
    while True:
        candidates = members.groupBy("parent", "group").agg(
            F.min_by("b", rank).alias("b"),
            box.alias("box"),
            F.count("*").alias("size"),
        )
        candidates = materialize_lookup(
            candidates.withColumn("longest_side", longest_side)
        )
        materialized_pairs = materialize(
            join_skewed(calls.repartition(num_partitions, "a"), candidates, ["parent"])
            .filter(intersects_box)
            .select("a", "a_axes", "b", "group", *decision_columns)
        )
        candidate_pairs = materialized_pairs.withColumn("quest", quest)
        matches = candidate_pairs.filter("in_reach").select("quest", "a", "b")
        best_pairs = (
            matches if best_pairs is None else matches.union(best_pairs)
        ).groupBy("quest")
        best_pairs = best_pairs.agg(
            F.min_by(F.struct("a", "b"), rank).alias("pair")
        ).select("quest", "pair.*")
        best_pairs = materialize(best_pairs)
        unresolved = candidate_pairs.filter(~F.col("in_reach") & F.isnotnull("cut"))
        calls, metrics = materialize_with_metrics(
            join_skewed(
                unresolved,
                best_pairs.select("quest", rank.alias("bar")),
                ["quest"],
                "left",
            )
            .filter(F.isnull("bar") | (rank < F.col("bar")))
            .select(
                "a",
                "a_axes",
                "group",
                "cut",
                F.xxhash64("group", "cut").alias("parent"),
            ),
            calls=F.count("*"),
        )
        release_materialized(materialized_pairs)
        if not metrics["calls"]:
            return best_pairs.drop("quest")
        splits = (
            calls.drop("a", "a_axes")
            .distinct()
            .join(candidates.drop("parent", "b"), "group")
        )
        members_to_split = join_skewed(
            members.drop("parent"), materialize_lookup(splits), ["group"]
        )
        members = materialize(
            members_to_split.select("b", "b_axes", "parent", subgroup_id.alias("group"))
        )
        calls = calls.drop("group", "cut")


def _cut(search_range: SearchRange) -> Column:
    """Return the split strategy for a probed group, or null if its candidate represents it fully."""
    min_time = F.col("box.least")[0]
    max_time = F.col("box.greatest")[0]
    probe_time = _axes("a")[0]
    all_in_time_range = (min_time >= probe_time + search_range.earliest) & (
        max_time <= probe_time + search_range.latest
    )
    return (
        F.when(
            (F.col("size") == 1) | all_in_time_range & (F.col("longest_side") == 0),
            F.lit(None),
        )
        .when(F.col("size") <= _SMALL_GROUP_SIZE, "members")
        .when(all_in_time_range, "space")
        .otherwise("time")
    )


def _subgroup_id() -> Column:
    """Return the subgroup ID of member `b`. Members at opposite ends of a box always separate."""

    def bucket_index(axis: int, extent: Column, num_buckets: int) -> Column:
        fraction = F.try_divide(
            F.col("b_axes")[axis] - F.col("box.least")[axis], extent
        )
        return F.least(F.floor(fraction * num_buckets), F.lit(num_buckets - 1))

    spatial_cell = F.xxhash64(
        *(bucket_index(axis, F.col("longest_side"), 2) for axis in range(1, 7))
    )
    split_key = (
        F.when(F.col("cut") == "members", F.xxhash64("b"))
        .when(F.col("cut") == "time", bucket_index(0, _box_extent(0), _TIME_SLICES))
        .otherwise(spatial_cell)
    )
    return F.xxhash64("parent", split_key)


def _box_extent(axis: int) -> Column:
    return F.col("box.greatest")[axis] - F.col("box.least")[axis]


def _axes(trip_alias: str) -> list[Column]:
    return [F.col(f"{trip_alias}_axes")[axis] for axis in range(7)]
