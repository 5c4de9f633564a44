"""Modularity-based community detection by merging neighbouring communities in parallel."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.graphs.nodes import BYTES_PER_NODE, contract_edges, compose_mappings
from tripmill.operators.evaluation import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)
from tripmill.operators.joins import broadcast_if_small, materialize_lookup

# A hub is the strongest single neighbour of many nodes, even when their local neighbourhoods have
# more total weight. To offset this, the first iteration scales the expected weight by this factor.
_INITIAL_DAMPING = 4


def detect_communities(edges: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Assign each `node` a `community` so that most edge `weight` falls within communities.

    Starting from singletons, all communities select in parallel the neighbour with the highest
    modularity gain, and the one with the lower weighted degree merges into the other. This repeats
    on the contracted graph until an iteration's expected gain is at most `tolerance`. Each
    community is connected.
    """
    edges, edge_metrics = materialize_with_metrics(
        _sum_edge_weights(_symmetrize_edges(edges)), weight=F.sum("weight")
    )
    leaders = materialize(
        edges.select("source", "source").toDF("node", "leader").distinct()
    )
    for iteration in count():
        proposals = _propose_merges(
            edges,
            edge_metrics["weight"] or 1,
            caution=1 if iteration else _INITIAL_DAMPING,
        )
        expected_gain = F.zeroifnull(F.sum(F.col("gain") * F.col("chance")))
        proposals, proposal_metrics = materialize_with_metrics(
            proposals, gain=expected_gain
        )
        if iteration and proposal_metrics["gain"] <= tolerance:
            break
        merges = materialize_lookup(_sample_merges(proposals, seed=iteration))
        leaders = compose_mappings(leaders, merges)
        contracted = materialize(_sum_edge_weights(contract_edges(edges, merges)))
        release_materialized(edges, proposals)
        edges = contracted
    return leaders.withColumnRenamed("leader", "community")


def _propose_merges(edges: DataFrame, total_weight: int, caution: float) -> DataFrame:
    """Return each `node` with its proposed `leader`, modularity `gain` and merge probability (`chance`).

    Each gain assumes that no other node merges into the same leader. If the other nodes' combined
    degree would cancel the gain, the probability is reduced to the fraction of that degree at
    which the merge breaks even.
    """
    degrees, metrics = materialize_with_metrics(
        edges.groupBy("source").agg(F.sum("weight").alias("degree")), nodes=F.count("*")
    )
    size_bytes = metrics["nodes"] * BYTES_PER_NODE
    merges = _find_best_merges(
        edges, broadcast_if_small(degrees, size_bytes), total_weight, caution
    )
    incoming_weight = merges.groupBy("leader").agg(F.sum("moving").alias("demand"))
    loss = (
        F.col("moving")
        / total_weight
        * (F.col("demand") - F.col("moving"))
        / total_weight
    )
    probability = F.least(F.try_divide("gain", loss), F.lit(1.0))
    return merges.join(
        broadcast_if_small(incoming_weight, size_bytes), "leader"
    ).select("node", "leader", "gain", probability.alias("chance"))


def _find_best_merges(
    edges: DataFrame, degrees: DataFrame, total_weight: int, caution: float
) -> DataFrame:
    """Map each node to its best-scoring neighbour if that has a higher degree, otherwise to itself."""
    edges_with_degrees = edges.join(degrees, "source").join(
        degrees.toDF("target", "target_degree"), "target"
    )
    expected_weight = (
        F.col("degree") * F.col("target_degree").cast("double") / total_weight
    )
    has_gain = (F.col("source") != F.col("target")) & (
        F.col("weight") > expected_weight
    )
    candidate = F.struct(
        (F.col("weight") - caution * expected_weight).alias("appeal"),
        _hash_order("target").alias("order"),
        ((F.col("weight") - expected_weight) / total_weight).alias("gain"),
        "target_degree",
    )
    best = edges_with_degrees.groupBy("source", "degree").agg(
        F.max(F.when(has_gain, candidate)).alias("best")
    )
    degree = F.col("degree")
    target_degree = F.col("best.target_degree")
    should_merge = (degree < target_degree) | (
        (degree == target_degree) & (_hash_order("source") < F.col("best.order"))
    )
    return best.select(
        F.col("source").alias("node"),
        F.when(should_merge, F.col("best.order.node"))
        .otherwise(F.col("source"))
        .alias("leader"),
        F.when(should_merge, F.col("best.gain")).alias("gain"),
        F.when(should_merge, degree).alias("moving"),
    )


def _sample_merges(proposals: DataFrame, seed: int) -> DataFrame:
    """Sample proposals by merge probability, keeping those that reach a root within two hops."""
    random_value = F.pmod(F.xxhash64("node", F.lit(seed)), 2**32) / 2**32
    leader = F.when(random_value < F.col("chance"), F.col("leader")).otherwise(
        F.col("node")
    )
    pointers = proposals.select("node", leader.alias("leader"))
    roots = pointers.filter(F.col("node") == F.col("leader")).select(
        F.col("node").alias("root")
    )
    resolved = compose_mappings(pointers, pointers).join(
        roots, F.col("leader") == F.col("root"), "left"
    )
    return resolved.select("node", F.coalesce("root", "node").alias("leader"))


def _hash_order(node_column: str) -> Column:
    """Return a deterministic, hash-based sort key that is independent of the graph structure."""
    return F.struct(
        F.xxhash64(node_column).alias("hash"), F.col(node_column).alias("node")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse_edge)), "weight"
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
