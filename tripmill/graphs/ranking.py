"""PageRank on a weighted directed graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.graphs.nodes import BYTES_PER_NODE
from tripmill.operators.evaluation import materialize, materialize_with_metrics
from tripmill.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    materialize_lookup,
)

_CHECKPOINT_INTERVAL = 5
_VIRTUAL_NODE = 2**63 - 1


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its PageRank `score`, following edges in proportion to `weight`.

    Node IDs must be numeric. Dangling nodes (no outgoing edges) distribute their score uniformly.
    """
    edges = materialize(edges)
    endpoints = edges.select("source", "weight").union(edges.select("target", F.lit(0)))
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("outgoing")
        ),
        nodes=F.count("*"),
    )
    node_count = max(metrics["nodes"], 1)
    size_bytes = node_count * BYTES_PER_NODE
    # Broadcast a small graph once. Otherwise broadcast the scores on each iteration, falling back
    # to a shuffle join when they are also too large.
    transitions = materialize_lookup(
        _build_transitions(edges, nodes, node_count, damping)
    )

    # The virtual node links to all nodes equally, which gives the uniform initial scores.
    scores = _aggregate_scores(
        transitions.filter(F.col("node") == _VIRTUAL_NODE), F.lit(1.0)
    )
    for iteration in range(1, iterations + 1):
        scores = _aggregate_scores(
            transitions.join(broadcast_if_small(scores, size_bytes), "node"),
            F.col("score"),
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or not can_broadcast(size_bytes):
            scores = materialize(scores)
    return scores.filter(F.col("node") != _VIRTUAL_NODE)


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transitions: each `target` gets a `share` of a `node`'s score plus a `bonus`.

    A virtual node accumulates everything the dangling nodes receive and links to every node, which
    avoids an extra pass per iteration to sum their scores. A zero-weight self-loop keeps the
    virtual node in the scores when the graph has no dangling nodes.
    """
    virtual_node = F.lit(_VIRTUAL_NODE)
    node_lookup = broadcast_if_small(nodes, node_count * BYTES_PER_NODE)
    edge_transitions = edges.join(node_lookup, F.col("source") == F.col("node")).select(
        "node", "target", F.col("weight") / F.col("outgoing") * damping, F.lit(0.0)
    )
    teleports = nodes.select(
        virtual_node,
        "node",
        F.lit(damping / node_count),
        F.lit((1 - damping) / node_count),
    )
    self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        virtual_node, virtual_node, F.lit(0.0), F.lit(0.0)
    )
    targets = F.when(F.col("outgoing") == 0, F.array("target", virtual_node)).otherwise(
        F.array("target")
    )
    return (
        edge_transitions.union(teleports)
        .toDF("node", "target", "share", "bonus")
        .join(node_lookup.withColumnRenamed("node", "target"), "target")
        .select("node", F.explode(targets).alias("target"), "share", "bonus")
        .union(self_loop)
    )


def _aggregate_scores(transitions: DataFrame, score: Column) -> DataFrame:
    incoming_score = F.sum(score * F.col("share") + F.col("bonus"))
    return transitions.groupBy(F.col("target").alias("node")).agg(
        incoming_score.alias("score")
    )
