"""Connected components by randomised contraction (Bögeholz et al., 2020)."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.graphs.nodes import contract_edges, compose_mappings
from tripmill.operators.evaluation import (
    ROWS_PER_TASK,
    release_materialized,
    materialize_with_metrics,
)
from tripmill.operators.joins import shuffled

# With Arrow's default batch size, a task holds a million edges in memory at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` in the edge list with its `component`, identified by one member node.

    In each iteration, nodes merge into the neighbour with the lowest hash, which shrinks every
    component by a constant factor. Each task fully resolves its local edges, so most of a component
    merges in one iteration and a high-degree node's edges are never shuffled to a single task.
    Partitions are coalesced by edge count, however sparse they were, because every extra iteration
    adds query plans, threads and task metadata on the driver.
    The leader mappings of all iterations are joined in one final plan, so none is broadcast.
    """
    node_type = links.schema["source"].dataType.simpleString()
    schema = f"node {node_type}, leader {node_type}, leader_hash long"
    links, edge_metrics = materialize_with_metrics(
        links.select("source", "target"), links=F.count("*")
    )
    mappings = []
    while edge_metrics["links"]:
        coalesced = links.coalesce(math.ceil(edge_metrics["links"] / ROWS_PER_TASK))
        candidates = coalesced.mapInPandas(
            partial(_find_local_roots, len(mappings)), schema
        )
        best_leader = F.min_by("leader", "leader_hash").alias("leader")
        assignments, node_metrics = materialize_with_metrics(
            candidates.groupBy("node").agg(
                best_leader, (F.count("*") > 1).alias("contested")
            ),
            contested=F.count_if("contested"),
        )
        mappings.append(shuffled(assignments.drop("contested")))
        if not node_metrics["contested"]:
            # Each node had a single candidate, so both endpoints of every edge have the same leader.
            release_materialized(links)
            break
        remaining = contract_edges(links, mappings[-1]).where(
            F.col("source") != F.col("target")
        )
        remaining, edge_metrics = materialize_with_metrics(
            remaining.distinct(), links=F.count("*")
        )
        release_materialized(links)
        links = remaining
    leaders = mappings.pop() if mappings else links.toDF("node", "leader")
    for mapping in reversed(mappings):
        leaders = compose_mappings(mapping, leaders)
    return leaders.withColumnRenamed("leader", "component")


def _find_local_roots(
    seed: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-hash node of its component within a bounded chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
        hashes = pd.util.hash_array(pd.util.hash_array(nodes) + seed).view("int64")
        sort_order = hashes.argsort()
        nodes = nodes[sort_order]
        hashes = hashes[sort_order]
        roots = label_components(
            sort_order.argsort()[endpoints].reshape(-1, 2), len(nodes)
        )
        yield pd.DataFrame(
            {"node": nodes, "leader": nodes[roots], "leader_hash": hashes[roots]}
        )


def label_components(links: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node in `range(node_count)` with the smallest node index in its component."""
    roots = np.arange(node_count)
    while (links[:, 0] != links[:, 1]).any():
        np.minimum.at(roots, links.max(axis=1), links.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        links = roots[links]
    return roots
