"""Tests for graph algorithms against brute force, below and above the broadcast threshold."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tripmill.graphs.communities import detect_communities
from tripmill.graphs.components import connected_components
from tripmill.graphs.ranking import page_rank
from tripmill.operators.evaluation import ROWS_PER_TASK


def collect_node_groups(df) -> set[frozenset]:
    nodes_by_group = {}
    for node, group in df.collect():
        nodes_by_group.setdefault(group, set()).add(node)
    return set(map(frozenset, nodes_by_group.values()))


def make_weighted_edges(spark, edges):
    rows = [(*edge, weight) for edge, weight in Counter(edges).items()]
    return spark.createDataFrame(rows, "source long, target long, weight long")


@pytest.mark.usefixtures("either_join")
def test_connected_components_of_chain_star_and_random_graph(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(200)]
    edges += [(1000, leaf) for leaf in range(1001, 1100)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges += [(5000, 5000)]
    rng.shuffle(edges)
    edges_df = make_weighted_edges(spark, edges)
    assert collect_node_groups(
        connected_components(edges_df)
    ) == brute_force.components(edges)


def test_page_rank_without_dangling_nodes(spark):
    edges = [(-1, 2), (2, 3), (3, -1), (3, 2), (4, 3)]
    scores = dict(page_rank(make_weighted_edges(spark, edges), iterations=3).collect())
    assert scores == pytest.approx(brute_force.page_rank(edges, 3), rel=1e-12)


@pytest.mark.usefixtures("either_join")
def test_page_rank_with_self_loops_dangling_and_unreachable_nodes(spark):
    edges = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 4), (3, 1), (5, 1)]
    scores = dict(page_rank(make_weighted_edges(spark, edges), iterations=7).collect())
    assert scores == pytest.approx(brute_force.page_rank(edges, 7), rel=1e-12)


def test_communities_match_cliques_in_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)] * 3
    edges += [(clique[0], (clique[0] + 7) % 30) for clique in cliques]
    communities = collect_node_groups(
        detect_communities(make_weighted_edges(spark, edges))
    )
    assert communities == set(map(frozenset, cliques))


def test_hub_connected_to_all_nodes_does_not_collapse_communities(spark):
    cliques = [range(start, start + 10) for start in range(0, 200, 10)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(1000, node) for node in range(200)] * 2
    labels = dict(detect_communities(make_weighted_edges(spark, edges)).collect())
    clique_labels = {node: node // 10 for node in labels}
    assert (
        brute_force.modularity(edges, labels)
        > brute_force.modularity(edges, clique_labels) - 0.01
    )


def test_component_labels_are_not_broadcast(spark, capsys):
    # Exceed ROWS_PER_TASK: edges that fit in one task are merged in a single step, without a join.
    chain = spark.range(ROWS_PER_TASK + 1).selectExpr(
        "id AS source", "id + 1 AS target"
    )
    connected_components(chain.repartition(4)).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
