"""Tests for within-group linking: all-pairs equivalence and comparison counts on dense clusters."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.brute_force import components
from tripmill.llm import linking

MAX_DISTANCE = 10


@pytest.fixture
def link(spark, monkeypatch):
    """Link (group, node, position) rows as 1-D points; return components and comparison count."""
    monkeypatch.setattr(linking, "TILE_MEMBERS", 16)
    comparisons = spark.sparkContext.accumulator(0)

    def parse_positions(values: list[bytes]) -> np.ndarray:
        return np.array([int(value) for value in values], np.float64)

    class AbsoluteDistance:
        max_distance = MAX_DISTANCE

        def distances(self, left, right):
            comparisons.add(len(left))
            return np.abs(parse_positions(left) - parse_positions(right))

        def crosswise(self, left, right):
            comparisons.add(len(left) * len(right))
            return (
                np.abs(parse_positions(left)[:, None] - parse_positions(right))
                <= MAX_DISTANCE
            )

    def run_linking(rows: list[tuple]) -> tuple[set[frozenset], int]:
        members = spark.createDataFrame(
            [row[:2] for row in rows], "group long, node long"
        )
        nodes = spark.createDataFrame(
            {(node, -node, str(position).encode(), 4) for _, node, position in rows},
            "node long, centrality long, value binary, bytes int",
        )
        edges = linking.link_within_groups(members, nodes, AbsoluteDistance()).collect()
        return set(map(frozenset, components(edges))), comparisons.value

    return run_linking


def test_disjoint_clusters_in_one_group_need_one_comparison_per_member_and_pivot(link):
    rows = [(0, node, 100 * (node % 3) + node % 5) for node in range(900)]
    clusters, comparisons = link(rows)
    assert clusters == {frozenset(range(start, 900, 3)) for start in range(3)}
    assert comparisons == 899 + 599 + 299


def test_only_cluster_boundary_is_compared_with_outlier(link):
    rows = [(0, node, 0) for node in range(500)] + [
        (0, 500, MAX_DISTANCE),
        (0, 501, 2 * MAX_DISTANCE),
    ]
    clusters, comparisons = link(rows)
    assert clusters == {frozenset(range(502))}
    assert comparisons == 501 + 2


@pytest.mark.usefixtures("no_broadcasts")
def test_components_match_brute_force_for_clusters_near_distance_threshold(link):
    rng, rows = random.Random(1), []
    for group in range(30):
        centres = np.cumsum([rng.randint(14, 22) for _ in range(3)]).tolist()
        nodes = range(100 * group, 100 * group + 70)
        rows += [
            (group, node, rng.choice(centres) + rng.randint(-4, 4)) for node in nodes
        ]
    # Add a second value for both a pivot and a non-pivot member, and a node that is in two groups.
    rows += [
        (0, 0, 500),
        (0, 98, 505),
        (1, 150, 500),
        (1, 198, 510),
        (2, 98, 505),
        (2, 298, 515),
    ]
    expected_edges = [
        (left[1], right[1])
        for left, right in combinations(rows, 2)
        if left[0] == right[0] and abs(left[2] - right[2]) <= MAX_DISTANCE
    ]
    assert link(rows)[0] == set(map(frozenset, components(expected_edges)))
