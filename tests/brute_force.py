"""Brute-force reference implementations used to verify job results."""

import numpy as np
import pandas as pd

from tests.comparing import run_sql
from tripmill.definitions import get_shared_sql


def read_parsed_rows(
    data_dir: str, relation: str = "trips", where: str = "true"
) -> pd.DataFrame:
    """Return `trips` or all `parsed` reports, parsing timestamps and coordinates in plain SQL."""
    query = f"WITH {get_shared_sql('raw_trips')} SELECT * FROM {relation} WHERE {where}"
    return run_sql(query, data_dir).to_pandas()


def vectors(lon, lat) -> np.ndarray:
    lon = np.radians(np.asarray(lon, float))
    lat = np.radians(np.asarray(lat, float))
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def great_circle_km(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the great-circle distance in kilometres between direction vectors."""
    sine = np.linalg.norm(np.cross(left, right), axis=-1)
    return 6371 * np.arctan2(sine, (left * right).sum(axis=-1))


def components(edges) -> set[frozenset]:
    groups: set[frozenset] = set()
    for edge in edges:
        overlapping = {group for group in groups if group & set(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return groups


def page_rank(edges, iterations: int) -> dict:
    """Compute PageRank scores from (source, target) edges, allowing parallel edges."""
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transitions[node_index[source], node_index[target]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transitions
    return dict(zip(nodes, scores, strict=True))


def modularity(edges, community: dict) -> float:
    endpoint_communities = pd.Series(
        [community[node] for edge in edges for node in edge]
    )
    intra_fraction = np.mean(
        [community[source] == community[target] for source, target in edges]
    )
    return (
        intra_fraction - (endpoint_communities.value_counts(normalize=True) ** 2).sum()
    )
