"""Test top-k search against brute force."""

import numpy as np
import pytest

from tests.llm.texts import make_dataframe
from tripmill.llm.ball_tree import NO_SCORE, BallTreeNode, Search
from tripmill.llm.search import build_index, quantize, search_top_k

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return sorted(hits)


def test_search_handles_duplicate_vectors_across_shards_and_blocks(spark):
    matrix = np.random.default_rng(1).integers(-3, 4, (600, 6))
    matrix[::3] = 3
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(vectors.items(), INTEGER_VECTOR_SCHEMA)
    index = build_index(df, shard_size=60, leaf_size=4)

    hits = search_top_k(index, df.filter("vec_id < 40"), 5, block_size=15)

    assert index.shards == 10
    assert sorted(hits.collect()) == brute_force_top_k(vectors, range(40), 5)


def test_search_handles_many_shards_including_empty_ones(spark):
    vectors = dict(
        enumerate(np.random.default_rng(3).integers(-2, 3, (60, 3)).tolist())
    )
    df = spark.createDataFrame(vectors.items(), INTEGER_VECTOR_SCHEMA)
    index = build_index(df, shard_size=1)

    hits = search_top_k(index, df, 4, block_size=20)

    assert index.listed.count() < index.shards == 60
    assert sorted(hits.collect()) == brute_force_top_k(vectors, vectors, 4)
    assert search_top_k(index, df.filter("vec_id < 0"), 4).collect() == []


def test_search_skips_invalid_vectors_and_pads_short_ones(spark):
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (None, [1.0]),
        (4, None),
    ]
    rows += [
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (8, [3e38]),
        (9, [1e9]),
    ]
    df = make_dataframe(spark, rows, "embeddings").withColumn(
        "embedding", quantize("embedding")
    )
    hits = search_top_k(build_index(df), df, 5)
    valid_vectors = {1: [256, -1], 2: [128], 3: [], 9: [256 * 10**9]}
    assert sorted(hits.collect()) == brute_force_top_k(valid_vectors, valid_vectors, 5)


def test_build_index_rejects_unquantized_vectors(spark):
    with pytest.raises(TypeError, match="quantized"):
        build_index(make_dataframe(spark, [(1, [0.5])], "embeddings"))


def test_scores_are_exact_beyond_double_precision():
    vectors = np.array([[2**30, 1], [2**30, 2], [2**30, 3]])
    search = Search(vectors[:1], np.array([NO_SCORE]), 2, own_ids=None)
    BallTreeNode(np.arange(3), vectors, leaf_size=1).search(search)
    assert search.scores.tolist() == [[2**60 + 3, 2**60 + 2]]


def test_bounds_prune_clusters_and_initial_threshold_prunes_more():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-200, 200, (40, 8)).repeat(100, axis=0)
    vectors += rng.integers(-9, 9, (4000, 8))
    tree = BallTreeNode(np.arange(4000), vectors, leaf_size=16)
    queries = vectors[::100]
    baseline = Search(queries, np.full(40, NO_SCORE), 5, own_ids=None)
    tree.search(baseline)
    with_threshold = Search(queries, baseline.scores[:, 0] * 2, 5, own_ids=None)
    tree.search(with_threshold)

    assert (baseline.scores == -np.sort(-queries @ vectors.T)[:, :5]).all()
    assert with_threshold.scored_pairs * 5 < baseline.scored_pairs < 40 * 4000 / 4
