"""Ball tree for maximum inner product search on a shard of integer vectors (Ram and Gray, 2012)."""

import numpy as np

NO_SCORE = -np.iinfo(np.int64).max

# Bounds are computed in float64 and widened by this fraction so that rounding never prunes a match.
_TOLERANCE = 1e-9


class Search:
    """Search state for a batch of queries, holding each query's running top-k `scores` and `ids`.

    `floors` holds the minimum score needed to enter each query's result. It starts at the kth best
    score from other shards and increases as better candidates are found in this shard.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        own_ids: np.ndarray | None,
    ):
        self.vectors = vectors
        self.floors = min_scores.copy()
        self._own_ids = own_ids
        self.doubles = vectors.astype(np.float64)
        self.norms = np.linalg.norm(self.doubles, axis=1)
        self.scores = np.full((len(vectors), k), NO_SCORE)
        self.ids = np.zeros((len(vectors), k), np.int64)
        self.scored_pairs = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a score matrix of queries (rows) by candidates (columns) into the top-k results."""
        self.scored_pairs += scores.size
        if self._own_ids is not None:
            scores[self._own_ids[query_indices, None] == ids] = NO_SCORE
        has_candidate = scores.max(axis=1) >= self.floors[query_indices]
        query_indices = query_indices[has_candidate]
        scores = scores[has_candidate]
        scores[scores < self.floors[query_indices, None]] = NO_SCORE
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )


class BallTreeNode:
    """A bounding ball (centre and radius): a leaf storing vectors, or a node with two children."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        float_vectors = vectors.astype(np.float64)
        self._centre = float_vectors.mean(axis=0)
        distances = np.linalg.norm(float_vectors - self._centre, axis=1)
        self._longest = np.linalg.norm(self._centre) + distances.max()
        self._radius = distances.max() + _TOLERANCE * self._longest
        self._halves: list[BallTreeNode] = []
        if len(ids) <= leaf_size:
            storage_dtype = np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
            self._ids = ids
            self._vectors = vectors.astype(storage_dtype)
            return
        pivot_a = float_vectors[distances.argmax()]
        pivot_b = float_vectors[
            np.linalg.norm(float_vectors - pivot_a, axis=1).argmax()
        ]
        for child_indices in np.array_split(
            np.argsort(float_vectors @ (pivot_a - pivot_b)), 2
        ):
            self._halves.append(
                BallTreeNode(ids[child_indices], vectors[child_indices], leaf_size)
            )

    def search(self, state: Search) -> None:
        """Update `state` from this subtree, pruning nodes below each query's minimum score."""
        query_indices = np.arange(len(state.vectors))
        self._visit(state, query_indices, self._bounds(state, query_indices))

    def _bounds(self, state: Search, query_indices: np.ndarray) -> np.ndarray:
        bounds = (
            state.doubles[query_indices] @ self._centre
            + state.norms[query_indices] * self._radius
        )
        return np.maximum(bounds, NO_SCORE)

    def _visit(
        self, state: Search, query_indices: np.ndarray, bounds: np.ndarray
    ) -> None:
        query_indices = query_indices[bounds >= state.floors[query_indices]]
        if not len(query_indices):
            return
        if not self._halves:
            state.offer(query_indices, self._ids, self._scores(state, query_indices))
            return
        left, right = self._halves
        left_bounds = left._bounds(state, query_indices)
        right_bounds = right._bounds(state, query_indices)
        # Each query visits the child with the higher upper bound first.
        left_first = left_bounds >= right_bounds
        left._visit(state, query_indices[left_first], left_bounds[left_first])
        right._visit(state, query_indices, right_bounds)
        left._visit(state, query_indices[~left_first], left_bounds[~left_first])

    def _scores(self, state: Search, query_indices: np.ndarray) -> np.ndarray:
        """Compute inner products, using the much faster float64 path whenever it is exact."""
        max_magnitude = state.norms[query_indices].max() * self._longest
        if max_magnitude < 2**52:
            return (
                state.doubles[query_indices] @ self._vectors.T.astype(np.float64)
            ).astype(np.int64)
        exact_dtype = np.int64 if max_magnitude < 2**62 else object
        scores = state.vectors[query_indices].astype(
            exact_dtype
        ) @ self._vectors.T.astype(exact_dtype)
        return scores.clip(NO_SCORE + 1, -NO_SCORE).astype(np.int64)
