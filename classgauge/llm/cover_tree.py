"""Cover trees over a single block of integer vectors, and dual-tree maximum inner product search.

The node-pair bound follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

import numpy as np

from classgauge.llm.arrays import sizes_to_offsets, concat_ranges

MIN_SCORE = np.iinfo(np.int64).min
# Scores that overflow int64 are clamped to plus or minus this value.
OVERFLOW_SENTINEL = np.iinfo(np.int64).max

_LEAF_SIZE = 48
_MAX_CHILDREN = 8


def farthest_first_traversal(
    points: np.ndarray, max_centres: int, radius_ratio: float = 0.0
) -> tuple[list[int], np.ndarray, float]:
    """Select centres farthest-first from point 0 until all points are within ``radius_ratio * radius`` of a centre.

    Returns up to ``max_centres`` centres, each point's nearest centre, and ``radius``, the covering radius of point 0.
    """
    distances = np.linalg.norm(points - points[0], axis=1)
    centres = [0]
    nearest = np.zeros(len(points), np.int64)
    radius = distances.max()
    while len(centres) < max_centres and distances.max() > radius_ratio * radius:
        centres.append(int(distances.argmax()))
        new_distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        nearest[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, nearest, radius


def score_upper_bounds(
    queries: np.ndarray, query_radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner product between the balls around each query (rows) and centre (columns)."""
    query_norms = np.linalg.norm(queries, axis=1)[:, None]
    norms = np.linalg.norm(centres, axis=1)
    tolerance = 1e-9 * (query_norms + query_radius) * (norms + radii)
    return (
        queries @ centres.T
        + query_norms * radii
        + query_radius * (norms + radii)
        + tolerance
    )


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products using the fastest dtype that represents them exactly."""
    max_abs_score = (
        int(np.abs(queries).max(initial=0))
        * int(np.abs(vectors).max(initial=0))
        * vectors.shape[1]
    )
    dtype = (
        np.float64
        if max_abs_score < 2**53
        else np.int64 if max_abs_score < OVERFLOW_SENTINEL else object
    )
    scores = queries.astype(dtype) @ vectors.astype(dtype).T
    return (
        scores.clip(-OVERFLOW_SENTINEL, OVERFLOW_SENTINEL)
        if dtype is object
        else scores
    ).astype(np.int64)


class CoverTree:
    """A cover tree stored as parallel arrays. Node 0 is the root; each node covers ``order[start : start + size]``.

    A node's children form an epsilon-net at half its radius, and the first child shares its centre. Nets with
    many centres, which high-dimensional data requires, are built over several levels.
    """

    def __init__(self, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        self.order = np.arange(len(vectors))
        extents, nodes = [(0, len(points))], []
        for start, size in extents:
            members = self.order[start : start + size]
            centres, nearest, radius = farthest_first_traversal(
                points[members], _MAX_CHILDREN if size > _LEAF_SIZE else 1, 0.5
            )
            child_sizes = np.bincount(nearest) if len(centres) > 1 else []
            nodes.append(
                (members[0], radius, start, size, len(extents), len(child_sizes))
            )
            is_non_centre = np.ones(size, bool)
            is_non_centre[centres] = False
            members[:] = members[np.lexsort((is_non_centre, nearest))]
            extents.extend(zip(start + sizes_to_offsets(child_sizes), child_sizes))
        (
            centre_indices,
            self.radius,
            self.start,
            self.size,
            self.first_child,
            self.children,
        ) = map(np.array, zip(*nodes))
        self.centre = points[centre_indices]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.children[nodes])


class DualTreeSearch:
    """Finds each query's top ``k`` scores at or above its minimum, excluding its own id. Ties go to the lower id."""

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
        vectors,
        ids,
        k: int,
    ):
        self.queries = queries
        self.query_ids = query_ids
        self.vectors = vectors
        self.ids = ids
        self.k = k
        self.query_tree = CoverTree(queries)
        self.tree = CoverTree(vectors)
        # Column 0 holds each query's kth best score so far.
        self.best = np.repeat(min_scores[:, None], k, axis=1)
        self.found = [np.zeros((3, 0), np.int64)]
        self.pairs_scored = 0

    def run(self) -> np.ndarray:
        """Run the search and return the matches as an array with three rows: query index, vector id and score."""
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            nodes, _ = self._surviving(query_node, nodes)
            is_leaf = not self.query_tree.children[query_node]
            is_wider = self.tree.radius[nodes] >= self.query_tree.radius[query_node]
            should_expand = (self.tree.children[nodes] > 0) & (is_leaf | is_wider)
            if should_expand.any():
                stack.append(
                    (
                        query_node,
                        np.append(
                            nodes[~should_expand],
                            self.tree.children_of(nodes[should_expand]),
                        ),
                    )
                )
            elif is_leaf:
                self._scan(query_node, nodes)
            elif len(nodes):
                stack.extend(
                    (child, nodes)
                    for child in self.query_tree.children_of(query_node)[:, None]
                )
        matches = np.hstack(self.found)
        matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
        return matches[
            :,
            np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
            < self.k,
        ]

    def _surviving(
        self, query_node: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune nodes that cannot reach the lowest kth best score in ``query_node``; return the rest and their bounds."""
        query_tree, tree = self.query_tree, self.tree
        (bounds,) = score_upper_bounds(
            query_tree.centre[query_node],
            query_tree.radius[query_node],
            tree.centre[nodes],
            tree.radius[nodes],
        )
        is_candidate = bounds >= self.best[query_tree.members(query_node), 0].min()
        return nodes[is_candidate], bounds[is_candidate]

    def _scan(self, query_node: np.ndarray, leaves: np.ndarray) -> None:
        """Score leaves by descending upper bound, in growing batches, so that early scores prune the remaining leaves."""
        batch_size = 4
        while len(leaves):
            leaves, bounds = self._surviving(query_node, leaves)
            leaves = leaves[np.argsort(-bounds)]
            self._score(
                self.query_tree.members(query_node),
                self.tree.members(leaves[:batch_size]),
            )
            leaves = leaves[batch_size:]
            batch_size = 4 * batch_size

    def _score(self, query_indices: np.ndarray, vector_indices: np.ndarray) -> None:
        scores = _exact_inner_products(
            self.queries[query_indices], self.vectors[vector_indices]
        )
        ids_differ = self.query_ids[query_indices, None] != self.ids[vector_indices]
        scores = np.where(ids_differ, scores, MIN_SCORE)
        self.best[query_indices] = np.partition(
            np.hstack([self.best[query_indices], scores]), -self.k
        )[:, -self.k :]
        rows, columns = np.nonzero(
            ids_differ & (scores >= self.best[query_indices, :1])
        )
        self.found.append(
            np.array(
                [
                    query_indices[rows],
                    self.ids[vector_indices[columns]],
                    scores[rows, columns],
                ]
            )
        )
        self.pairs_scored += scores.size
