"""An R-tree over count vectors that gives an upper bound on set overlap (Zhang et al. 2017).

Tokens are hashed into buckets, and each set is represented as a point: its vector of counts per bucket.
The overlap of two sets is at most the sum of the element-wise minima of their vectors. The upper corner
of a bounding box gives the same bound for all the points inside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF_SIZE = 16
_FAN_OUT = 4


@dataclass(frozen=True)
class _TreeNode:
    """A node holding its subtree's point indices, bounding box upper corner and minimum set size."""

    members: np.ndarray
    upper: np.ndarray
    smallest: int
    children: list[_TreeNode]


def build_count_vectors(
    tokens: np.ndarray, sizes: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Build one count vector per set from the concatenated token hashes and the set sizes."""
    indices = np.repeat(n_buckets * np.arange(len(sizes)), sizes) + (
        tokens % np.uint64(n_buckets)
    ).astype(np.int64)
    counts = np.bincount(indices, minlength=n_buckets * len(sizes))
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, n_buckets)


class CountTree:
    """An R-tree bulk-loaded top-down by splitting each node's points along the axis with the highest variance."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._sizes = points.sum(axis=1, dtype=np.int64)
        self._root = self._load(np.arange(len(points)))

    def search(
        self, queries: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each leaf, yield the query and point indices whose Jaccard similarity may reach ``threshold_pct``."""
        sizes = queries.sum(axis=1, dtype=np.int64)
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, active = stack.pop()
            overlap = np.minimum(queries[active], node.upper).sum(
                axis=1, dtype=np.int64
            )
            active = active[
                meets_jaccard_threshold(
                    overlap,
                    sizes[active],
                    np.maximum(node.smallest, overlap),
                    threshold_pct,
                )
            ]
            if len(active) and node.children:
                stack += [(child, active) for child in node.children]
            elif len(active):
                overlap = np.minimum(
                    queries[active, None], self._points[node.members]
                ).sum(axis=2, dtype=np.int64)
                query_idx, point_idx = np.nonzero(
                    meets_jaccard_threshold(
                        overlap,
                        sizes[active, None],
                        self._sizes[node.members],
                        threshold_pct,
                    )
                )
                yield active[query_idx], node.members[point_idx]

    def _load(self, indices: np.ndarray) -> _TreeNode:
        points, children = self._points[indices], []
        if len(indices) > _LEAF_SIZE:
            sorted_indices = indices[
                np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")
            ]
            parts = np.array_split(
                sorted_indices, min(_FAN_OUT, math.ceil(len(indices) / _LEAF_SIZE))
            )
            children = [self._load(part) for part in parts]
        return _TreeNode(
            indices, points.max(axis=0), self._sizes[indices].min(), children
        )


def meets_jaccard_threshold(
    overlap: np.ndarray | int,
    size: np.ndarray | int,
    other_size: np.ndarray | int,
    threshold_pct: int,
):
    """Check whether the Jaccard similarity is at least ``threshold_pct``, using exact integer arithmetic."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)
