"""Jaccard similarity self-join within a single task, using an R-tree of count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum
of the element-wise minima of two vectors is an upper bound on the size of the intersection. Applied
to the upper corners of two bounding boxes, the bound holds for all sets inside them, so whole
subtrees can be pruned. Exact intersections are computed only for the remaining candidate pairs.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np

_LEAF_POINTS = 16
_FAN_OUT = 4
_MIN_GROUPS = 16


@dataclass(frozen=True, eq=False)
class Box:
    """An R-tree node: its row indices, bounding box upper corner and minimum set size."""

    rows: np.ndarray
    corner: np.ndarray
    smallest: int
    children: list["Box"]


def count_vectors(sets: list[np.ndarray]) -> np.ndarray:
    """Build a count vector per set. A bucket count near the mean set size keeps the bound tight."""
    num_buckets = max(_MIN_GROUPS, sum(map(len, sets)) // len(sets))
    vectors = np.empty((len(sets), num_buckets), np.int32)
    for row, tokens in enumerate(sets):
        vectors[row] = np.bincount(
            (tokens % num_buckets).astype(np.int64), minlength=num_buckets
        )
    return vectors.astype(np.min_scalar_type(vectors.max()))


def build_tree(vectors: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> Box:
    """Bulk-load the tree top-down, splitting on the widest axis: set size or a vector dimension."""
    corner, children = vectors[rows].max(axis=0), []
    if len(rows) > _LEAF_POINTS:
        widths = corner - vectors[rows].min(axis=0)
        sort_key = (
            sizes[rows]
            if np.ptp(sizes[rows]) > widths.max()
            else vectors[rows, widths.argmax()]
        )
        parts = np.array_split(rows[np.argsort(sort_key, kind="stable")], _FAN_OUT)
        children = [build_tree(vectors, sizes, part) for part in parts]
    return Box(rows, corner, int(sizes[rows].min()), children)


def merge_similar_clusters(
    sets: list[np.ndarray], threshold_pct: int, labels: np.ndarray
) -> np.ndarray:
    """Merge the clusters of any two sets with a Jaccard similarity of at least ``threshold_pct``.

    Sets are arrays of distinct tokens. A merged cluster keeps the smaller label. Pairs already in
    the same cluster are skipped, so many near-duplicates cost about one intersection per set.
    """
    labels, vectors = labels.copy(), count_vectors(sets)
    sizes = np.array([len(tokens) for tokens in sets])

    def meets_threshold(
        overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= threshold_pct * (size_sum - overlap)

    def join_leaves(left: np.ndarray, right: np.ndarray) -> None:
        upper_bounds = np.minimum(vectors[left, None], vectors[right]).sum(
            axis=2, dtype=np.int64
        )
        is_candidate = meets_threshold(upper_bounds, sizes[left, None] + sizes[right])
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        for i, j in zip(left[rows].tolist(), right[columns].tolist(), strict=True):
            if labels[i] != labels[j]:
                overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if meets_threshold(overlap, sizes[i] + sizes[j]):
                    min_label, max_label = sorted((labels[i], labels[j]))
                    labels[labels == max_label] = min_label

    root = build_tree(vectors, sizes, np.arange(len(sets)))
    stack = [(root, root)]
    while stack:
        left, right = stack.pop()
        upper_bound = int(np.minimum(left.corner, right.corner).sum())
        same_cluster = np.ptp(labels[np.concatenate([left.rows, right.rows])]) == 0
        if same_cluster or not meets_threshold(
            upper_bound, left.smallest + right.smallest
        ):
            continue
        if not left.children and not right.children:
            join_leaves(left.rows, right.rows)
        elif left is right:
            stack += combinations_with_replacement(left.children, 2)
        else:
            stack += product(left.children or [left], right.children or [right])
    return labels
