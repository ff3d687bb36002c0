"""A frequent-pattern tree (FP-tree) of documents with branch-and-bound top-k search.

A document's path lists its terms in descending order of corpus frequency, so documents with the
same common terms share a prefix. Non-branching paths are compressed into one node, and each
document is a leaf. A node stores the maximum count of every term and the minimum length norm in its
subtree. Scores increase with the counts and decrease with the norm, so scoring a node as if it were
a document gives an upper bound for its subtree, and scoring a leaf gives the exact score.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sunledger.llm.batches import lengths_to_offsets

_MAX_GAIN = 1_000_000
_NODES_PER_STEP = 256


class Query(NamedTuple):
    """Distinct query terms and their weights, which account for repeated terms."""

    terms: np.ndarray
    weights: np.ndarray


class TopDocuments:
    """The running top-k documents for a query, ordered by score descending, then id ascending."""

    def __init__(self, k: int) -> None:
        self._places = k
        self.doc_ids = self.scores = np.zeros(0, np.int64)
        self.entry_score = 1

    def admit(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_k = np.lexsort((doc_ids, -scores))[: self._places]
        self.doc_ids, self.scores = doc_ids[top_k], scores[top_k]
        if len(top_k) == self._places:
            self.entry_score = self.scores[-1]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length


def _build_internal_nodes(paths: Sequence[np.ndarray]) -> list[list[int]]:
    """Return each internal node's children, bottom-up. Internal node ids follow the leaf ids."""
    order = sorted(
        range(len(paths)), key=lambda leaf: paths[leaf].astype(">u4").tobytes()
    )
    depths = [
        _common_prefix_length(paths[left], paths[right])
        for left, right in pairwise(order)
    ]
    internal_nodes: list[list[int]] = []
    stack: list[tuple[int, list[int]]] = []
    for node, depth in zip(order, [*depths, -1], strict=True):
        while stack and stack[-1][0] > depth:
            internal_nodes.append([*stack.pop()[1], node])
            node = len(paths) + len(internal_nodes) - 1
        if stack and stack[-1][0] == depth:
            stack[-1][1].append(node)
        else:
            stack.append((depth, [node]))
    return internal_nodes


class DocumentTree:
    """An FP-tree of one or more documents. ``counts`` has a column per term, most frequent first.

    A term with frequency ``tf`` scores ``1000 * tf / (1000 * tf + norm)``, scaled by one million.
    """

    def __init__(
        self, doc_ids: np.ndarray, counts: np.ndarray, norms: np.ndarray
    ) -> None:
        internal = _build_internal_nodes(
            [np.flatnonzero(term_mask) for term_mask in counts > 0]
        )
        self._doc_ids = doc_ids
        self._most = np.pad(counts, ((0, len(internal)), (0, 0)))
        self._least_norms = np.pad(norms, (0, len(internal)))
        for node, children in enumerate(internal, len(doc_ids)):
            self._most[node] = self._most[children].max(axis=0)
            self._least_norms[node] = self._least_norms[children].min()
        self._children = np.array(
            [child for children in internal for child in children], np.int64
        )
        self._first_children = lengths_to_offsets(
            [0] * len(doc_ids) + [*map(len, internal)]
        )

    def _bounds(self, nodes: np.ndarray, query: Query) -> np.ndarray:
        flat_indices = nodes[:, None] * self._most.shape[1] + query.terms
        counts = self._most.take(flat_indices) * np.int64(1000)
        return (
            _MAX_GAIN * counts // (counts + self._least_norms[nodes, None])
        ) @ query.weights

    def _below(self, parents: np.ndarray) -> np.ndarray:
        ends = self._first_children[parents + 1]
        sizes = ends - self._first_children[parents]
        return self._children[
            (ends - sizes.cumsum()).repeat(sizes) + np.arange(sizes.sum())
        ]

    def search(self, query: Query, top_docs: TopDocuments) -> int:
        """Update ``top_docs`` with every qualifying document and return the number of nodes scored.

        The search is depth-first, with the highest-bound internal nodes on top of the stack. Nodes
        are popped in batches so that NumPy can vectorise the scoring of their children.
        """
        stack = stack_bounds = np.zeros(0, np.int64)
        nodes = np.array([len(self._most) - 1])
        n_scored = 0
        while len(nodes) or len(stack):
            bounds = self._bounds(nodes, query)
            n_scored = n_scored + len(nodes)
            is_candidate = bounds >= top_docs.entry_score
            is_leaf = nodes < len(self._doc_ids)
            if (is_hit := is_candidate & is_leaf).any():
                top_docs.admit(self._doc_ids[nodes[is_hit]], bounds[is_hit])

            (to_expand,) = (is_candidate & ~is_leaf).nonzero()
            to_expand = to_expand[bounds[to_expand].argsort()]
            stack = np.concatenate([stack, nodes[to_expand]])
            stack_bounds = np.concatenate([stack_bounds, bounds[to_expand]])
            rest = slice(-_NODES_PER_STEP)
            top = slice(-_NODES_PER_STEP, None)
            nodes = self._below(stack[top][stack_bounds[top] >= top_docs.entry_score])
            stack = stack[rest]
            stack_bounds = stack_bounds[rest]
        return n_scored
