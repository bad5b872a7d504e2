"""A tree index over 64-bit codes in Gray order, for Hamming-distance search.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 4
# Maximum number of (query, node) pairs expanded per batch during traversal.
FRONTIER = 32_768


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's rank in the reflected Gray sequence, where adjacent codes differ by one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """A tree with up to ``FANOUT`` children per node, whose leaves are the distinct ``codes`` sorted by Gray rank.

    A bit shared by all codes under a node is stored only in the highest such node. The masks along a root-to-leaf
    path therefore cover each bit once, and the per-node distances sum to the exact Hamming distance.
    """

    def __init__(self, codes: np.ndarray):
        unique_codes = np.unique(codes)
        self.codes = unique_codes[np.argsort(gray_rank(unique_codes))]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        masks = np.full(len(unique_codes), 2**64 - 1, np.uint64)
        patterns = self.codes
        while len(masks) > 1:
            group_starts = np.arange(0, len(masks), FANOUT)
            differing_bits = np.bitwise_or.reduceat(
                patterns, group_starts
            ) ^ np.bitwise_and.reduceat(patterns, group_starts)
            parent_masks = (
                np.bitwise_and.reduceat(masks, group_starts) & ~differing_bits
            )
            child_masks = masks & ~np.repeat(parent_masks, FANOUT)[: len(masks)]
            self.levels.insert(0, (child_masks, patterns & child_masks))
            masks = parent_masks
            patterns = patterns[group_starts] & parent_masks
        self.levels.insert(0, (masks, patterns))

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(later, earlier)`` index pairs for codes within Hamming distance ``max_distance``."""
        queries = np.arange(len(self.codes))
        yield from self._descend(
            0,
            queries,
            np.zeros_like(queries),
            np.full(len(queries), max_distance, np.int8),
        )

    def components(self, max_distance: int) -> np.ndarray:
        """Label each code with the smallest index in its connected component."""
        parents = np.arange(len(self.codes))
        for later, earlier in self.links(max_distance):
            roots = parents[np.stack((later, earlier))]
            while (roots[0] != roots[1]).any():
                np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
                while (parents[parents] != parents).any():
                    parents = parents[parents]
                roots = parents[roots]
        return parents

    def _descend(
        self, depth: int, queries: np.ndarray, nodes: np.ndarray, budget: np.ndarray
    ) -> Iterator[tuple]:
        """Subtract each node's Hamming distance from its query's ``budget`` and recurse unless it goes negative."""
        masks, patterns = self.levels[depth]
        leaves_per_node = FANOUT ** (len(self.levels) - 1 - depth)
        earlier = np.flatnonzero(nodes * leaves_per_node < queries)
        queries, nodes = queries[earlier], nodes[earlier]
        budget = budget[earlier] - np.bitwise_count(
            self.codes[queries] & masks[nodes] ^ patterns[nodes]
        ).view(np.int8)
        matches = np.flatnonzero(budget >= 0)
        if leaves_per_node == 1:
            yield queries[matches], nodes[matches]
            return
        for batch_start in range(0, len(matches), FRONTIER):
            batch = matches[batch_start : batch_start + FRONTIER]
            children = (nodes[batch, None] * FANOUT + np.arange(FANOUT)).ravel()
            yield from self._descend(
                depth + 1,
                queries[batch].repeat(FANOUT),
                children,
                budget[batch].repeat(FANOUT),
            )
