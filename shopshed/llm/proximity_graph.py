"""A directed graph over one shard's vectors, for approximate nearest neighbour search by greedy traversal.

Implements the Vamana graph (Subramanya et al., "DiskANN", 2019), built in batches of increasing size (Manohar et al.,
"ParlayANN", 2024) so that search and pruning can be vectorised with NumPy.
"""

from __future__ import annotations

import numpy as np

from shopshed.llm.arrays import expand_counts

NO_NODE = -1
# Entry points per search, and nodes expanded per step. Multiple entry points avoid getting stuck in one tight cluster.
ENTRY_NODES, EXPANDED_AT_ONCE = 32, 4
POINTS_PER_BATCH = 128


class ProximityGraph:
    """Vectors and their adjacency lists. Vectors must be distinct and ordered independently of their values.

    Each row of ``edges`` lists a node's out-neighbours, right-padded with ``NO_NODE``. All distances are squared.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray) -> None:
        # Centre the vectors: distances are computed from inner products, which lose precision far from the origin.
        self.centre = np.median(vectors, axis=0)
        self.vectors = vectors - self.centre
        self.norms = np.square(self.vectors).sum(axis=1)
        self.edges = edges

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> ProximityGraph:
        """Build the graph by inserting vectors in order: search, prune the visited nodes, and add reverse edges."""
        # Let nodes temporarily exceed the maximum degree to avoid pruning after every new edge.
        graph = cls(
            vectors,
            np.full((len(vectors), degree + degree // 2 + 1), NO_NODE, np.int32),
        )
        inserted = 1
        while inserted < len(vectors):
            nodes = np.arange(
                inserted, min(2 * inserted, inserted + POINTS_PER_BATCH, len(vectors))
            )
            _, visited = graph._walk(
                graph.vectors[nodes], beam_width, min(inserted, ENTRY_NODES)
            )
            graph._prune(nodes, visited, degree, alpha)
            graph._link_back(nodes, degree, alpha)
            inserted += len(nodes)
        overfull = np.flatnonzero(graph.edges[:, degree] != NO_NODE)
        graph._prune(overfull, graph.edges[overfull], degree, alpha)
        graph.edges = graph.edges[:, :degree]
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` approximate nearest neighbours of each query, nearest first."""
        n_entries = min(len(self.vectors), ENTRY_NODES)
        batches = (
            queries[start : start + POINTS_PER_BATCH]
            for start in range(0, len(queries), POINTS_PER_BATCH)
        )
        return np.concatenate(
            [
                self._walk(batch - self.centre, beam_width, n_entries)[0]
                for batch in batches
            ]
        )

    def _walk(
        self, points: np.ndarray, beam_width: int, n_entries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search from the first ``n_entries`` nodes. Return the final beams and the expanded nodes."""
        rows = np.arange(len(points))[:, None]
        # The extra column is for the NO_NODE sentinel, which is always marked as seen.
        seen = np.zeros((len(points), len(self.vectors) + 1), bool)
        seen[:, :n_entries] = seen[:, NO_NODE] = True
        nodes = np.full((len(points), beam_width), NO_NODE)
        distances = np.full(nodes.shape, np.inf)
        is_open = np.zeros(nodes.shape, bool)
        candidates = np.tile(np.arange(n_entries), (len(points), 1))
        visited = []
        while True:
            distances = np.hstack([distances, self._distances(points, candidates)])
            nearest = np.argsort(distances, axis=1)[:, :beam_width]
            distances = distances[rows, nearest]
            nodes = np.hstack([nodes, candidates])[rows, nearest]
            is_open = np.hstack([is_open, candidates != NO_NODE])[rows, nearest]
            to_expand = np.argsort(~is_open, axis=1, kind="stable")[
                :, :EXPANDED_AT_ONCE
            ]
            visited.append(
                np.where(is_open[rows, to_expand], nodes[rows, to_expand], NO_NODE)
            )
            if not is_open.any():
                return nodes, np.hstack(visited)
            is_open[rows, to_expand] = False
            unseen = []
            for expanded in visited[-1].T:
                neighbours = np.where(
                    expanded[:, None] == NO_NODE, NO_NODE, self.edges[expanded]
                )
                unseen.append(np.where(seen[rows, neighbours], NO_NODE, neighbours))
                seen[rows, neighbours] = True
            candidates = _compact_rows(np.hstack(unseen))

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors[nodes] @ points[:, :, None])[:, :, 0]
        distances = (
            self.norms[nodes]
            - 2 * dot_products
            + np.square(points).sum(axis=1, keepdims=True)
        )
        return np.where(nodes == NO_NODE, np.inf, distances)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Select neighbours nearest first, dropping candidates ``alpha`` times closer to one than to the node."""
        self.edges[nodes] = NO_NODE
        for start in range(0, len(nodes), POINTS_PER_BATCH):
            batch = slice(start, start + POINTS_PER_BATCH)
            sources = nodes[batch]
            targets = _compact_rows(candidates[batch])
            vectors = self.vectors[targets]
            norms = self.norms[targets]
            rows = np.arange(len(sources))
            dot_products = vectors @ vectors.transpose(0, 2, 1)
            distances = self._distances(self.vectors[sources], targets)
            for slot in range(degree):
                best = distances.argmin(axis=1)
                self.edges[sources, slot] = np.where(
                    distances[rows, best] < np.inf, targets[rows, best], NO_NODE
                )
                distances_to_best = (
                    norms + norms[rows, best, None] - 2 * dot_products[rows, best]
                )
                distances[alpha**2 * distances_to_best <= distances] = distances[
                    rows, best
                ] = np.inf

    def _link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges for the new nodes, and prune any adjacency lists that overflow."""
        row, slot = np.nonzero(self.edges[nodes] != NO_NODE)
        neighbours = self.edges[nodes[row], slot]
        targets, counts = np.unique(neighbours, return_counts=True)
        reverse_edges = np.full((len(targets), counts.max(initial=0)), NO_NODE)
        reverse_edges[expand_counts(counts)] = nodes[
            row[np.argsort(neighbours, kind="stable")]
        ]
        candidates = -np.sort(-np.hstack([self.edges[targets], reverse_edges]), axis=1)
        capacity = self.edges.shape[1]
        self.edges[targets] = candidates[:, :capacity]
        overfull = (candidates[:, capacity:] != NO_NODE).any(axis=1)
        self._prune(targets[overfull], candidates[overfull], degree, alpha)


def _compact_rows(nodes: np.ndarray) -> np.ndarray:
    """Left-align the nodes in each row and drop padding-only columns, keeping at least one column."""
    return -np.sort(-nodes, axis=1)[:, : max(1, (nodes != NO_NODE).sum(axis=1).max())]
