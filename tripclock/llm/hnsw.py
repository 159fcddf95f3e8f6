"""Per-shard hierarchical navigable small-world (HNSW) graph for inner-product search (Malkov and Yashunin).

Nodes are numbered from the highest level down, so layer ``l`` holds exactly the first ``sizes[l]``
nodes and all layers fit in one flat array of neighbours. Searches and insertions are vectorized,
with one array operation per step for the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NO_NODE = -1

# Number of top-scoring unexpanded nodes to expand in each search step.
_EXPANDED_PER_STEP = 4
# Approximate number of vector components per batch, which bounds memory usage per step.
_BATCH_COMPONENTS = 1 << 15


class HnswGraph:
    """HNSW graph over ``vectors`` with up to ``2 * degree`` links per node in the bottom layer and ``degree`` above."""

    def __init__(
        self,
        vectors: np.ndarray,
        sizes: list[int],
        degree: int,
        neighbours: np.ndarray | None = None,
    ):
        # A global scale factor preserves the ranking of inner products and keeps them within float32 range.
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self._batch = int(np.clip(_BATCH_COMPONENTS // vectors.shape[1], 16, 512))
        self.sizes, self.degree = sizes, degree
        layer_ends = np.cumsum(
            [size * degree * (1 if level else 2) for level, size in enumerate(sizes)]
        )
        self.neighbours = (
            np.full(layer_ends[-1], NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        self.layers = [
            layer.reshape(size, -1)
            for layer, size in zip(np.split(self.neighbours, layer_ends[:-1]), sizes)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from pre-shuffled ``vectors``. Each layer holds the first 1/``degree`` of the layer below."""
        sizes = [len(vectors)]
        while sizes[-1] >= degree:
            sizes.append(sizes[-1] // degree)
        graph, n_inserted = cls(vectors, sizes, degree), 1
        while n_inserted < len(vectors):
            level = sum(size > n_inserted for size in sizes) - 1
            end = min(n_inserted + min(n_inserted, graph._batch), sizes[level])
            graph._insert(np.arange(n_inserted, end), level, beam)
            n_inserted = end
        return graph

    def search(
        self, queries: np.ndarray, beam: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice of ``queries`` and the top ``beam`` nodes found per query, padded with ``NO_NODE``."""
        for start in range(0, len(queries), self._batch):
            batch = queries[start : start + self._batch]
            scaled = (batch / np.abs(batch).max(axis=1, keepdims=True)).astype(
                np.float32
            )
            yield slice(start, start + len(batch)), self._search_layer(
                0, scaled, self._descend(scaled, 0), beam
            )[0]

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point by greedy search from the top node through the layers above ``level``."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = self._search_layer(upper_level, queries, entry_points, 1)[0]
        return entry_points

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(nodes != NO_NODE)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        vectors = self._vectors.take(nodes[rows, columns], axis=0)
        scores[rows, columns] = np.einsum(
            "ij,ij->i", vectors, queries.take(rows, axis=0)
        )
        return scores

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, ...]:
        """Run a best-first search on one layer until every node in each query's beam has been expanded."""
        links = self.layers[level]
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        scores = self._scores(queries, nodes)
        unexpanded = nodes != NO_NODE
        # The last column is a sentinel for NO_NODE. Storing one slot number per node deduplicates candidates.
        visited = np.zeros((len(queries), len(links) + 1), np.int16)
        np.put_along_axis(visited, nodes, -1, axis=1)
        visited[:, NO_NODE] = -1
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            rows = active[:, None]
            to_expand = np.argsort(~unexpanded[active], axis=1, kind="stable")[
                :, :_EXPANDED_PER_STEP
            ]
            candidates = np.where(
                unexpanded[rows, to_expand, None],
                links[nodes[rows, to_expand]],
                NO_NODE,
            ).reshape(len(active), -1)
            unexpanded[rows, to_expand] = False
            candidates[visited[rows, candidates] != 0] = NO_NODE
            slots = np.arange(1, candidates.shape[1] + 1, dtype=np.int16)
            visited[rows, candidates] = slots
            candidates[visited[rows, candidates] != slots] = NO_NODE
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], candidates)]
            )
            top_idx = np.argsort(-merged_scores, axis=1)[:, :beam]
            scores[active] = np.take_along_axis(merged_scores, top_idx, 1)
            nodes[active] = np.take_along_axis(
                np.hstack([nodes[active], candidates]), top_idx, 1
            )
            unexpanded[active] = np.take_along_axis(
                np.hstack([unexpanded[active], candidates != NO_NODE]), top_idx, 1
            )
        return nodes, scores

    def _select(
        self, nodes: np.ndarray, scores: np.ndarray, max_candidates: int, n_links: int
    ) -> np.ndarray:
        """Select ``n_links`` neighbours from each row of candidates.

        A candidate is pruned if it is closer to a selected, higher-scoring candidate than to the query,
        which keeps the links diverse. Pruned candidates backfill any remaining slots.
        """
        order = np.argsort(-scores, axis=1, kind="stable")[:, :max_candidates]
        nodes = np.take_along_axis(nodes, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self._vectors[nodes]
        dominates = vectors @ vectors.swapaxes(1, 2) > scores[:, None, :]
        pruned = nodes == NO_NODE
        for rank in range(nodes.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(pruned, axis=1, kind="stable")[:, :n_links], 1
        )

    def _insert(self, new_nodes: np.ndarray, top_level: int, beam: int) -> None:
        queries = self._vectors[new_nodes]
        # The batch isn't in the graph yet, so add its nodes directly as candidates for each other.
        peers = np.where(np.eye(len(new_nodes), dtype=bool), NO_NODE, new_nodes).astype(
            np.int32
        )
        peer_scores = np.where(peers == NO_NODE, -np.inf, queries @ queries.T)
        candidates = self._descend(queries, top_level)
        for level in range(top_level, -1, -1):
            candidates, scores = self._search_layer(level, queries, candidates, beam)
            selected = self._select(
                np.hstack([candidates, peers]),
                np.hstack([scores, peer_scores]),
                beam,
                self.degree,
            )
            self.layers[level][new_nodes, : selected.shape[1]] = selected
            rows, columns = np.nonzero(selected != NO_NODE)
            self._link_back(
                self.layers[level], selected[rows, columns], new_nodes[rows]
            )

    def _link_back(
        self, links: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add a reverse link from each target to its source. On overflow, reselect among the old and new links."""
        missing = (links[targets] != sources[:, None]).all(axis=1)
        targets = targets[missing]
        sources = sources[missing]
        max_degree = links.shape[1]
        order = np.lexsort(
            (
                -np.einsum("ij,ij->i", self._vectors[targets], self._vectors[sources]),
                targets,
            )
        )
        targets, first_idx, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        columns = (
            (links[targets] != NO_NODE).sum(axis=1)[rows]
            + np.arange(len(rows))
            - first_idx[rows]
        )
        candidates = np.pad(
            links[targets], ((0, 0), (0, max_degree // 2)), constant_values=NO_NODE
        )
        in_bounds = columns < candidates.shape[1]
        candidates[rows[in_bounds], columns[in_bounds]] = sources[order][in_bounds]
        links[targets] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(
            (candidates[:, max_degree:] != NO_NODE).any(axis=1)
        )
        for start in range(0, len(overflow_rows), self._batch):
            batch = overflow_rows[start : start + self._batch]
            scores = self._scores(self._vectors[targets[batch]], candidates[batch])
            links[targets[batch]] = self._select(
                candidates[batch], scores, candidates.shape[1], max_degree
            )
