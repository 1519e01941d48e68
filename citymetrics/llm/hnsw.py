"""A hierarchical navigable small-world (HNSW) graph over the vectors of one shard.

Similarity is measured by inner product. Node IDs are assigned in random order, and each layer holds
a prefix of the layer below, so IDs are stable across layers and node 0 is the entry point. Each
layer is an adjacency table with -1 for empty slots. Searches run in batches so they can be
vectorized with NumPy. See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor
search using Hierarchical Navigable Small World graphs" (2018).
"""

from collections.abc import Sequence

import numpy as np

_BATCH_SIZE = 256
_DESCENT_WIDTH = 4


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale and cast to float32 without overflow. Positive scaling preserves inner product order."""
    max_abs = np.abs(vectors).max(axis=axis, keepdims=True)
    return (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)


def _top_k_by_score(
    scores: np.ndarray, k: int, *arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    order += np.arange(len(scores))[:, None] * scores.shape[1]
    return [values.take(order) for values in (scores, *arrays)]


class Graph:
    def __init__(self, vectors: np.ndarray, layers: Sequence[np.ndarray] = ()):
        self._vectors = _scale_to_float32(vectors)
        self.layers = list(layers)

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, width: int) -> "Graph":
        """Build the graph, linking each new node to ``links`` of its ``width`` nearest candidates."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * links:
            sizes.append(sizes[-1] // links)

        graph, n_inserted = cls(vectors), 1
        for size in reversed(sizes):
            layer = np.full((size, 2 * links), -1, np.int32)
            if graph.layers:
                layer[:n_inserted] = graph.layers[-1]
            graph.layers.append(layer)
            while n_inserted < size:
                stop = min(n_inserted + min(n_inserted, _BATCH_SIZE), size)
                graph._insert(np.arange(n_inserted, stop), links, width)
                n_inserted = stop
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, sizes: np.ndarray, neighbours: np.ndarray
    ) -> "Graph":
        return cls(
            vectors,
            np.split(neighbours.reshape(sizes.sum(), -1), np.cumsum(sizes)[:-1]),
        )

    def to_flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the node count of each layer, top first, and a flat array of all neighbours."""
        sizes = np.array([len(layer) for layer in self.layers], np.int32)
        return sizes, np.concatenate(self.layers).ravel()

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` nearest nodes found per query, nearest first and padded with -1."""
        queries = _scale_to_float32(queries, axis=1)
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:-1]:
            nodes = self._search_layer(layer, queries, nodes, _DESCENT_WIDTH)
        return self._search_layer(self.layers[-1], queries, nodes, width)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = (self._vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, scores, -np.inf)

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, candidates: np.ndarray, width: int
    ) -> np.ndarray:
        """Run a beam search, expanding each beam's nearest open node until none remain."""
        result = np.empty((len(queries), width), np.int32)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        active = np.arange(len(queries))
        beam = np.full(result.shape, -1, np.int32)
        scores = np.full(result.shape, -np.inf, np.float32)
        is_open = np.zeros(result.shape, bool)
        while len(active):
            unvisited = np.where(visited[active[:, None], candidates], -1, candidates)
            visited[active[:, None], unvisited] = True
            scores, beam, is_open = _top_k_by_score(
                np.hstack([scores, self._scores(queries[active], unvisited)]),
                width,
                np.hstack([beam, unvisited]),
                np.hstack([is_open, unvisited >= 0]),
            )
            if not (has_open := is_open.any(axis=1)).all():
                result[active[~has_open]] = beam[~has_open]
                active, beam, scores, is_open = (
                    x[has_open] for x in (active, beam, scores, is_open)
                )
            nearest_open = np.arange(len(active)), is_open.argmax(axis=1)
            is_open[nearest_open] = False
            candidates = layer[beam[nearest_open]]
        return result

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, k: int, width: int
    ) -> np.ndarray:
        """Select diverse neighbours, filling any remaining slots with the nearest pruned candidates.

        A candidate is pruned if it is closer to an already selected neighbour than to the node.
        """
        scores, candidates = _top_k_by_score(
            self._scores(self._vectors[nodes], candidates), width, candidates
        )
        vectors = self._vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :k], 1
        )

    def _insert(self, nodes: np.ndarray, links: int, width: int) -> None:
        # Nodes in the same batch are not yet reachable in the graph, so compare them pairwise.
        vectors = self._vectors[nodes]
        pairwise_scores = vectors @ vectors.T
        np.fill_diagonal(pairwise_scores, -np.inf)
        batch_neighbours = nodes[
            np.argsort(-pairwise_scores, axis=1)[:, : min(links, len(nodes) - 1)]
        ]
        neighbours = self._select(
            nodes,
            np.hstack([self.search(vectors, width), batch_neighbours]),
            links,
            width,
        )
        self.layers[-1][nodes, : neighbours.shape[1]] = neighbours
        self._link_back(nodes, neighbours)

    def _link_back(self, nodes: np.ndarray, neighbours: np.ndarray) -> None:
        """Add reverse edges by reselecting each neighbour's links with the new nodes as candidates."""
        layer = self.layers[-1]
        links = neighbours.shape[1]
        sources = np.repeat(nodes, links)
        targets = neighbours.ravel()
        scores = self._scores(self._vectors[nodes], neighbours).ravel()
        edges = np.flatnonzero(
            (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
        )
        edges = edges[np.lexsort((-scores[edges], targets[edges]))]
        affected, offsets, row = np.unique(
            targets[edges], return_index=True, return_inverse=True
        )
        rank = np.arange(len(edges)) - offsets[row]
        reverse_links = np.full((len(affected), links), -1, np.int32)
        reverse_links[row[rank < links], rank[rank < links]] = sources[edges][
            rank < links
        ]

        candidates = np.hstack([layer[affected], reverse_links])
        for start in range(0, len(affected), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            layer[affected[batch]] = self._select(
                affected[batch], candidates[batch], layer.shape[1], candidates.shape[1]
            )
