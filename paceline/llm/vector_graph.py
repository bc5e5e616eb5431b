"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Nodes come in random order, and each layer holds the first sixteenth of the one below.
A search goes down the layers to the place nearest to its vector and then keeps a beam
of the best nodes seen. All searches of a batch take their steps together, so that each
step is a few array operations instead of a loop in Python.
"""

from __future__ import annotations

import numpy as np

#: Neighbours that a node chooses, and the most that it keeps when others choose it.
CHOSEN, NEIGHBOURS = 12, 24
#: How many times smaller each layer is, and how small the top one.
SHRINK, TOP = 16, 128
#: Beam of the searches that build the graph, and how many nodes join it together.
BUILD_WIDTH, BATCH = 32, 512
#: Searches that try the graph out, and the share of them that must find their vector.
AUDITED, RECALL = 256, 0.98


def _apart(vectors: np.ndarray, ids: np.ndarray, likeness: np.ndarray, keep: int) -> np.ndarray:
    """Choose neighbours from the candidates of each row, the nearest first and then those in other directions.

    A candidate that is nearer to a chosen one than to the node itself comes last. Ids
    of -1 are no candidates.
    """
    order = np.argsort(-likeness, 1)
    ids, likeness = np.take_along_axis(ids, order, 1), np.take_along_axis(likeness, order, 1)
    found = vectors[ids]
    between = found @ found.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        covered = (chosen & (between[:, :, k] > likeness[:, k, None])).any(1)
        chosen[:, k] = ~covered & (ids[:, k] >= 0)
    last = np.argsort(~chosen, 1, kind="stable")[:, :keep]
    return np.take_along_axis(ids, last, 1)


class Graph:
    """vectors: one row per node, in single precision; layers: the neighbours of each node, the lowest layer first."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], width: int = 0):
        self.vectors, self.layers, self.width = vectors, layers, width

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(sizes[-1] // SHRINK)
        top = vectors[: sizes[-1]]
        likeness = top @ top.T
        np.fill_diagonal(likeness, -np.inf)
        ids = np.where(np.isfinite(likeness), np.arange(len(top)), -1)
        graph = cls(vectors, [np.full((len(top), NEIGHBOURS), -1)])
        graph.layers[0][:, : min(len(top), NEIGHBOURS)] = _apart(vectors, ids, likeness, NEIGHBOURS)
        for size in sizes[-2::-1]:
            # A layer starts as a copy of the one above; then the others join.
            above = graph.layers[0]
            graph.layers.insert(0, np.concatenate([above, np.full((size - len(above), NEIGHBOURS), -1)]))
            for start in range(len(above), size, BATCH):
                graph.join(np.arange(start, min(start + BATCH, size)))
        return graph

    def join(self, new: np.ndarray) -> None:
        """Link new nodes to the lowest layer, and each node that they choose back to them."""
        layer, vectors = self.layers[0], self.vectors
        ids, likeness = self.search(vectors[new], BUILD_WIDTH)
        among = vectors[new] @ vectors[new].T
        np.fill_diagonal(among, -np.inf)
        near = np.argsort(-among, 1)[:, : min(CHOSEN, len(new) - 1)]
        ids = np.concatenate([ids, new[near]], 1)
        likeness = np.concatenate([likeness, np.take_along_axis(among, near, 1)], 1)
        chosen = _apart(vectors, ids, likeness, CHOSEN)
        layer[new, : chosen.shape[1]] = chosen

        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        known = (layer[target] == source[:, None]).any(1)
        source, target = source[~known], target[~known]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        first = np.flatnonzero(np.append(True, target[1:] != target[:-1])[: len(target)])
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        # Of very many that choose one node at once, a node looks at as many as it may keep.
        few = place < NEIGHBOURS
        nodes, row = np.unique(target, return_inverse=True)
        offered = np.full((len(nodes), NEIGHBOURS), -1)
        offered[row[few], place[few]] = source[few]
        offered = offered[:, : place[few].max(initial=0) + 1]
        free = (layer[nodes] < 0).sum(1) >= (offered >= 0).sum(1)
        for part in (free, ~free):
            both = np.concatenate([layer[nodes[part]], offered[part]], 1)
            if part is free:
                layer[nodes[part]] = np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)[:, :NEIGHBOURS]
            elif len(both):
                alike = np.einsum("nkd,nd->nk", vectors[both], vectors[nodes[part]])
                layer[nodes[part]] = _apart(vectors, both, np.where(both < 0, -np.inf, alike), NEIGHBOURS)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes found for each query, -1 where there are fewer, and their cosines."""
        starts = np.zeros(len(queries), np.int64)
        for layer in self.layers[:0:-1]:
            starts = self._beam(layer, queries, starts, 4)[0][:, 0]
        return self._beam(self.layers[0], queries, starts, width)

    def _beam(self, layer: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.full((len(queries), width), -1)
        likeness = np.full((len(queries), width), -np.inf, np.float32)
        ids[:, 0], likeness[:, 0] = starts, np.einsum("nd,nd->n", self.vectors[starts], queries)
        done, rows = np.zeros(ids.shape, bool), np.arange(len(queries))
        while True:
            waiting = np.where(done[rows], -np.inf, likeness[rows])
            best = waiting.argmax(1)
            some = waiting[np.arange(len(rows)), best] > -np.inf
            rows, best = rows[some], best[some]
            if not len(rows):
                order = np.argsort(-likeness, 1)
                return np.take_along_axis(ids, order, 1), np.take_along_axis(likeness, order, 1)
            done[rows, best] = True
            near, seen = layer[ids[rows, best]], ids[rows]
            alike = np.einsum("nkd,nd->nk", self.vectors[near], queries[rows])
            alike[(near < 0) | (near[:, :, None] == seen[:, None, :]).any(2)] = -np.inf
            every = np.concatenate([likeness[rows], alike], 1)
            top = np.argpartition(-every, width - 1, 1)[:, :width]
            likeness[rows] = np.take_along_axis(every, top, 1)
            ids[rows] = np.take_along_axis(np.concatenate([seen, near], 1), top, 1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros(near.shape, bool)], 1), top, 1)

    def audit(self, cosine: float, groups: np.ndarray) -> float:
        """Widen the beam until searches find what they look for, and return the share that does.

        Each search starts from a node's vector turned in a random direction as far as a
        link allows, the hardest link to find; any node of its group will do. A beam as wide
        as the graph means that all nodes are compared instead.
        """
        rng = np.random.default_rng(len(self.vectors))
        nodes = rng.choice(len(self.vectors), min(AUDITED, len(self.vectors)), replace=False)
        own = self.vectors[nodes]
        turn = rng.standard_normal(own.shape)
        turn -= (turn * own).sum(1, keepdims=True) * own
        turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
        turned = (cosine * own + (1 - cosine**2) ** 0.5 * turn).astype(np.float32)
        self.width, recall = 8, 0.0
        while recall < RECALL:
            self.width *= 2
            if self.width >= len(self.vectors):
                return 1.0
            found = self.search(turned, self.width)[0]
            recall = ((groups[found] == groups[nodes][:, None]) & (found >= 0)).any(1).mean()
        return float(recall)
