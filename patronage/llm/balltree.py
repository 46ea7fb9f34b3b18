"""A ball tree over integer vectors, searched by largest inner product."""

from __future__ import annotations

import heapq

import numpy as np

LEAF = 128


class BallTree:
    """Vectors split again and again at the median of their widest dimension.

    Every node keeps the centre and radius of its vectors.  No inner product
    with a query q can exceed q . centre + |q| radius below it.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.centres, self.radii, self.children, self.ranges = [], [], [], []
        # Ranges are filled parents first; a node names its children's places.
        waiting = [(0, len(ids), None)]
        while waiting:
            low, high, parent = waiting.pop()
            part = vectors[order[low:high]]
            centre = part.mean(axis=0)
            node = len(self.radii)
            self.centres.append(centre)
            self.radii.append(float(np.sqrt(((part - centre) ** 2).sum(axis=1).max())))
            self.children.append([])
            self.ranges.append((low, high))
            if parent is not None:
                self.children[parent].append(node)
            if high - low > LEAF:
                widest = int(np.argmax(np.ptp(part, axis=0)))
                order[low:high] = order[low:high][np.argsort(part[:, widest], kind="stable")]
                middle = (low + high) // 2
                waiting += [(low, middle, node), (middle, high, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _bounds(self, nodes: list[int], query: np.ndarray, norm: float) -> np.ndarray:
        bound = self.centres[nodes] @ query + norm * self.radii[nodes]
        return bound + 1e-9 * (1 + np.abs(bound))

    def search(self, query: np.ndarray, own: int, k: int, floor: float) -> list[tuple[int, int]]:
        """The k best (score, id), ties to the smaller id, among scores of ``floor`` or more.

        Nodes are opened in the order of their bounds; the search ends when
        the best bound left is below the k-th score so far.
        """
        norm = float(np.sqrt(query @ query))
        nodes = [(-self._bounds([0], query, norm)[0], 0)]
        best: list[tuple[float, int]] = []
        while nodes and -nodes[0][0] >= floor:
            _, node = heapq.heappop(nodes)
            if below := self.children[node]:
                for bound, child in zip(self._bounds(below, query, norm), below):
                    if bound >= floor:
                        heapq.heappush(nodes, (-bound, child))
                continue
            low, high = self.ranges[node]
            scores = self.vectors[low:high] @ query
            for at in np.flatnonzero(scores >= floor):
                if (other := int(self.ids[low + at])) != own:
                    entry = (float(scores[at]), -other)
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return [(int(score), -other) for score, other in sorted(best, reverse=True)]
