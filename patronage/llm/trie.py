"""Pairs of near 64-bit values by walking a binary trie against itself."""

from __future__ import annotations

import numpy as np

# Node pairs expanded at a time.
FRONTIER = 1 << 20


def near_pairs(values: np.ndarray, budget: int, depth: int = 0, crossing: bool = False):
    """Yield index arrays (i, j) of all pairs within ``budget`` differing bits.

    ``values`` are distinct, sorted unsigned 64-bit integers.  They share
    their first ``depth`` bits, or, when ``crossing``, have one of two such
    prefixes, and only pairs across these two are wanted.

    A node is a range of ``values`` with a common prefix.  Pairs of nodes go
    down together, one bit at a time; children on different bits cost one
    error, and a pair over budget is dropped with all below it.  Two single
    values are compared at once.
    """
    n = len(values)
    if n < 2:
        return
    if crossing:
        top = values >> np.uint64(64 - depth)
        middle = int(np.searchsorted(top, top[0], side="right"))
        if middle == n:
            return
        error = int(top[0] ^ top[-1]).bit_count()
        start = [[0], [middle], [middle], [n], [error]]
    else:
        start = [[0], [n], [0], [n], [0]]
    ones: dict[int, np.ndarray] = {}
    waiting = [(depth, np.array(start, dtype=np.int64))]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        i, j = pairs[0][single], pairs[2][single]
        near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
        if near.any():
            yield i[near], j[near]
        a, a_end, b, b_end, error = pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if bit not in ones:
            set_here = (values >> np.uint64(63 - bit)) & np.uint64(1)
            ones[bit] = np.concatenate(([0], np.cumsum(set_here, dtype=np.int64)))
        count = ones[bit]
        a_mid = a_end - (count[a_end] - count[a])
        b_mid = b_end - (count[b_end] - count[b])
        same = a == b
        children = np.concatenate(
            [
                [a, a_mid, b, b_mid, error],
                [a_mid, a_end, b_mid, b_end, error],
                [a, a_mid, b_mid, b_end, error + 1],
                np.array([a_mid, a_end, b, b_mid, error + 1])[:, ~same],
            ],
            axis=1,
        )
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        waiting.append((bit + 1, children[:, keep]))


def near_forest(values: np.ndarray, budget: int, depth: int, crossing: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links (value, its group's smallest value) for all that ``near_pairs`` connects."""
    root = np.arange(len(values))
    for i, j in near_pairs(values, budget, depth, crossing):
        while True:
            low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
            apart = low < high
            if not apart.any():
                break
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]
