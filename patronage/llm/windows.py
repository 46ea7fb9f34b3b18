"""Hashes of byte windows, and the anchors that stand for groups of windows."""

from __future__ import annotations

import numpy as np

# An odd factor and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
# Bytes that decide where an anchor stands.
GRAM = 16


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power(which: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the factor (0) or its inverse (1)."""
    if len(_powers[which]) < n:
        steps = np.full(2 * n, (FACTOR, INVERSE)[which], dtype=np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


class WindowHashes:
    """64-bit hashes of any windows of a text, each from two prefix sums."""

    def __init__(self, data: bytes):
        codes = _BYTES[np.frombuffer(data, dtype=np.uint8)]
        self.n = len(codes)
        self._sums = np.concatenate(([np.uint64(0)], np.cumsum(codes * _power(0, self.n), dtype=np.uint64)))
        self._shift = _power(1, self.n + 1)

    def at(self, start: np.ndarray, length: int) -> np.ndarray:
        return _mixed((self._sums[start + length] - self._sums[start]) * self._shift[start])

    def each(self, length: int) -> np.ndarray:
        """Hashes of the windows that start at 0, 1, 2 ..."""
        return _mixed((self._sums[length:] - self._sums[:-length]) * self._shift[: self.n - length + 1])


def anchors(hashes: WindowHashes, length: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of ``length`` bytes by the anchor that each one holds.

    A window's anchor is the place with the smallest hash of 16 bytes among
    its first ``reach`` places, the leftmost of equals, so equal windows have
    their anchors at equal distances.  Windows with one anchor start next to
    each other.  Returns anchors and their windows' first and last starts.
    """
    places = hashes.n - length + reach
    low = (hashes.each(GRAM)[:places] & np.uint64(0xFFFFFFFF00000000)) | np.arange(places, dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < reach:
        low = np.minimum(low[: span - reach], low[reach - span :])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return at[first], first, np.concatenate((first[1:] - 1, [len(at) - 1]))
