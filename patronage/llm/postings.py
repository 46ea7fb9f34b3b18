"""Compressed posting lists in blocks, and top-k search over them by Block-Max MaxScore."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np

BLOCK = 128
# Documents scored at a time; the k-th score rises from one window to the next.
WINDOW = 2048

# A term is a run of ASCII letters and digits and of anything beyond ASCII.
_CODES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def split_terms(text: str) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return text.encode().translate(_CODES).split()


def pack_numbers(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Write non-negative integers with 7 bits a byte; also returns where each one ends."""
    values = values.astype(np.int64)
    sizes = np.ones(len(values), dtype=np.int64)
    while (more := values >> (7 * sizes) > 0).any():
        sizes += more
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for i in range(int(sizes.max(initial=0))):
        has = sizes > i
        last = sizes[has] == i + 1
        out[(ends - sizes)[has] + i] = (values[has] >> (7 * i) & 127) | np.where(last, 0, 128)
    return out.tobytes(), ends


def unpack_numbers(data: bytes) -> np.ndarray:
    """The integers that :func:`pack_numbers` wrote."""
    raw = np.frombuffer(data, dtype=np.uint8)
    starts = np.concatenate(([0], np.flatnonzero(raw < 128)[:-1] + 1))
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    return np.add.reduceat((raw & 127).astype(np.int64) << (7 * place), starts)


class ShardWriter:
    """Gathers documents and turns them into posting blocks."""

    def __init__(self):
        self._terms: dict[bytes, int] = defaultdict(count().__next__)
        self._found: list[tuple[np.ndarray, np.ndarray]] = []
        self.lengths: list[int] = []
        self.postings = 0

    def add(self, text: str) -> bool:
        """Take a document in, unless it has no terms."""
        terms = split_terms(text)
        if not terms:
            return False
        numbers = np.fromiter(map(self._terms.__getitem__, terms), dtype=np.int32, count=len(terms))
        self._found.append(np.unique(numbers, return_counts=True))
        self.lengths.append(len(terms))
        self.postings += len(self._found[-1][0])
        return True

    def blocks(self) -> list[tuple[str, int, int, int, int, int, bytes]]:
        """Rows of term, block number, postings, last document, highest count, smallest length and data.

        A block holds up to 128 documents, each as its distance from the one
        before and the term's count in it.
        """
        if not self.postings:
            return []
        term = np.concatenate([t for t, _ in self._found])
        times = np.concatenate([n for _, n in self._found])
        doc = np.repeat(np.arange(len(self._found)), [len(t) for t, _ in self._found])
        order = np.argsort(term, kind="stable")
        term, times, doc = term[order], times[order], doc[order]
        first = np.flatnonzero(np.diff(term, prepend=-1))
        in_list = np.arange(len(term)) - np.repeat(first, np.diff(np.append(first, len(term))))
        starts = np.flatnonzero(in_list % BLOCK == 0)
        ends = np.append(starts[1:], len(term))
        gap = np.diff(doc, prepend=0)
        gap[starts] = doc[starts]
        data, at = pack_numbers(np.stack([gap, times], axis=1).ravel())
        at = np.concatenate(([0], at))
        names = list(self._terms)
        return [
            (names[t].decode(), b, n, last, most, least, data[low:high])
            for t, b, n, last, most, least, low, high in zip(
                term[starts].tolist(), (in_list[starts] // BLOCK).tolist(), (ends - starts).tolist(),
                doc[ends - 1].tolist(), np.maximum.reduceat(times, starts).tolist(),
                np.minimum.reduceat(np.array(self.lengths)[doc], starts).tolist(),
                at[2 * starts].tolist(), at[2 * ends].tolist(),
            )
        ]


class PostingList:
    """One term's blocks in a shard, with an upper bound of the score in each."""

    def __init__(self, weight: int, norms: np.ndarray, last: np.ndarray, bounds: np.ndarray, data: list[bytes]):
        self.last, self.bounds, self.bound = last, bounds * weight, int(bounds.max()) * weight
        self._weight, self._norms, self._data = weight, norms, data
        self._open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and their scores; unpacked when first asked for."""
        if i not in self._open:
            gap, times = unpack_numbers(self._data[i]).reshape(-1, 2).T
            docs = np.cumsum(gap)
            self._open[i] = docs, self._weight * term_score(times, self._norms[docs])
        return self._open[i]

    @property
    def unpacked(self) -> int:
        return len(self._open)


def term_score(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Score of a term for its count in a document and the document's norm, before the weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def search_shard(lists: list[tuple[PostingList, int]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best documents (places in ``ids``) and scores above 0 for lists with their counts in the query.

    Lists are ordered by their bounds.  Those whose bounds add up to less than
    the k-th score so far are not essential: a document in no other list can't
    get in.  The essential lists name the candidates.  In the others a
    candidate is dropped, and its block left packed, when the block's bound
    and those of the lists below can't lift it to the k-th score.  Equal
    scores go to the smaller id.
    """
    lists = sorted(lists, key=lambda pair: pair[0].bound * pair[1])
    # reach[i]: the most that the first i lists can add.
    reach = np.concatenate(([0], np.cumsum([p.bound * times for p, times in lists], dtype=np.int64)))
    best, best_scores, floor = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), 1
    for start in range(0, len(ids), WINDOW):
        end = min(start + WINDOW, len(ids))
        essential = int(np.searchsorted(reach[1:], floor, side="left"))
        scores = np.zeros(end - start, dtype=np.int64)
        for postings, times in lists[essential:]:
            first, final = np.searchsorted(postings.last, (start, end - 1))
            for i in range(first, min(final + 1, len(postings.last))):
                docs, own = postings.block(i)
                inside = (docs >= start) & (docs < end)
                scores[docs[inside] - start] += times * own[inside]
        found = np.flatnonzero(scores)
        scores, found = scores[found], found + start
        for place in range(essential - 1, -1, -1):
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            near = scores + reach[place + 1] >= floor
            found, scores = found[near], scores[near]
            if not len(found):
                break
            postings, times = lists[place]
            block = np.searchsorted(postings.last, found)
            bound = np.append(postings.bounds, 0)[block] * times
            near = scores + bound + reach[place] >= floor
            found, scores, block = found[near], scores[near], block[near]
            for i in np.unique(block[block < len(postings.last)]):
                docs, own = postings.block(i)
                mine = np.flatnonzero(block == i)
                at = np.minimum(np.searchsorted(docs, found[mine]), len(docs) - 1)
                scores[mine] += np.where(docs[at] == found[mine], times * own[at], 0)
        best, best_scores = np.concatenate((best, found)), np.concatenate((best_scores, scores))
        keep = np.lexsort((ids[best], -best_scores))[:k]
        best, best_scores = best[keep], best_scores[keep]
        if len(best) == k:
            floor = max(floor, int(best_scores[-1]))
    return best, best_scores
