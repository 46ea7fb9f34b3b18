"""Harmonic packing of tokenised documents into training sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tokens import BytePairTokenizer, default_vocabulary
from patronage.sources.storage import ship_package

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def cut_lengths(tokens: int, capacity: int, waste: int) -> list[int]:
    """Piece lengths of a document: whole sequences, then class lengths.

    A length belongs to class k when k pieces of it, and no more, fit into a
    sequence.  What is left of a document is taken whole if k such pieces
    leave at most ``waste`` tokens of a sequence empty; otherwise its largest
    part of length capacity // k is cut off and the rest is cut likewise.
    """
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left:
        fits = capacity // left
        part = left if capacity - fits * left <= waste else capacity // (fits + 1)
        lengths.append(part)
        left -= part
    return lengths


class HarmonicPacker:
    """Fills sequences with a fixed count of equally long pieces.

    Each length has one open sequence, so memory holds at most one sequence
    a length.  ``add`` yields a sequence's pieces when it is full;
    ``finish`` lays the pieces of the open ones end to end and cuts them into
    full sequences and a tail of sequences whose lengths are powers of two.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids), ids.tobytes(), total, self.next_sequence, offset
            offset += len(ids)
        self.next_sequence += 1

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> Iterator[tuple]:
        pieces = self.open.setdefault(len(ids), [])
        pieces.append((doc, start, ids, total))
        if len(pieces) == self.capacity // len(ids):
            del self.open[len(ids)]
            yield from self._close(pieces)

    def finish(self) -> Iterator[tuple]:
        rest = [piece for length in sorted(self.open, reverse=True) for piece in self.open[length]]
        self.open = {}
        left = sum(len(ids) for _, _, ids, _ in rest)
        room, pieces = 0, []
        for doc, start, ids, total in rest:
            while len(ids):
                if not room:
                    room = min(self.capacity, 1 << (left.bit_length() - 1))
                part = ids[:room]
                pieces.append((doc, start, part, total))
                start, ids = start + len(part), ids[len(part) :]
                room -= len(part)
                left -= len(part)
                if not room:
                    yield from self._close(pieces)
                    pieces = []


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    waste: float = 0.01,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenise ``doc_id`` and ``text`` and pack all tokens into sequences.

    Every document ends with ``end_id``.  Its tokens are cut into pieces whose
    lengths fall into classes, class k holding lengths of which k fill a
    sequence up to ``waste`` of the capacity (a power of two).  Each task
    fills its own sequences, a fixed number of pieces in each, without
    looking at other tasks; nothing is shuffled.

    Returns one row for each piece: ``doc_id``, ``start`` (the document's
    tokens before it), ``length``, ``ids`` (little-endian 32-bit), the
    document's ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A null or empty text is its end token alone.  Repeated rows are packed
    as often as they occur; other columns are ignored; no rows, no pieces.
    """
    path = vocabulary or default_vocabulary()
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = BytePairTokenizer(path)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        columns = [field.split()[0] for field in PIECES.split(", ")]

        def table(rows: list[tuple]) -> pd.DataFrame:
            made = pd.DataFrame(rows, columns=columns)
            return made.assign(doc_id=made["doc_id"].astype("Int64"))

        rows: list[tuple] = []
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4", copy=False)
                start = 0
                for length in cut_lengths(len(ids), capacity, int(waste * capacity)):
                    # A copy, so that an open piece doesn't keep its whole document.
                    rows += packer.add(doc, start, ids[start : start + length].copy(), len(ids))
                    start += length
                if len(rows) >= 4096:
                    yield table(rows)
                    rows = []
        rows += packer.finish()
        if rows:
            yield table(rows)

    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInPandas(pack, PIECES)
