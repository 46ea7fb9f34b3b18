"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import discard, store
from patronage.llm.windows import WindowHashes, anchors
from patronage.sources.storage import ship_package

# Windows whose anchors lie this far apart at most are handled together.
REACH = 96


def _contexts(hashes: WindowHashes, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all that the windows around each anchor can hold, as far as the text goes."""
    start, end = np.maximum(at - REACH + 1, 0), np.minimum(at + length, hashes.n)
    clipped = ((at - start) << 32 | (end - at)).astype(np.uint64)
    return hashes.at(start, end - start) ^ clipped * np.uint64(0x9E3779B97F4A7C15)


def _anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    """Each text's anchors, with the hash of the bytes that all their windows share (``block``)."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                if len(data := text.encode()) >= length:
                    hashes = WindowHashes(data)
                    at, _, _ = anchors(hashes, length, REACH)
                    yield pd.DataFrame(
                        {
                            "key": np.full(len(at), key),
                            "at": at,
                            "block": hashes.at(at, length - REACH + 1).view(np.int64),
                            "context": _contexts(hashes, at, length).view(np.int64),
                        }
                    )

    return texts.select("key", "text").mapInPandas(find, "key long, at long, block long, context long")


def _decide_anchors(texts: DataFrame, length: int) -> DataFrame:
    """For each text with a shared block: anchors with only repeated windows, and those to look into.

    Blocks come first, then contexts: where a whole context recurs, so do all
    its windows.  One text that has it still shows its windows to the texts
    that share the block but not the context.
    """
    found = store(_anchor_rows(texts, length))
    shared = store(
        found.groupBy("block").agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
        .where("n > 1").select("block", (F.col("low") != F.col("high")).alias("mixed"))
    )
    left = store(found.join(shared, "block"))
    discard(found)
    contexts = store(
        left.where("mixed").groupBy("block", "context")
        .agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("first"))
    )
    mixed = left.where("mixed").join(contexts, ["block", "context"]).select(
        "key", "at", (F.col("n") > 1).alias("whole"), (F.struct("key", "at") == F.col("first")).alias("open")
    )
    plain = left.where("not mixed").select("key", "at", F.lit(True).alias("whole"), F.lit(False).alias("open"))
    out = store(
        mixed.unionByName(plain).distinct().groupBy("key").agg(
            F.collect_list(F.when(F.col("whole"), F.col("at"))).alias("whole"),
            F.collect_list(F.when(F.col("open"), F.col("at"))).alias("open"),
        )
    )
    for table in (shared, left, contexts):
        discard(table)
    return out


def _repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Starts of the repeated windows at each text's open anchors."""

    def show(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, chosen in zip(batch["key"], batch["text"], batch["open"]):
                hashes = WindowHashes(text.encode())
                at, first, last = anchors(hashes, length, REACH)
                mine = np.isin(at, chosen)
                start = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[mine], last[mine])])
                yield pd.DataFrame(
                    {"window": hashes.at(start, length).view(np.int64), "key": np.full(len(start), key), "start": start}
                )

    windows = store(texts.select("key", "text", "open").mapInPandas(show, "window long, key long, start int"))
    repeated = store(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"))
    out = store(
        windows.join(repeated, "window").select("key", "start").distinct()
        .groupBy("key").agg(F.collect_list("start").alias("starts"))
    )
    discard(windows)
    discard(repeated)
    return out


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte out of ``text`` that lies in a repeated string of ``length`` bytes.

    A string counts if it starts anywhere else, in the same text or another;
    strings may overlap and are judged on the input.  Suffixes are sorted into
    groups only as deep as ``length``, a part at a time: first by a shorter
    block at sampled places (every string holds one, in the same place as its
    copies), then by that block's surroundings, last by the full string.
    Suffixes that stand alone after a part are done, so few reach the last.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (start and end of each removed run)
    and ``kept`` (the remaining bytes, joined).  Null texts are empty; texts
    shorter than ``length`` stay whole.  Rows equal in id and text count as
    different texts, so long ones lose everything.  Strings are told apart by
    64-bit hashes: among a billion that reach a step, a false match has odds of
    about 1 in 40.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    decided = _decide_anchors(texts, length)
    marked = store(texts.join(decided, "key", "left"))
    discard(decided)
    is_open = F.coalesce(F.size("open"), F.lit(0)) > 0
    starts = _repeated_windows(marked.where(is_open), length)
    looked_into = marked.where(is_open).join(starts, "key", "left")
    others = marked.where(~is_open).withColumn("starts", F.lit(None).cast("array<int>"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, whole, single in zip(batch["doc_id"], batch["text"], batch["whole"], batch["starts"]):
                data = text.encode()
                change = np.zeros(len(data) + 1, dtype=np.int64)
                if single is not None:
                    np.add.at(change, single, 1)
                    np.add.at(change, np.asarray(single) + length, -1)
                if whole is not None and len(whole):
                    at, first, last = anchors(WindowHashes(data), length, REACH)
                    mine = np.isin(at, whole)
                    np.add.at(change, first[mine], 1)
                    np.add.at(change, last[mine] + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                rows.append((doc, len(data), [{"start": int(a), "end": int(b)} for a, b in edges], kept))
            made = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])
            yield made.assign(doc_id=made["doc_id"].astype("Int64"))

    return looked_into.unionByName(others).select("doc_id", "text", "whole", "starts").mapInPandas(
        cut, "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    )
