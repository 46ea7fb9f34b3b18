"""Ranked search by words over a sharded inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.common import store
from patronage.llm.exact import normalised
from patronage.llm.postings import PostingList, ShardWriter, search_shard, term_score
from patronage.sources.storage import ship_package

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A shard is closed at so many postings, a bound on a task's memory.
SHARD_POSTINGS = 4_000_000
# Queries that one task answers over one shard.
QUERIES_TOGETHER = 1_000

ROWS = "shard long, term string, block int, postings long, last int, most int, least int, words long, data binary"


class Index(NamedTuple):
    """Posting blocks and documents of every shard, with the number of documents and terms in all."""

    blocks: DataFrame
    shards: DataFrame
    documents: int
    words: int


def build_index(docs: DataFrame, shard_postings: int = SHARD_POSTINGS) -> Index:
    """Index the terms of every whole ``text``.

    A term is a run of letters, digits and all characters beyond ASCII, A-Z in
    lower case.  Each task writes shards of its own, so no text and no posting is
    shuffled.  Rows with a null doc_id are documents like others, as are rows
    that repeat.  Null texts and texts without terms count as no document.
    """
    ship_package(docs.sparkSession)
    names = [field.split()[0] for field in ROWS.split(", ")]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, writer, ids = TaskContext.get().partitionId() << 32, ShardWriter(), []

        def close() -> Iterator[pd.DataFrame]:
            rows = writer.blocks()
            for at in range(0, len(rows), 50_000):
                made = pd.DataFrame(rows[at : at + 50_000], columns=["term", "block", "postings", "last", "most", "least", "data"])
                yield made.assign(shard=shard, words=0)[names]
            own = pd.array(ids, dtype="Int64")
            data = np.stack([own.fillna(0).to_numpy(np.int64), ~own.isna(), writer.lengths]).astype("<i8").tobytes()
            yield pd.DataFrame([(shard, None, 0, len(ids), 0, 0, 0, sum(writer.lengths), data)], columns=names)

        for batch in batches:
            for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                if writer.add(text):
                    ids.append(doc)
                if writer.postings >= shard_postings:
                    yield from close()
                    shard, writer, ids = shard + 1, ShardWriter(), []
        if ids:
            yield from close()

    rows = store(docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(write, ROWS))
    shards = rows.where("term is null")
    total = shards.agg(F.sum("postings"), F.sum("words")).first()
    return Index(rows.where("term is not null"), shards, total[0] or 0, total[1] or 0)


def search(index: Index, queries: DataFrame, k: int = 20, together: int = QUERIES_TOGETHER) -> DataFrame:
    """The ``k`` documents that score highest for each query, by Block-Max MaxScore in every shard.

    ``queries`` has ``query_id`` and ``text``.  A term found in df of N documents
    weighs floor(1000 ln((2N + 2) / (2 df + 1))); its count in a document adds
    less and less, and counts less in a document longer than the average.  All
    scores are whole numbers.  Only lists of asked terms are read; each goes
    to the groups of queries that ask for it, and the shards' best are merged.

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``, equal scores by
    ascending doc_id, null ids last.  Scores of 0 are left out.  A query without
    terms, or with none that occur, has no rows; queries that share an id are one.
    """
    ship_package(queries.sparkSession)
    documents, words = index.documents, index.words
    terms = F.explode(F.regexp_extract_all(normalised("text"), F.lit(TERM), F.lit(0))).alias("term")
    counted = store(queries.select("query_id", terms).groupBy("query_id", "term").agg(F.count("*").alias("times")))
    parts = -(-counted.select("query_id").distinct().count() // together) or 1
    asked = counted.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part"), "term").agg(
        F.collect_list(F.struct("query_id", "times")).alias("asked")
    )
    lists = store(index.blocks.join(counted.select("term").distinct(), "term"))
    spread = lists.groupBy("term").agg(F.sum("postings").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    weighed = asked.join(spread, "term").select("part", "term", "asked", weight.alias("weight"))
    # The queries ride with a list's first block only.
    sent = lists.join(weighed, "term").withColumn("asked", F.when(F.col("block") == 0, F.col("asked")))
    query_type = counted.schema["query_id"].dataType.simpleString()

    def answer(shard: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "doc_id", "score"]
        if not len(blocks) or not len(shard):
            return pd.DataFrame(columns=columns)
        ids, known, lengths = np.frombuffer(shard["data"].iloc[0], dtype="<i8").reshape(3, -1)
        norm = lambda length: 75 + 25 * length * documents // words
        norms = norm(lengths)
        order = np.where(known, ids, np.iinfo(np.int64).max)
        wanted: dict = {}
        for _, rows in blocks.sort_values(["term", "block"]).groupby("term", sort=False):
            bounds = term_score(rows["most"].to_numpy(np.int64), norm(rows["least"].to_numpy(np.int64)))
            postings = PostingList(int(rows["weight"].iloc[0]), norms, rows["last"].to_numpy(), bounds, rows["data"].tolist())
            for query in rows["asked"].iloc[0]:
                wanted.setdefault(query["query_id"], []).append((postings, query["times"]))
        out = []
        for query, own in wanted.items():
            best, scores = search_shard(own, order, k)
            out += [(query, int(ids[d]) if known[d] else None, int(s)) for d, s in zip(best, scores)]
        made = pd.DataFrame(out, columns=columns)
        return made.assign(doc_id=made["doc_id"].astype("Int64"))

    every_part = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    groups = index.shards.select("shard", "data", F.explode(every_part).alias("part"))
    found = groups.groupBy("shard", "part").cogroup(sent.groupBy("shard", "part")).applyInPandas(
        answer, f"query_id {query_type}, doc_id long, score long"
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        .select("query_id", "rank", "doc_id", "score")
    )
