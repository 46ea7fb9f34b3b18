"""Exact largest inner products by branch and bound over sharded ball trees."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.balltree import BallTree
from patronage.llm.common import store
from patronage.sources.storage import ship_package

FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component; null where a component is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _numbers(n: int) -> Column:
    """The array 0 to n - 1."""
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, shard_rows: int = 50_000, block_rows: int = 5_000
) -> DataFrame:
    """For each query the k largest inner products with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long).  Candidates are
    split into shards and queries into blocks; each pair of them is one task
    group with a ball tree of its own.  A first wave searches every query in
    one shard.  Its k-th score then goes to all other shards, where it prunes
    from the start.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to
    the smaller vec_id.  Null vectors and null ids take no part; only vectors
    of the same length are compared; a query with fewer than k others gets
    them all.  Rows with the same vec_id count as one vector's copies: a query
    never meets its own id.  Scores are exact below 2**53.
    """
    ship_package(vectors.sparkSession)
    usable = store(
        vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .select(F.col("vec_id").cast("long"), "vector", is_query.alias("_query"), F.size("vector").alias("_size"))
    )
    counts = usable.agg(F.count("*").alias("n"), F.count_if("_query").alias("q")).first()
    shards, blocks = -(-counts["n"] // shard_rows) or 1, -(-counts["q"] // block_rows) or 1
    place = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    candidates = usable.select(
        "vec_id", "vector", "_size", place(shards, 1).alias("shard"),
        F.explode(_numbers(blocks)).alias("block"),
    )
    queries = usable.where("_query").select(
        "vec_id", "vector", "_size", place(blocks, 2).alias("block"), place(shards, 3).alias("home")
    )

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for size, part in asked.groupby("_size"):
            same = stored[stored["_size"] == size]
            if not len(same):
                continue
            tree = BallTree(same["vec_id"].to_numpy(), np.array(same["vector"].tolist(), dtype=float).reshape(-1, size))
            for own, vector, floor in zip(part["vec_id"], part["vector"], part["floor"]):
                rows += [(own, other, score) for score, other in tree.search(np.asarray(vector, dtype=float), own, k, floor)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    def wave(asked: DataFrame) -> DataFrame:
        keys = ("shard", "block", "_size")
        return (
            asked.groupBy(*keys).cogroup(candidates.groupBy(*keys))
            .applyInPandas(lambda a, b: search(a, b), FOUND)
        )

    first = store(wave(queries.withColumnRenamed("home", "shard").withColumn("floor", F.lit(float("-inf")))))
    kth = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("low"))
    floors = store(
        queries.join(kth, F.col("vec_id") == F.col("query_id"), "left").select(
            "vec_id", "vector", "_size", "block", "home",
            F.when(F.col("n") >= k, F.col("low").cast("double")).otherwise(F.lit(float("-inf"))).alias("floor"),
        )
    )
    others = (
        floors.withColumn("shard", F.explode(_numbers(shards)))
        .where("shard != home")
        .select("vec_id", "vector", "_size", "block", "shard", "floor")
    )
    found = first.unionByName(wave(others)) if shards > 1 else first
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
