"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import discard, store


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every ``u``, itself included."""
    return links.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of links (``u``, ``v``) with its component's smallest node.

    Alternating large and small stars (Kiveris and others, 2014): every node
    first hands its larger neighbours, then its smaller ones, to the smallest.
    Rounds grow with the logarithm of the component's size, each leaves no
    more links than before, and no node's neighbours are ever collected.

    Returns ``node`` and ``root`` for every linked node but the roots themselves.
    Self-links, repeated links and null ends are ignored; no links, no rows.
    """
    now = store(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        size = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == state or not size[0]:
            break
        state = size
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = store(
            both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .where("u != v").distinct()
        )
        # Here u > v holds for every link, so all neighbours of u are smaller.
        low = _lowest(large)
        small = store(
            large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(low.select("u", F.col("low").alias("v")))
            .distinct()
        )
        discard(large)
        discard(now)
        now = small
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
