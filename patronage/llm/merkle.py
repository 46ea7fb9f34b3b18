"""Merkle manifest of a dataset: a digest for every row, group and the whole, with proofs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.ordering import ordered_prefix
from patronage.llm.common import store

FAN_IN = 16
# One step from a node to its parent: the digests left and right of it in its run.
STEP = "struct<left: string, right: string>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values: each as byte count, colon and text, or ``-`` if it is null."""

    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]).cast("binary"), 256)


def fold(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest leads to with the siblings of its proof."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]).cast("binary"), 256))


def siblings(proof: str | Column) -> Column:
    """All digests of a proof in one text, from the leaf's run up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def build_manifest(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Hash the rows' digests up to one root and hand every row its proof.

    Within a group the rows stand in ascending ``order``, then by digest.  Every
    16 neighbours become their joint SHA-256, the last run with fewer, until
    one node is left, the group's ``subroot``.  The subroots, ordered by group
    as UTF-8 bytes, are hashed to the ``root`` in the same way.

    The tree is built by time-forward processing.  A node's label is its
    level, group and place, so children come before parents.  Each digest is
    sent to its parent's label; a shuffled and sorted table of such messages
    serves as the external priority queue, from which all that is due at one
    level is taken together.  The sweep back, from the root down, sends every
    run the steps that its nodes share.  The tables shrink by 16 a level, and
    no group meets in one task.

    Returns the input columns with ``subroot``, ``root`` and ``proof`` (an array of
    steps for :func:`fold`); input columns of these names are replaced.  Null
    groups are one group, before all others; null orders come first.  Rows equal
    in all three columns are leaves of their own with equal proofs in effect.  A
    lone row is its own root with an empty proof; no rows give no rows.
    """
    rows = rows.drop("subroot", "root", "proof")
    payload = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    # Text with a mark ahead, so that a null group is the empty text and comes first.
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = store(rows.select(named.alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), payload))
    proven = _sweep(_numbered(leaves, ["group", "order", "digest"]), _prove_groups)
    return proven.select("row.*", F.col("top").alias("subroot"), "root", "proof")


def _numbered(leaves: DataFrame, keys: list[str]) -> DataFrame:
    """Add each leaf's place ``at`` in its group and the group's number of leaves ``n``."""
    placed = ordered_prefix(leaves, keys)
    # One row for each group; Spark broadcasts it only if it is small.
    sizes = placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    return store(placed.join(sizes, "group").select("group", (F.col("position") - F.col("first")).alias("at"), "n", "digest", "row"))


def _sweep(nodes: DataFrame, prove_tops: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Forward and back over the trees of all groups.

    ``prove_tops`` gets each group's top node (``group``, ``level``, ``top``) and adds
    ``root`` and the ``proof`` from there on.  Returns ``row``, ``digest``, ``top``, ``root`` and ``proof``.
    """
    leaves, waiting, tops, level, below = nodes, [], None, 0, None
    most = nodes.agg(F.max("n")).first()[0] or 1
    while True:
        done = nodes.where("n = 1").select("group", F.lit(level).alias("level"), F.col("digest").alias("top"))
        tops = done if tops is None else tops.unionByName(done)
        if most == 1:
            break
        # All messages to one parent: at most 16.
        message = F.struct("at", "digest", *(["row"] if level == 0 else []))
        runs = store(
            nodes.where("n > 1")
            .groupBy("group", F.floor(F.col("at") / FAN_IN).alias("at"), F.ceil(F.col("n") / FAN_IN).alias("n"))
            .agg(F.array_sort(F.collect_list(message), lambda a, b: (a["at"] - b["at"]).cast("int")).alias("run"))
        )
        waiting.append(runs)
        joint = F.sha2(F.array_join("run.digest", "").cast("binary"), 256)
        nodes, most, level = runs.select("group", "at", "n", joint.alias("digest")), -(-most // FAN_IN), level + 1
    tops = store(prove_tops(tops)).withColumn("at", F.lit(0).cast("long"))
    due = tops.where(F.col("level") == level).drop("level")
    while waiting:
        level -= 1
        before = lambda i: F.array_join(F.slice("run.digest", F.lit(1), i), "")
        after = lambda i: F.array_join(F.slice("run.digest", i + 2, F.lit(FAN_IN)), "")
        step = F.struct(before(F.col("i")).alias("left"), after(F.col("i")).alias("right"))
        below = (
            waiting.pop().drop("n").join(due, ["group", "at"])
            .select("*", F.posexplode("run").alias("i", "node"))
            .select("group", "node.*", "top", "root", F.concat(F.array(step), "proof").alias("proof"))
        )
        if level:
            due = store(below.select("group", "at", "top", "root", "proof").unionByName(
                tops.where(F.col("level") == level).select("group", "at", "top", "root", "proof")
            ))
    columns = ["row", "digest", "top", "root", "proof"]
    alone = leaves.where("n = 1").join(tops.where("level = 0").drop("at"), "group").select(columns)
    return alone if below is None else alone.unionByName(below.select(columns))


def _prove_groups(tops: DataFrame) -> DataFrame:
    """The tree over the groups' top nodes."""
    leaves = store(tops.select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("top").alias("digest"), F.struct("*").alias("row")))
    no_steps = F.array().cast(f"array<{STEP}>")
    above = _sweep(_numbered(leaves, ["name"]), lambda top: top.select("*", F.col("top").alias("root"), no_steps.alias("proof")))
    return above.select("row.*", "root", "proof")
