"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import store
from patronage.sources.storage import ship_package

# Rows that one task group rounds, and residuals that one group of the tree combines.
BUCKET_ROWS = 20_000
FAN_IN = 256


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict:
    """Split ``share`` of all sizes over the sources by weight, none above ``most`` times its own.

    Sources, in code point order with null last, take the weights in turn and
    again from the first.  What a full source can't take is split over the
    others by weight until none is above its limit.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    targets = {name: most * size for name, size in sizes.items()}
    free, left = list(order), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[name] for name in free)
        full = [name for name in free if unit * weight[name] >= targets[name]]
        if not full:
            return targets | {name: unit * weight[name] for name in free}
        left -= sum(targets[name] for name in full)
        free = [name for name in free if name not in full]
    return targets


def round_pivotally(part: np.ndarray, size: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round probabilities ``part`` so that their sum weighted by ``size`` stays as it is.

    One open row meets the next: size moves from one to the other, at random
    in either direction with the odds that keep both expectations, until one
    of them is 0 or 1.  Returns the probabilities and the index of the row
    that is still open, or -1.
    """
    p, s, draws = part.tolist(), size.tolist(), random.random(len(part)).tolist()
    held = -1
    for i, draw in enumerate(draws):
        if s[i] <= 0:
            p[i] = float(draw < p[i])
        if not 0 < p[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        up, down = min(s[held] * (1 - p[held]), s[i] * p[i]), min(s[held] * p[held], s[i] * (1 - p[i]))
        moved = up if draw * (up + down) < down else -down
        for row, change in ((held, moved), (i, -moved)):
            p[row] += change / s[row]
            # What rounding of the division left over.
            if min(p[row], 1 - p[row]) < 1e-12:
                p[row] = float(p[row] > 0.5)
        open_rows = [row for row in (held, i) if 0 < p[row] < 1]
        held = open_rows[0] if open_rows else -1
    return np.array(p), held


def _plan(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row for each source: its size, its target and how often a document is taken on average."""
    sizes = {r["source"]: r["total"] for r in rows.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    targets = source_targets(sizes, weights, share, most)
    return rows.sparkSession.createDataFrame(
        [(name, sizes[name], float(targets[name]), targets[name] / (sizes[name] or 1)) for name in sizes],
        "source string, source_size long, target double, _mean double",
    )


def _round_by_tree(open_rows: DataFrame, buckets: int, seed: int) -> DataFrame:
    """Round ``_part`` of all rows, bucket by bucket, then what each bucket leaves open, until all are 0 or 1."""

    def level(depth: int, last: bool):
        def decide(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["doc_id", "size"], kind="stable")
            source = [] if key[0] is None else list(key[0].encode())
            random = np.random.default_rng([seed, depth, key[1], *source])
            part, held = round_pivotally(group["_part"].to_numpy(), group["_mass"].to_numpy(float), random)
            if held >= 0 and last:
                part[held] = float(random.random() < part[held])
            return group.assign(_part=part)

        return decide

    decided, depth = [], 0
    while True:
        last = buckets == 1
        done = store(open_rows.groupBy("source", "_bucket").applyInPandas(level(depth, last), open_rows.schema))
        decided.append(done.where("_part in (0, 1)"))
        if last:
            break
        buckets, depth = -(-buckets // FAN_IN), depth + 1
        open_rows = done.where("_part not in (0, 1)").withColumn("_bucket", F.pmod("_bucket", F.lit(buckets)).cast("long"))
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(
    rows: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 11
) -> DataFrame:
    """Decide how often each document is taken so that sources meet their targets.

    ``rows`` has ``doc_id``, ``source`` and ``size``.  A document of a source
    with target t and size s is taken t / s times on average: the whole part
    always, the fraction by pivotal rounding.  Buckets of documents are
    rounded apart from each other; each leaves at most one open document, and
    these are combined level by level until one a source is left, which a
    last draw decides.  A source's total thus misses its target by less than
    one document.

    Adds ``source_size``, ``target`` and ``copies`` (long); input columns of
    these names are replaced.  Rows equal in doc_id, source and size share
    their decision.  A null source is a source; null or negative sizes count
    as 0 and such rows are drawn singly.  Results depend on rows and seed only.
    """
    ship_package(rows.sparkSession)
    rows = rows.drop("source_size", "target", "copies").withColumn(
        "size", F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long")
    )
    items = store(rows.groupBy("doc_id", "source", "size").agg(F.count("*").alias("_rows")))
    plan = _plan(items.select("source", (F.col("size") * F.col("_rows")).alias("size")), weights, share, most)
    buckets = -(-items.count() // BUCKET_ROWS) or 1
    # The plan has one row for each source.
    open_rows = (
        items.join(F.broadcast(plan), items["source"].eqNullSafe(plan["source"]))
        .select(
            items["doc_id"], items["source"], items["size"], "source_size", "target",
            (F.col("size") * F.col("_rows")).alias("_mass"),
            F.floor("_mean").alias("_whole"),
            (F.col("_mean") - F.floor("_mean")).alias("_part"),
            F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(buckets)).cast("long").alias("_bucket"),
        )
    )
    copies = _round_by_tree(open_rows, buckets, seed)
    copies = copies.select(
        F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        "source_size", "target", (F.col("_whole") + F.col("_part")).cast("long").alias("copies"),
    )
    same = rows["doc_id"].eqNullSafe(copies["_doc"]) & rows["source"].eqNullSafe(copies["_source"])
    return rows.join(copies, same & (rows["size"] == copies["_size"])).drop("_doc", "_source", "_size")


def take_documents(
    docs: DataFrame, size: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 11
) -> DataFrame:
    """Mix documents like :func:`mix_sources`, without moving their texts.

    Each task rounds the documents that it reads, source by source, and passes
    them on; only the one that a source leaves open at its end waits for
    others.  These few are combined by the tree.  Returns the documents'
    columns, each row as often as it is taken.

    Null and negative sizes count as 0, and a null source is a source.  Every row is
    decided for itself, also where ids repeat.  What is taken depends on the
    rows, the seed and how the table's files are split among tasks.
    """
    ship_package(docs.sparkSession)
    columns = docs.columns
    sized = docs.withColumn("_mass", F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("double"))
    plan = _plan(sized.select("source", F.col("_mass").cast("long").alias("size")), weights, share, most)
    plan = plan.select(F.col("source").alias("_source"), F.floor("_mean").alias("_whole"), (F.col("_mean") % 1).alias("_part"))
    planned = (
        # One row for each source.
        sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["_source"])).drop("_source")
        .withColumn("_row", F.monotonically_increasing_id())
    )

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, random = None, np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            part, mass = rows["_part"].to_numpy().copy(), rows["_mass"].to_numpy()
            names, _ = pd.factorize(rows["source"].to_pandas(), use_na_sentinel=False)
            is_open = np.zeros(len(rows), dtype=bool)
            for name in range(names.max(initial=-1) + 1):
                at = np.flatnonzero(names == name)
                part[at], left = round_pivotally(part[at], mass[at], random)
                if left >= 0:
                    is_open[at[left]] = True
            rows = rows.set_column(rows.schema.get_field_index("_part"), "_part", pa.array(part))
            held = rows.filter(pa.array(is_open))
            yield from rows.filter(pa.array(~is_open & (rows["_whole"].to_numpy() + part > 0))).to_batches()
        if held is not None:
            yield from held.to_batches()

    decided = store(planned.mapInArrow(decide, planned.schema))
    is_open = ~F.col("_part").isin(0.0, 1.0)
    waiting = decided.where(is_open)
    last = _round_by_tree(
        waiting.select(F.col("_row").alias("doc_id"), "source", F.lit(0).alias("size"), "_mass", "_part", F.lit(0).cast("long").alias("_bucket")),
        1, seed,
    ).select(F.col("doc_id").alias("_row"), F.col("_part").alias("_last"))
    rounded = waiting.join(last, "_row").withColumn("_part", F.col("_last")).select(decided.columns)
    times = F.array_repeat(F.lit(0), (F.col("_whole") + F.col("_part")).cast("int"))
    return decided.where(~is_open).unionByName(rounded).select(*columns, F.explode(times).alias("_time")).select(*columns)
