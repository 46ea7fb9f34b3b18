"""Seeded splits, folds and samples that depend only on (seed, customer id).

Customers are ordered by a 64-bit hash of the seed and their id (ties by
id), so membership never depends on row order or partitioning.  Exact
sizes come from the global position in that order, computed with the sliced
prefix sum rather than a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.ordering import ordered_prefix, small_side, with_scalars


def seeded_hash(seed: int, key: str = "customer_id") -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def _half_up(x: F.Column) -> F.Column:
    return F.floor(x + F.lit(0.5)).cast("bigint")


def positions_within(df: DataFrame, seed: int, by: str | None = None, key: str = "customer_id") -> DataFrame:
    """Add ``_rank`` (1..n within ``by``) in seeded hash order and ``_count``."""
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    keys = ([by] if by else []) + ["_h", key]
    ranked = ordered_prefix(hashed, keys, position="_gpos")
    if by is None:
        total = hashed.agg(F.count(F.lit(1)).alias("_count"))
        return with_scalars(ranked, total).withColumn("_rank", F.col("_gpos")).drop("_gpos", "_h")
    # Class sizes and starting positions: one small row per class.
    sizes = hashed.groupBy(by).agg(F.count(F.lit(1)).alias("_count"))
    starts = ranked.groupBy(by).agg(F.min("_gpos").alias("_start"))
    out = ranked.join(small_side(sizes), by).join(small_side(starts), by)
    return out.withColumn("_rank", F.col("_gpos") - F.col("_start") + 1).drop("_gpos", "_start", "_h")


def validation_split(df: DataFrame, seed: int = 42, fraction: float = 0.2, key: str = "customer_id") -> DataFrame:
    """Exactly round(fraction x n) customers (halves up) flagged ``is_validation``."""
    ranked = positions_within(df, seed, key=key)
    want = _half_up(F.lit(fraction) * F.col("_count"))
    return ranked.withColumn("is_validation", F.col("_rank") <= want).drop("_rank", "_count")


def stratified_split(df: DataFrame, label: str, seed: int = 42, fraction: float = 0.2, key: str = "customer_id") -> DataFrame:
    """Per class of ``label``, exactly round(fraction x class size) validation rows."""
    ranked = positions_within(df, seed, by=label, key=key)
    want = _half_up(F.lit(fraction) * F.col("_count"))
    return ranked.withColumn("is_validation", F.col("_rank") <= want).drop("_rank", "_count")


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str | None = None, key: str = "customer_id") -> DataFrame:
    """Fold 0..k-1 by seeded rank, per class when ``label`` is given; sizes differ by at most one."""
    ranked = positions_within(df, seed, by=label, key=key)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank", "_count")


def class_weights(labels: DataFrame, label: str = "churned", weight: float | None = None) -> DataFrame:
    """Class counts; positives weigh retained / max(churned, 1) unless given."""
    counts = labels.agg(
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")
    )
    w1 = F.lit(float(weight)) if weight is not None else F.col("n0") / F.greatest(F.col("n1"), F.lit(1))
    rows = F.array(
        F.struct(F.lit(0).alias(label), F.col("n0").cast("bigint").alias("customers"), F.lit(1.0).alias("weight")),
        F.struct(F.lit(1).alias(label), F.col("n1").cast("bigint").alias("customers"), w1.cast("double").alias("weight")),
    )
    return counts.select(F.inline(rows))


def sample_customers(df: DataFrame, n: int = 500, seed: int = 42, key: str = "customer_id") -> DataFrame:
    """The ``n`` customers first in seeded hash order (all when fewer).

    A distributed top-n: each task keeps its own first ``n`` before merging.
    """
    hashed = df.select(key).distinct().withColumn("_h", seeded_hash(seed, key))
    return hashed.orderBy("_h", key).limit(int(n)).select(key)
