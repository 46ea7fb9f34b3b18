"""Exact interpolated quantiles that stay distributed.

For fraction q over n sorted values v0..v(n-1) the quantile sits at position
q(n-1) and blends its two neighbours (NumPy's default).  Spark's
``percentile`` is exact but merges every distinct value of a group into one
buffer, and ``percentile_approx`` does not interpolate.

``exact_quantiles`` therefore checks the number of distinct values per group
first.  Below ``max_distinct`` the built-in ``percentile`` is used; above it,
distinct values are counted, globally ordered by a sliced prefix sum, and only the rows holding the wanted ranks are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.ordering import ordered_prefix, small_side, with_scalars

# Distinct values per group that the built-in exact percentile may buffer.
MAX_DISTINCT_IN_BUFFER = 2_000_000


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    by: list[str] | None = None,
    max_distinct: int = MAX_DISTINCT_IN_BUFFER,
) -> DataFrame:
    """One row per group of ``by`` with ``n`` and an array ``q`` of quantiles.

    Nulls are ignored.  Groups with no values are absent.
    """
    by = by or []
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    widest = values.groupBy(*by).agg(F.approx_count_distinct("_v").alias("d")).agg(
        F.max("d").alias("d")
    ).first()
    if widest is None or widest["d"] is None or widest["d"] <= max_distinct:
        arr = F.array(*[F.lit(float(p)) for p in probs])
        return values.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"), F.percentile("_v", arr).alias("q")
        )
    return _ranked_quantiles(values, by, probs)


def median(df: DataFrame, value: str, out: str) -> DataFrame:
    """One row with the exact median of a column; null without values."""
    middle = exact_quantiles(df, value, [0.5]).select(F.get("q", F.lit(0)).alias(out))
    return middle.groupBy().agg(F.max(out).alias(out))


def _ranked_quantiles(values: DataFrame, by: list[str], probs: list[float]) -> DataFrame:
    counts = values.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = ordered_prefix(counts, [*by, "_v"], sums={"_upto": "cnt"})
    groups = ranked.groupBy(*by).agg(
        F.min(F.col("_upto") - F.col("cnt")).alias("_start"), F.sum("cnt").alias("n")
    )
    # Groups are few (features, periods): broadcast when small.
    joined = ranked.join(small_side(groups), by) if by else with_scalars(ranked, groups)
    local = joined.withColumn("_below", F.col("_upto") - F.col("cnt") - F.col("_start"))
    targets = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.lit(float(p)).alias("p"),
                F.floor(F.lit(float(p)) * (F.col("n") - 1)).cast("bigint").alias("lo"),
            )
            for i, p in enumerate(probs)
        ]
    )
    hits = local.select(
        *by,
        "_v",
        "_below",
        "cnt",
        "n",
        F.explode(targets).alias("t"),
    ).select(
        *by,
        "_v",
        "n",
        F.col("t.i").alias("i"),
        F.col("t.p").alias("p"),
        F.col("t.lo").alias("lo"),
        ((F.col("t.lo") >= F.col("_below")) & (F.col("t.lo") < F.col("_below") + F.col("cnt"))).alias("at_lo"),
        (
            (F.least(F.col("t.lo") + 1, F.col("n") - 1) >= F.col("_below"))
            & (F.least(F.col("t.lo") + 1, F.col("n") - 1) < F.col("_below") + F.col("cnt"))
        ).alias("at_hi"),
    ).where(F.col("at_lo") | F.col("at_hi"))
    per_q = hits.groupBy(*by, "i").agg(
        F.first("n").alias("n"),
        F.first("p").alias("p"),
        F.first("lo").alias("lo"),
        F.max(F.when(F.col("at_lo"), F.col("_v"))).alias("v_lo"),
        F.max(F.when(F.col("at_hi"), F.col("_v"))).alias("v_hi"),
    )
    frac = F.col("p") * (F.col("n") - 1) - F.col("lo")
    interp = per_q.withColumn("qv", F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo")))
    return interp.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("i", "qv"))), lambda s: s["qv"]).alias("q"),
    )
