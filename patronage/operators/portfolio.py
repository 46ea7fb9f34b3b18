"""Portfolio views of a scored customer table.

Everything the dashboard shows for one customer is computed here for every
customer in one job: headline figures, breakdowns by segment and tier, the
revenue concentration curve, percentiles and peer gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.ordering import ordered_prefix, small_side, value_ranks, with_scalars
from patronage.operators.segments import tier_position


def portfolio_kpis(scored: DataFrame, clv: str = "clv", churn: str = "churn") -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(clv).alias("mean_clv"),
        F.sum(F.col(clv).cast("double")).alias("total_clv"),
        F.avg(churn).alias("mean_churn"),
    )


def segment_breakdown(scored: DataFrame, clv: str = "clv", churn: str = "churn") -> DataFrame:
    """Per named segment, largest total value first (ties by name)."""
    per = scored.groupBy("segment_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum(F.col(clv).cast("double")).alias("total_clv"),
        F.avg(clv).alias("mean_clv"),
        F.avg(churn).alias("mean_churn"),
    )
    # Segments are few (one per cluster), so a window over them is small.
    order = Window.orderBy(F.col("total_clv").desc_nulls_last(), F.col("segment_name").asc())
    return per.withColumn("position", F.row_number().over(order).cast("int"))


def tier_breakdown(scored: DataFrame, clv: str = "clv", churn: str = "churn") -> DataFrame:
    per = scored.groupBy("clv_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(clv).cast("double")).alias("total_clv"),
        F.avg(clv).alias("mean_clv"),
        F.avg(churn).alias("mean_churn"),
    )
    totals = per.agg(F.sum("customers").alias("_n"), F.sum("total_clv").alias("_v"))
    out = with_scalars(per, totals)
    return out.select(
        "clv_tier",
        tier_position().alias("tier_order"),
        F.col("customers").cast("bigint").alias("customers"),
        "total_clv",
        "mean_clv",
        "mean_churn",
        (F.col("customers") / F.col("_n")).alias("pct_customers"),
        F.when(F.col("_v") != 0, F.col("total_clv") / F.col("_v")).alias("pct_revenue"),
    ).orderBy("tier_order")


def lorenz_curve(df: DataFrame, value: str, key: str = "customer_id") -> DataFrame:
    """Cumulative value share against customer share, lowest value first."""
    staged = df.select(key, F.col(value).cast("double").alias("_value"))
    cum = ordered_prefix(staged, ["_value", key], sums={"_cum": "_value"})
    totals = staged.agg(F.count(F.lit(1)).alias("_n"), F.sum("_value").alias("_total"))
    out = with_scalars(cum, totals)
    return out.select(
        key,
        "position",
        (F.col("position") / F.col("_n")).alias("customer_share"),
        F.when(F.col("_total") != 0, F.col("_cum") / F.col("_total")).alias("value_share"),
        "_cum",
        "_total",
        "_n",
    )


def revenue_concentration(curve: DataFrame, share: float = 0.8) -> DataFrame:
    """Where the ascending curve reaches ``share``, and the smallest top share holding it.

    The k highest-value customers hold total - (sum of the lowest n - k), so
    the smallest such k comes from the largest prefix still leaving
    ``share`` of the total above it.
    """
    s = F.lit(share)
    top_holds = (F.col("_total") - F.col("_cum")) >= s * F.col("_total")
    stats = curve.agg(
        F.min(F.when(F.col("value_share") >= s, F.col("customer_share"))).alias("_cross"),
        F.max(F.when(top_holds, F.col("position"))).alias("_j"),
        F.first("_n").alias("_n"),
    )
    return stats.select(
        F.coalesce("_cross", F.lit(1.0)).alias("crossing_customer_share"),
        ((F.col("_n") - F.coalesce("_j", F.lit(0))) / F.col("_n")).alias("top_share_holding"),
    )


def clv_percentile(df: DataFrame, value: str, key: str = "customer_id", out: str = "percentile") -> DataFrame:
    """Share of all customers whose value is at most this customer's."""
    ranks = value_ranks(df, value).select(F.col(value).alias("_rv"), "below", "cnt")
    totals = df.agg(F.count(F.lit(1)).alias("_all"))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_rv"]), "left")
    joined = with_scalars(joined, totals)
    return joined.withColumn(out, (F.col("below") + F.col("cnt")) / F.col("_all")).drop(
        "_rv", "below", "cnt", "_all"
    )


def peer_comparison(fm: DataFrame, features: list[str], cluster: str = "cluster", key: str = "customer_id") -> DataFrame:
    """Percent gap of each customer's feature to their cluster mean (self included)."""
    means = fm.groupBy(cluster).agg(*[F.avg(F.col(f).cast("double")).alias("_m_" + f) for f in features])
    # One row per cluster: broadcast when small.
    joined = fm.join(small_side(means), cluster)
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f).cast("double").alias("value"),
                    F.col("_m_" + f).alias("peer_mean"),
                )
                for f in features
            ]
        )
    ).alias("p")
    long = joined.select(key, pairs).select(key, "p.feature", "p.value", "p.peer_mean")
    return long.withColumn(
        "pct_diff",
        F.when(F.col("peer_mean") == 0, F.lit(0.0)).otherwise(
            (F.col("value") - F.col("peer_mean")) / F.col("peer_mean") * 100
        ),
    )
