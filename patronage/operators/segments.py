"""Value tiers, segment names and segment profiles.

Tiers come from the average-rank percentile of a value: equal values share
the mean of their ranks.  Ranks are computed over the distinct values with a
sliced prefix sum, never with an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import round_even, safe_div
from patronage.functions.ordering import small_side, value_ranks, with_scalars

# Tier names in business order with the lowest average-rank percentile of each.
TIER_ORDER = ["Platinum", "Gold", "Silver", "Bronze", "At-Risk"]
TIER_CUTS = [("Platinum", 0.95), ("Gold", 0.80), ("Silver", 0.50), ("Bronze", 0.20)]

CLUSTER_FEATURES = [
    "frequency",
    "monetary_value",
    "avg_basket_value",
    "days_since_last_purchase",
    "lifecycle_stage",
    "category_breadth",
    "inter_purchase_time_mean",
    "purchase_velocity_recent_vs_early",
]


def average_rank_pct(df: DataFrame, value: str, out: str = "pct") -> DataFrame:
    """Add ``out`` = average rank / n over non-null values; null stays null."""
    ranks = value_ranks(df, value).select(
        F.col(value).alias("_rv"),
        ((F.col("below") + (F.col("cnt") + 1) / 2.0) / F.col("n")).alias(out),
    )
    return df.join(ranks, df[value].eqNullSafe(ranks["_rv"]), "left").drop("_rv")


def tier_of(pct: F.Column) -> F.Column:
    expr = F.when(pct.isNull(), F.lit("Bronze"))
    for name, cut in TIER_CUTS:
        expr = expr.when(pct >= cut, F.lit(name))
    return expr.otherwise(F.lit("At-Risk"))


def value_tiers(df: DataFrame, value: str, key: str = "customer_id") -> DataFrame:
    """Tier every row by the average-rank percentile of ``value``."""
    ranked = average_rank_pct(df.select(key, F.col(value).cast("double").alias("value")), "value")
    return ranked.select(key, "value", "pct", tier_of(F.col("pct")).alias("clv_tier"))


def churn_override(tiers: DataFrame, survival: str = "p_alive", threshold: float = 0.5) -> DataFrame:
    """Force At-Risk where the survival score is below ``threshold``."""
    lapsed = F.coalesce(F.col(survival) < threshold, F.lit(False))
    moved = lapsed & (F.col("clv_tier") != "At-Risk")
    return tiers.withColumns(
        {
            "overridden": moved,
            "clv_tier": F.when(lapsed, F.lit("At-Risk")).otherwise(F.col("clv_tier")),
        }
    )


def tier_position(tier: str = "clv_tier") -> F.Column:
    return (F.array_position(F.array(*[F.lit(t) for t in TIER_ORDER]), F.col(tier))).cast("int")


def tier_summary(df: DataFrame, clv: str = "clv", survival: str = "p_alive") -> DataFrame:
    """Customers, share, mean and total value and mean survival per tier, in order."""
    per_tier = df.groupBy("clv_tier").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg(clv).alias("_mean"),
        F.sum(clv).alias("_total"),
        F.avg(survival).alias("_alive"),
    )
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    out = with_scalars(per_tier, total)
    return out.select(
        "clv_tier",
        tier_position().alias("tier_order"),
        F.col("n_customers").cast("bigint").alias("n_customers"),
        round_even(F.col("n_customers") / F.col("_all") * 100, 1).alias("pct_of_customers"),
        round_even("_mean", 2).alias("mean_clv"),
        round_even("_total", 2).alias("total_clv"),
        round_even("_alive", 2).alias("mean_p_alive"),
    ).orderBy("tier_order")


def name_segments(df: DataFrame, names: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Attach ``segment_name``; unnamed clusters read 'Cluster <id>'.

    The name table is a lookup keyed by cluster id, broadcast when small.
    """
    lookup = small_side(names.select(F.col("cluster").alias("_c"), F.col("segment_name").alias("_name")))
    joined = df.join(lookup, df[cluster] == lookup["_c"], "left")
    fallback = F.concat(F.lit("Cluster "), F.col(cluster).cast("string"))
    return joined.withColumn("segment_name", F.coalesce("_name", fallback)).drop("_c", "_name")


def stand_in_cluster(n_orders: str = "n_orders") -> F.Column:
    """A rule-based segment id, min(n_orders, 5) - 1, for checks without k-means."""
    return (F.least(F.col(n_orders), F.lit(5.0)) - 1).cast("int")


def cluster_profile(df: DataFrame, features: list[str] = CLUSTER_FEATURES, cluster: str = "cluster") -> DataFrame:
    """Per (cluster, feature): size, share, cluster mean, overall mean, direction.

    Cluster means and overall means come from one ``rollup`` pass over the
    customers, features unpivoted afterwards (one row per cluster and feature).
    """
    rolled = df.rollup(cluster).agg(
        F.grouping(cluster).alias("_g"),
        F.count(F.lit(1)).alias("size"),
        *[F.avg(F.col(f).cast("double")).alias(f) for f in features],
    )
    overall = rolled.where(F.col("_g") == 1).select(
        F.col("size").alias("_all"), *[F.col(f).alias("_o_" + f) for f in features]
    )
    clusters = rolled.where(F.col("_g") == 0)
    joined = with_scalars(clusters, overall)
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f).alias("cluster_mean"),
                    F.col("_o_" + f).alias("overall_mean"),
                )
                for f in features
            ]
        )
    ).alias("p")
    long = joined.select(cluster, "size", "_all", pairs)
    return long.select(
        F.col(cluster).cast("int").alias("cluster"),
        F.col("p.feature").alias("feature"),
        F.col("size").cast("bigint").alias("size"),
        (F.col("size") / F.col("_all")).alias("share"),
        F.col("p.cluster_mean").alias("cluster_mean"),
        F.col("p.overall_mean").alias("overall_mean"),
        F.when(F.col("p.cluster_mean") > F.col("p.overall_mean"), "+").otherwise("-").alias("direction"),
    )


def cluster_summary(df: DataFrame, cluster: str = "cluster", clv: str = "clv") -> DataFrame:
    """Per cluster: size and share, behaviour means, value and survival overlay."""
    per = df.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("frequency").alias("_f"),
        F.avg("monetary_value").alias("_m"),
        F.avg("lifecycle_stage").alias("_l"),
        F.avg(clv).alias("_c"),
        F.avg("p_alive").alias("_p"),
        F.sum(clv).alias("total_clv"),
        F.avg((F.col("p_alive") < 0.5).cast("double")).alias("_risk"),
    )
    totals = df.agg(F.count(F.lit(1)).alias("_all"), F.sum(clv).alias("_all_clv"))
    out = with_scalars(per, totals)
    return out.select(
        F.col(cluster).cast("int").alias("cluster"),
        F.col("n_customers").cast("bigint").alias("n_customers"),
        round_even(F.col("n_customers") / F.col("_all") * 100, 1).alias("pct_of_customers"),
        round_even("_f", 2).alias("mean_frequency"),
        round_even("_m", 2).alias("mean_monetary"),
        round_even("_l", 2).alias("mean_lifecycle"),
        round_even("_c", 2).alias("mean_clv"),
        round_even("_p", 2).alias("mean_p_alive"),
        F.col("total_clv").cast("double").alias("total_clv"),
        (safe_div("total_clv", "_all_clv") * 100).alias("clv_share_pct"),
        (F.col("_risk") * 100).alias("high_risk_pct"),
    )
