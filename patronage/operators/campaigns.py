"""Whom to win back, and how well the models would have chosen: outcome reports for campaigns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import safe_div
from patronage.functions.ordering import ordered_prefix, with_scalars

TOP_PCTS = (1, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100)
# Upper bounds of the bands of repeat purchases; the last band is open.
BANDS = ((1, "1"), (3, "2-3"), (6, "4-6"), (12, "7-12"))


def reactivated(customers: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per segment and tier: customers with ``p_alive`` below the threshold, and those who bought again."""
    back = F.col("holdout_frequency") > 0
    per = customers.where(F.col("p_alive") < threshold).groupBy("cluster", "segment_name", "clv_tier").agg(
        F.count(F.lit(1)).alias("lapsed_customers"),
        F.count_if(back).alias("reactivated_customers"),
        F.coalesce(F.sum(F.when(back, F.col("holdout_revenue"))), F.lit(0)).cast("decimal(38,4)").alias("reactivated_revenue"),
    )
    share = safe_div("reactivated_customers", "lapsed_customers").alias("reactivated_share")
    return per.select(*per.columns[:-1], share, "reactivated_revenue")


def frequency_band(frequency: str = "frequency") -> F.Column:
    band = F.when(F.col(frequency) < 1, None)
    for upper, name in BANDS:
        band = band.when(F.col(frequency) <= upper, name)
    return band.otherwise("13+")


def spend_model_check(customers: DataFrame, later_days: DataFrame) -> DataFrame:
    """Predicted against actual order value of repeat buyers who returned, per frequency band.

    ``later_days`` holds spend per customer and day after the cutoff; all that a
    customer buys on one day is one order.  Each returning customer weighs the same.
    """
    actual = later_days.groupBy("customer_id").agg(safe_div(F.sum("spend"), F.count(F.lit(1))).alias("_actual"))
    joined = customers.where(F.col("frequency") >= 1).join(actual, "customer_id", "left")
    came = F.col("_actual").isNotNull()
    per = joined.groupBy(frequency_band().alias("frequency_band")).agg(
        F.count(F.lit(1)).alias("repeat_customers"),
        F.count_if(came).alias("returning_customers"),
        F.avg(F.when(came, F.col("expected_avg_value"))).alias("mean_predicted"),
        F.avg("_actual").alias("mean_actual"),
    )
    gap = safe_div(F.col("mean_predicted") - F.col("mean_actual"), "mean_actual") * 100
    return per.withColumn("gap_pct", gap)


def targeting_gains(customers: DataFrame, rankings: dict[str, str], revenue: str, tops: tuple[int, ...] = TOP_PCTS) -> DataFrame:
    """Share of ``revenue`` held by the top customers of each ranking, highest value first, ties by id.

    ``rankings`` maps a name to the column that ranks.  The top ``p`` percent of
    customers are rounded up to whole ones.
    """
    total = customers.agg(F.count(F.lit(1)).alias("_n"), F.sum(revenue).alias("_all"))
    spark = customers.sparkSession
    wanted = with_scalars(spark.createDataFrame([(p,) for p in tops], "top_pct int"), total).withColumn(
        "customers", F.ceil(F.col("_n") * F.col("top_pct") / 100).cast("bigint")
    )
    parts = []
    for name, value in rankings.items():
        rows = customers.select("customer_id", F.col(value).alias("_value"), F.col(revenue).alias("_revenue"))
        ranked = ordered_prefix(rows, ["_value", "customer_id"], [True, False], {"_reached": "_revenue"}, position="customers")
        parts.append(ranked.join(F.broadcast(wanted), "customers").withColumn("ranking", F.lit(name)))
    share = safe_div("_reached", "_all")
    return reduce(DataFrame.unionByName, parts).select(
        "ranking",
        "top_pct",
        "customers",
        F.col("_reached").cast("decimal(38,4)").alias("reached_revenue"),
        share.alias("revenue_share"),
        (share / (F.col("customers") / F.col("_n"))).alias("lift"),
    )


def campaign_targets(scored: DataFrame, scenario_scores: DataFrame) -> DataFrame:
    """Customers ranked by the value they may take with them, each with the scenario that gains most.

    ``scenario_scores`` holds ``delta_clv`` per scenario and customer.  The scenario is
    null where none gains anything; equal gains go to the lower id.
    """
    best = scenario_scores.groupBy("customer_id").agg(
        F.max(F.struct(F.col("delta_clv"), -F.col("scenario_id"))).alias("_best")
    )
    gained = F.col("_best.delta_clv") > 0
    valued = scored.join(best, "customer_id", "left").select(
        "customer_id",
        (F.col("predicted_clv_ml") * F.col("churn_probability_ml")).alias("value_at_risk"),
        "clv_tier",
        "predicted_clv_ml",
        "churn_probability_ml",
        F.when(gained, -F.col("_best").getField("col2")).alias("best_scenario_id"),
        F.when(gained, F.col("_best.delta_clv")).alias("scenario_gain"),
        "top_3_shap_drivers",
    )
    ranked = ordered_prefix(valued, ["value_at_risk", "customer_id"], [True, False], position="target_rank")
    return ranked.select("customer_id", "target_rank", *valued.columns[1:])
