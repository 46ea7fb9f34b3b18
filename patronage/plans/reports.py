"""Segment, portfolio, attribution, scenario and monitoring jobs.

These jobs check the reporting operators on inputs that need no fitted
model, so their results follow from the data alone:

* the stand-in segment of a customer is min(n_orders, 5) - 1;
* the stand-in value is the probabilistic CLV from the fixed parameters and
  the stand-in churn probability is 1 - p_alive;
* stand-in attributions are the robust-scaled features (a linear model with
  unit weights and base 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.ordering import with_scalars
from patronage.functions.quantiles import exact_quantiles
from patronage.operators import attribution, monitoring, portfolio, scaling, scenarios, segments, splits
from patronage.operators import probabilistic as prob
from patronage.plans import probabilistic as pp
from patronage.plans.context import Run
from patronage.plans.features import customer_table

PEER_FEATURES = ["frequency", "monetary_value", "avg_basket_value", "days_since_last_purchase", "category_breadth"]
SCORECARD_FEATURES = PEER_FEATURES


# ---------------------------------------------------------------- shared inputs


def clustered_features(run: Run) -> DataFrame:
    fm = pp.feature_matrix_of(run)
    return fm.withColumn("cluster", segments.stand_in_cluster())


def tiers_with_override(run: Run) -> DataFrame:
    """value_tiers on discounted CLV, then At-Risk where p_alive < 0.5."""
    disc = pp.discounted_table(run).select("customer_id", "predicted_clv")
    tiers = segments.value_tiers(disc, "predicted_clv")
    alive = pp.scored_calibration(run).select("customer_id", "p_alive")
    return segments.churn_override(tiers.join(alive, "customer_id", "left"))


def stand_in_scored(run: Run) -> DataFrame:
    """Scored table: cluster, overridden tier, clv, churn and p_alive per customer."""
    fm = clustered_features(run).select("customer_id", "cluster")
    scored = pp.scored_calibration(run).select(
        "customer_id",
        F.col("predicted_clv_probabilistic").alias("clv"),
        (F.lit(1.0) - F.col("p_alive")).alias("churn"),
        "p_alive",
    )
    tiers = tiers_with_override(run).select("customer_id", "clv_tier")
    return fm.join(scored, "customer_id").join(tiers, "customer_id")


def robust_scaler(run: Run) -> scaling.Scaler:
    return scaling.fit_robust(pp.feature_matrix_of(run), pp.MODEL_FEATURES)


def stand_in_attributions(run: Run) -> DataFrame:
    """One array of 23 attributions per customer, base value 0."""
    fm = pp.feature_matrix_of(run)
    scaled = robust_scaler(run).apply(fm)
    return scaled.select(
        "customer_id",
        F.lit(0.0).alias("base_value"),
        F.array(*[F.col(f) for f in pp.MODEL_FEATURES]).alias("shap"),
    )


# ---------------------------------------------------------------- tiers and segments


def value_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tiers by average-rank percentile of the discounted CLV."""
    run = Run(spark, source_dir)
    disc = pp.discounted_table(run).select("customer_id", "predicted_clv")
    return segments.value_tiers(disc, "predicted_clv")


def churn_override(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    return tiers_with_override(run).select("customer_id", "p_alive", "clv_tier", "overridden")


def tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    rows = tiers_with_override(run).withColumnRenamed("value", "clv")
    return segments.tier_summary(rows, "clv", "p_alive")


def name_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    fm = clustered_features(run).select("customer_id", "cluster")
    return segments.name_segments(fm, run.segment_names()).select("customer_id", "cluster", "segment_name")


def cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.cluster_profile(clustered_features(Run(spark, source_dir)))


def cluster_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    disc = pp.discounted_table(run).select("customer_id", F.col("predicted_clv").alias("clv"))
    return segments.cluster_summary(clustered_features(run).join(disc, "customer_id"))


# ---------------------------------------------------------------- portfolio


def scoring_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, mean CLV and mean churn per cluster, per tier and overall."""
    scored = stand_in_scored(Run(spark, source_dir))
    grouped = scored.groupingSets([["cluster"], ["clv_tier"], []], "cluster", "clv_tier").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("clv").alias("mean_clv"),
        F.avg("churn").alias("mean_churn"),
    )
    dimension = F.when(F.col("_g") == 1, "cluster").when(F.col("_g") == 2, "tier").otherwise("all")
    value = (
        F.when(F.col("_g") == 1, F.col("cluster").cast("string"))
        .when(F.col("_g") == 2, F.col("clv_tier"))
    )
    return grouped.select(dimension.alias("dimension"), value.alias("value"), "customers", "mean_clv", "mean_churn")


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.portfolio_kpis(stand_in_scored(Run(spark, source_dir)))


def segment_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    named = segments.name_segments(stand_in_scored(run), run.segment_names())
    return portfolio.segment_breakdown(named).select(
        "segment_name", "customers", "total_clv", "mean_clv", "mean_churn", "position"
    )


def tier_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.tier_breakdown(stand_in_scored(Run(spark, source_dir)))


def _lorenz(run: Run) -> DataFrame:
    scored = pp.scored_calibration(run).select("customer_id", "predicted_clv_probabilistic")
    return portfolio.lorenz_curve(scored, "predicted_clv_probabilistic")


def lorenz_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lorenz(Run(spark, source_dir)).select("customer_id", "position", "customer_share", "value_share")


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.revenue_concentration(_lorenz(Run(spark, source_dir)))


def clv_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    scored = pp.scored_calibration(Run(spark, source_dir)).select("customer_id", "predicted_clv_probabilistic")
    return portfolio.clv_percentile(scored, "predicted_clv_probabilistic").select("customer_id", "percentile")


def customer_scorecards(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    scored = segments.name_segments(stand_in_scored(run), run.segment_names())
    scored = portfolio.clv_percentile(scored, "clv")
    fm = pp.feature_matrix_of(run).select("customer_id", *SCORECARD_FEATURES)
    out = scored.join(fm, "customer_id", "left")
    return out.select(
        "customer_id", "clv", "churn", "p_alive", "segment_name", "clv_tier", "percentile", *SCORECARD_FEATURES
    )


def peer_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.peer_comparison(clustered_features(Run(spark, source_dir)), PEER_FEATURES)


# ---------------------------------------------------------------- scenarios


def scenario_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return scenarios.scenario_bounds(pp.feature_matrix_of(Run(spark, source_dir)))


def scenario_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    bounds = scenarios.scenario_bounds(pp.feature_matrix_of(run))
    return scenarios.scenario_changes(bounds, scenarios.matched_scenarios(run.scenarios())).select(
        "scenario_id", "customer_id", "feature", "original", "adjusted", "pct_change"
    )


# ---------------------------------------------------------------- scaling and splits


def robust_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    return scaling.scaled_long(pp.feature_matrix_of(run), robust_scaler(run))


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    fm = pp.feature_matrix_of(Run(spark, source_dir))
    return scaling.scaled_long(fm, scaling.fit_standard(fm, segments.CLUSTER_FEATURES))


def churn_label_table(run: Run) -> DataFrame:
    return customer_table(run).select(
        "customer_id", (F.col("holdout_frequency") == 0).cast("int").alias("churned")
    )


def validation_split(spark: SparkSession, source_dir: str) -> DataFrame:
    fm = pp.feature_matrix_of(Run(spark, source_dir)).select("customer_id")
    return splits.validation_split(fm, seed=42).select("customer_id", "is_validation")


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    labels = churn_label_table(Run(spark, source_dir))
    return splits.stratified_split(labels, "churned", seed=42).select("customer_id", "churned", "is_validation")


def assign_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    labels = churn_label_table(Run(spark, source_dir))
    return splits.assign_folds(labels, 5, 42, label="churned").select("customer_id", "churned", "fold")


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return splits.class_weights(churn_label_table(Run(spark, source_dir)))


def sample_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return splits.sample_customers(pp.feature_matrix_of(Run(spark, source_dir)), 500, 42)


# ---------------------------------------------------------------- attribution tables


def shap_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    long = attribution.long_attributions(stand_in_attributions(Run(spark, source_dir)), pp.MODEL_FEATURES)
    return attribution.shap_importance(long, 15)


def shap_dependence(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    long = attribution.long_attributions(stand_in_attributions(run), pp.MODEL_FEATURES)
    top = attribution.shap_importance(long, 5).select("feature")
    fm_long = monitoring_long(pp.feature_matrix_of(run))
    # The top features are at most five rows: a broadcast semi-join.
    picked = long.join(F.broadcast(top), "feature", "left_semi")
    return picked.join(fm_long, ["customer_id", "feature"]).select(
        "customer_id", "feature", "feature_value", "attribution"
    )


def monitoring_long(fm: DataFrame) -> DataFrame:
    pairs = F.explode(
        F.array(
            *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("feature_value")) for f in pp.MODEL_FEATURES]
        )
    ).alias("p")
    return fm.select("customer_id", pairs).select("customer_id", "p.feature", "p.feature_value")


def cluster_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    long = attribution.long_attributions(stand_in_attributions(run), pp.MODEL_FEATURES)
    clusters = clustered_features(run).select("customer_id", "cluster")
    return attribution.cluster_drivers(long, clusters, 5)


def top_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.top_drivers(stand_in_attributions(Run(spark, source_dir)), pp.MODEL_FEATURES, 3)


def shap_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.shap_waterfall(stand_in_attributions(Run(spark, source_dir)), pp.MODEL_FEATURES, 10)


def archetype_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-value, typical and likeliest-lapsed repeat customers to explain."""
    run = Run(spark, source_dir)
    fm = pp.feature_matrix_of(run).select("customer_id", "frequency", "p_alive")
    disc = pp.discounted_table(run).select("customer_id", "predicted_clv")
    df = fm.join(disc, "customer_id")
    q = exact_quantiles(df, "predicted_clv", [0.95, 0.5]).select(F.col("q")[0].alias("p95"), F.col("q")[1].alias("p50"))
    staged = with_scalars(df, q)
    best = staged.agg(
        F.min(F.struct(F.abs(F.col("predicted_clv") - F.col("p95")), "customer_id", "predicted_clv", "p_alive")).alias("hv"),
        F.min(F.struct(F.abs(F.col("predicted_clv") - F.col("p50")), "customer_id", "predicted_clv", "p_alive")).alias("ty"),
        F.min(
            F.when(F.col("frequency") >= 2, F.struct("p_alive", "customer_id", "predicted_clv", F.col("p_alive").alias("pa")))
        ).alias("ar"),
    )
    rows = F.array(
        F.struct(F.lit("high_value").alias("archetype"), F.col("hv.customer_id").alias("customer_id"),
                 F.col("hv.predicted_clv").alias("predicted_clv"), F.col("hv.p_alive").alias("p_alive")),
        F.struct(F.lit("typical").alias("archetype"), F.col("ty.customer_id").alias("customer_id"),
                 F.col("ty.predicted_clv").alias("predicted_clv"), F.col("ty.p_alive").alias("p_alive")),
        F.struct(F.lit("at_risk").alias("archetype"), F.col("ar.customer_id").alias("customer_id"),
                 F.col("ar.predicted_clv").alias("predicted_clv"), F.col("ar.pa").alias("p_alive")),
    )
    return best.select(F.inline(rows)).where(F.col("customer_id").isNotNull())


# ---------------------------------------------------------------- monitoring


def _baselines(run: Run, exact: bool = True) -> DataFrame:
    return monitoring.feature_baselines(pp.feature_matrix_of(run), pp.MODEL_FEATURES, exact=exact)


def feature_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _baselines(Run(spark, source_dir))


def approx_feature_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _baselines(Run(spark, source_dir), exact=False)


def _drift(run: Run) -> DataFrame:
    return monitoring.feature_drift(_baselines(run), pp.scoring_features_of(run), pp.MODEL_FEATURES)


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return _drift(Run(spark, source_dir))


def period_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    drift = _drift(Run(spark, source_dir))
    return drift.unionByName(monitoring.drift_overall(drift))


SHIFT_COLUMNS = ["p_alive", "predicted_clv_probabilistic"]


def _shift(run: Run) -> DataFrame:
    train = pp.scored_calibration(run)
    sf = pp.scoring_features_of(run).select("customer_id", "frequency", "recency", "T", "monetary_value")
    score = prob.score_probabilistic(sf, pp.PINNED_PURCHASE_MODEL, pp.PINNED_SPEND_MODEL, pp.HORIZON_DAYS)
    return monitoring.prediction_shift(train, score, SHIFT_COLUMNS)


def prediction_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shift(Run(spark, source_dir))


def _churn_rate(run: Run) -> DataFrame:
    sf = pp.scoring_features_of(run).select((F.lit(1.0) - F.col("p_alive")).alias("churn"))
    return monitoring.churn_rate_check(sf, "churn")


def churn_rate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return _churn_rate(Run(spark, source_dir))


def _coverage(run: Run) -> DataFrame:
    return monitoring.coverage_check(run.in_periods(), pp.scoring_features_of(run))


def coverage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return _coverage(Run(spark, source_dir))


def monitoring_status(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    return monitoring.monitoring_status(_drift(run), _shift(run), _churn_rate(run), _coverage(run))
