"""Explanation, batch scoring, monitoring, dashboard and what-if jobs.

Scoring reloads the models of the newest published training run: the fitted
purchase and spend parameters, the tree models with their scaler, and the
k-means centroids with theirs.  It never trains: without models, and without
a snapshot where one is read, a job fails.  A scoring run writes one dated snapshot (a rerun for
the same date replaces only that date), the features it used, and its
monitoring report beside it.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.columns import round_even
from patronage.operators import (
    attribution,
    clustering,
    monitoring,
    portfolio,
    probabilistic,
    scenarios,
    segments,
    supervised,
    treeshap,
)
from patronage.plans import models as mp
from patronage.plans import probabilistic as pp
from patronage.plans.context import Run
from patronage.sources import storage

SNAPSHOT_COLUMNS = [
    "customer_id",
    "predicted_clv_probabilistic",
    "predicted_clv_ml",
    "p_alive",
    "churn_probability_ml",
    "behavioral_cluster",
    "clv_tier",
    "top_3_shap_drivers",
]


@dataclass
class Trees:
    """Revenue and churn models with the folder that they were loaded from."""

    spark: SparkSession
    path: str
    models: supervised.TreeModels

    @cached_property
    def ensemble(self) -> treeshap.Ensemble:
        """The revenue model's trees, tabulated for Shapley values."""
        revenue = self.models.revenue
        return treeshap.load_ensemble(
            self.spark, posixpath.join(self.path, "revenue"), list(revenue.treeWeights), len(self.models.features)
        )


def published_trees(run: Run) -> tuple[str, supervised.TreeModels]:
    """Folder and content of the published revenue and churn models."""
    path = mp.published_trees(run)
    return path, supervised.TreeModels.load(run.spark, path)


def trees_in_use(run: Run) -> Trees:
    return Trees(run.spark, *published_trees(run))


def published_segments(run: Run) -> clustering.Segments:
    return clustering.Segments.load(run.spark, posixpath.join(mp.published_root(run), "models", "segments"))


def attributions(run: Run, features: DataFrame, keys: list[str] | None = None, trees: Trees | None = None) -> DataFrame:
    """Tree Shapley values of the published revenue model, or that of ``trees``, for each customer row."""
    trees = trees or trees_in_use(run)
    models = trees.models
    filled = features.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in models.features})
    scaled = models.scaler.apply(filled)
    return treeshap.shap_values(scaled, trees.ensemble, models.features, keys)


def explain_revenue_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tree Shapley values per customer; writes them with importance and cluster-driver tables."""
    run = Run(spark, source_dir)
    fm = pp.feature_matrix_of(run)
    shap = run.workspace.write(attributions(run, fm), "attributions")
    long = attribution.long_attributions(shap, pp.MODEL_FEATURES)
    run.workspace.write(attribution.shap_importance(long, 15), "shap_importance_table")
    clusters = clustering.assign_segments(fm, published_segments(run), out="cluster").select("customer_id", "cluster")
    run.workspace.write(attribution.cluster_drivers(long, clusters, 5), "cluster_drivers_table")
    return shap


# ---------------------------------------------------------------- batch scoring


def score_features(run: Run, features: DataFrame, trees: Trees | None = None) -> DataFrame:
    """Score customers from their model features with the published models."""
    bg, gg = mp.load_probabilistic(run.spark, posixpath.join(mp.published_root(run), "models"))
    rfm_cols = features.select("customer_id", "frequency", "recency", "T", "monetary_value")
    prob = probabilistic.score_probabilistic(rfm_cols, bg, gg, pp.HORIZON_DAYS).select(
        "customer_id", "predicted_clv_probabilistic", "p_alive"
    )
    trees = trees or trees_in_use(run)
    models = trees.models
    ml = supervised.score_ml(features, models)
    clusters = clustering.assign_segments(features, published_segments(run)).select("customer_id", "behavioral_cluster")
    drivers = attribution.top_drivers(attributions(run, features, trees=trees), models.features, 3)
    joined = prob.join(ml, "customer_id").join(clusters, "customer_id").join(drivers, "customer_id")
    # Tiers need all customers' values first; kept, the scores are computed once for both.
    storage.ensure_checkpoint_dir(run.spark)
    joined = joined.checkpoint()
    tiers = segments.value_tiers(joined, "predicted_clv_ml").select("customer_id", "clv_tier")
    staged = joined.join(tiers, "customer_id").withColumn("_survival", F.lit(1.0) - F.col("churn_probability_ml"))
    tiered = segments.churn_override(staged, "_survival", 0.5)
    scored = tiered.select(
        "customer_id",
        round_even("predicted_clv_probabilistic", 2).alias("predicted_clv_probabilistic"),
        round_even("predicted_clv_ml", 2).alias("predicted_clv_ml"),
        round_even("p_alive", 4).alias("p_alive"),
        round_even("churn_probability_ml", 4).alias("churn_probability_ml"),
        F.col("behavioral_cluster").cast("int").alias("behavioral_cluster"),
        "clv_tier",
        "top_3_shap_drivers",
    )
    return scored


def snapshot_root(run: Run) -> str:
    return posixpath.join(run.home, "snapshots")


def monitor(run: Run, features: DataFrame, scored: DataFrame, inputs: DataFrame) -> DataFrame:
    """Drift, prediction shift, churn rate, coverage and overall status as rows."""
    baselines = run.spark.read.parquet(posixpath.join(mp.published_root(run), "feature_baselines_table"))
    drift = monitoring.feature_drift(baselines, features, pp.MODEL_FEATURES)
    trained = run.spark.read.parquet(posixpath.join(mp.published_trees(run), "prediction_baselines"))
    shift = monitoring.shift_from_baselines(trained, scored, mp.PREDICTIONS)
    churn = monitoring.churn_rate_check(scored, "churn_probability_ml")
    coverage = monitoring.coverage_check(inputs, scored)
    status = monitoring.monitoring_status(drift, shift, churn, coverage)
    rows = (
        drift.select(F.concat(F.lit("drift:"), "feature").alias("check"), F.col("psi").alias("value"), "status")
        .unionByName(shift.select(F.concat(F.lit("shift:"), "prediction").alias("check"), F.col("z_score").alias("value"), "status"))
        .unionByName(churn.select(F.lit("churn_rate").alias("check"), F.col("churn_rate").alias("value"), "status"))
        .unionByName(coverage.select(F.lit("coverage").alias("check"), F.col("coverage").alias("value"), "status"))
        .unionByName(
            status.select(
                F.lit("overall").alias("check"),
                F.col("drift_alerts").cast("double").alias("value"),
                F.col("overall_status").alias("status"),
            )
        )
    )
    return rows


def write_scoring_run(
    run: Run,
    lines: DataFrame,
    features: DataFrame | None = None,
    root: str | None = None,
    run_date: str | None = None,
    trees: Trees | None = None,
) -> tuple[DataFrame, str]:
    """Score a line table into a snapshot store, under its newest invoice date unless one is given.

    The store is the one that reports read, unless ``root`` names another.  ``trees`` are
    the published models, if they are loaded already.

    The run's features are written first and every scoring step reads that
    one copy instead of recomputing them from the lines.  Returns the
    written rows and the run date.
    """
    spark = run.spark
    run_date = run_date or str(lines.agg(F.max("invoice_date")).first()[0].date())
    root = root or snapshot_root(run)
    features = features if features is not None else pp.scoring_features_of(run, lines)
    storage.write_snapshot(features, posixpath.join(root, "features"), run_date)
    stored = (
        spark.read.parquet(posixpath.join(root, "features"))
        .where(F.col("run_date") == F.lit(run_date).cast("date"))
        .drop("run_date")
    )
    storage.write_snapshot(score_features(run, stored, trees), posixpath.join(root, "scores"), run_date)
    written = spark.read.parquet(posixpath.join(root, "scores")).where(
        F.col("run_date") == F.lit(run_date).cast("date")
    )
    report = monitor(run, stored, written, lines)
    storage.write_snapshot(report, posixpath.join(root, "monitoring"), run_date)
    return written, run_date


def score_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the calibration lines, write a dated snapshot and its monitoring report."""
    run = Run(spark, source_dir)
    written, _ = write_scoring_run(run, run.calibration(), pp.calibration_scoring_features(run))
    return written.select(*SNAPSHOT_COLUMNS, "run_date")


def tier_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers moving between value tiers from the calibration-time snapshot to the newest one.

    Both scoring runs (calibration lines as of their newest invoice, then every
    line as of the newest invoice) are written to a store of this report; one
    row per (from tier, to tier) with the customers moved and their share of
    the from-tier.  Customers seen in only one run have a null tier there.
    """
    run = Run(spark, source_dir)
    own = run.workspace.path("tier_migration")
    before, d0 = write_scoring_run(run, run.calibration(), pp.calibration_scoring_features(run), own)
    after, d1 = write_scoring_run(run, run.in_periods(), pp.scoring_features_of(run), own)
    moved = before.select("customer_id", F.col("clv_tier").alias("from_tier")).join(
        after.select("customer_id", F.col("clv_tier").alias("to_tier")), "customer_id", "full"
    )
    counts = moved.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    sizes = moved.groupBy("from_tier").agg(F.count(F.lit(1)).alias("_from_size"))
    out = counts.join(sizes, counts["from_tier"].eqNullSafe(sizes["from_tier"])).drop(sizes["from_tier"])
    return out.select(
        F.lit(d0).cast("date").alias("from_date"),
        F.lit(d1).cast("date").alias("to_date"),
        "from_tier",
        "to_tier",
        "customers",
        (F.col("customers") / F.col("_from_size")).alias("share_of_from_tier"),
    )


def monitor_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitoring report of the newest scoring run."""
    root = posixpath.join(snapshot_root(Run(spark, source_dir)), "monitoring")
    return storage.latest_snapshot(spark, root).drop("run_date")


def latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the newest dated snapshot."""
    root = posixpath.join(snapshot_root(Run(spark, source_dir)), "scores")
    return storage.latest_snapshot(spark, root).select(*SNAPSHOT_COLUMNS, "run_date")


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables behind the portfolio and look-up views, from the newest snapshot."""
    run = Run(spark, source_dir)
    snap = latest_snapshot(spark, source_dir)
    feats_root = posixpath.join(snapshot_root(run), "features")
    run_date = snap.select("run_date").first()["run_date"]
    look_up = ["frequency", "monetary_value", "avg_basket_value", "days_since_last_purchase", "category_breadth"]
    feats = spark.read.parquet(feats_root).where(F.col("run_date") == F.lit(run_date)).select("customer_id", *look_up)
    named = segments.name_segments(snap, run.segment_names(), cluster="behavioral_cluster")
    out = portfolio.clv_percentile(named, "predicted_clv_ml", out="clv_percentile")
    ws = run.workspace
    table = ws.write(out, "dashboard_customers")
    view = table.select(
        "customer_id",
        F.col("predicted_clv_ml").alias("clv"),
        F.col("churn_probability_ml").alias("churn"),
        "p_alive",
        "segment_name",
        "clv_tier",
        F.col("clv_percentile").alias("percentile"),
        F.col("behavioral_cluster").alias("cluster"),
    )
    ws.write(portfolio.portfolio_kpis(view), "dashboard_portfolio_kpis")
    ws.write(portfolio.segment_breakdown(view), "dashboard_segment_breakdown")
    ws.write(portfolio.tier_breakdown(view), "dashboard_tier_breakdown")
    curve = portfolio.lorenz_curve(view, "clv")
    ws.write(curve.select("customer_id", "position", "customer_share", "value_share"), "dashboard_lorenz_curve")
    ws.write(portfolio.revenue_concentration(curve), "dashboard_revenue_concentration")
    with_feats = view.join(feats, "customer_id", "left")
    ws.write(
        portfolio.peer_comparison(with_feats.where(F.col("frequency").isNotNull()), look_up),
        "dashboard_peer_comparison",
    )
    ws.write(
        with_feats.select(
            "customer_id", "clv", "churn", "p_alive", "segment_name", "clv_tier", "percentile", *look_up
        ),
        "dashboard_scorecards",
    )
    return table.select(*SNAPSHOT_COLUMNS, "run_date", "segment_name", "clv_percentile")


# ---------------------------------------------------------------- what-if


def _scenario_frames(run: Run, features: DataFrame | None = None):
    fm = pp.feature_matrix_of(run) if features is None else features
    matched = scenarios.matched_scenarios(run.scenarios())
    bounds = scenarios.scenario_bounds(fm)
    applied = scenarios.applied_changes(bounds, matched)
    # One row per (scenario, customer) with the features it overrides.
    per_pair = applied.groupBy("scenario_id", "customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "adjusted"))).alias("_new")
    )
    changed = per_pair.join(fm, "customer_id")
    overrides = {
        f: F.coalesce(F.element_at(F.col("_new"), F.lit(f)), F.col(f)) for f in scenarios.ADJUSTABLE_FLOORS
    }
    changed = changed.withColumns(overrides)
    return fm, matched, bounds, changed


def _score_scenarios(run: Run, fm: DataFrame, changed: DataFrame) -> DataFrame:
    _, models = published_trees(run)
    original = supervised.score_ml(fm, models).select(
        "customer_id",
        F.col("predicted_clv_ml").alias("original_clv"),
        F.col("churn_probability_ml").alias("original_churn"),
    )
    keyed = changed.withColumn("_pair", F.struct("scenario_id", "customer_id"))
    new = supervised.score_ml(keyed, models, key="_pair").select(
        F.col("_pair.scenario_id").alias("scenario_id"),
        F.col("_pair.customer_id").alias("customer_id"),
        F.col("predicted_clv_ml").alias("new_clv"),
        F.col("churn_probability_ml").alias("new_churn"),
    )
    out = new.join(original, "customer_id")
    delta = F.col("new_clv") - F.col("original_clv")
    return out.select(
        "scenario_id",
        "customer_id",
        "original_clv",
        "new_clv",
        delta.alias("delta_clv"),
        F.when(F.col("original_clv") != 0, delta / F.col("original_clv") * 100).alias("clv_change_pct"),
        "original_churn",
        "new_churn",
        (F.col("new_churn") - F.col("original_churn")).alias("delta_churn"),
    )


def scenario_scores(run: Run, features: DataFrame) -> DataFrame:
    """Value and churn of the customers of ``features`` under each matched scenario."""
    fm, _, _, changed = _scenario_frames(run, features)
    return _score_scenarios(run, fm, changed)


def score_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-scored value and churn for every customer under each matched scenario."""
    run = Run(spark, source_dir)
    fm, _, _, changed = _scenario_frames(run)
    return _score_scenarios(run, fm, changed)


def _scenario_attribution(run: Run, fm: DataFrame, changed: DataFrame, top: int = 8) -> DataFrame:
    before = attributions(run, fm).select("customer_id", F.col("shap").alias("before"))
    after = attributions(run, changed, ["scenario_id", "customer_id"]).select(
        "scenario_id", "customer_id", F.col("shap").alias("after")
    )
    both = after.join(before, "customer_id")
    names = F.array(*[F.lit(f) for f in pp.MODEL_FEATURES])
    items = F.transform(
        F.arrays_zip(names.alias("feature"), F.col("before").alias("b"), F.col("after").alias("a")),
        lambda z: F.struct(
            F.greatest(F.abs(z["b"]), F.abs(z["a"])).alias("m"), z["feature"].alias("feature"), z["b"].alias("before"), z["a"].alias("after")
        ),
    )
    ranked = F.array_sort(
        items,
        lambda x, y: F.when(x["m"] > y["m"], -1).when(x["m"] < y["m"], 1)
        .when(x["feature"] < y["feature"], -1).when(x["feature"] > y["feature"], 1).otherwise(0),
    )
    return both.select("scenario_id", "customer_id", F.posexplode(F.slice(ranked, 1, top)).alias("i", "s")).select(
        "scenario_id",
        "customer_id",
        (F.col("i") + 1).cast("int").alias("rank"),
        F.col("s.feature").alias("feature"),
        F.col("s.before").alias("before"),
        F.col("s.after").alias("after"),
    )


def scenario_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-eight tree Shapley values before and after each scenario's changes."""
    run = Run(spark, source_dir)
    fm, _, _, changed = _scenario_frames(run)
    return _scenario_attribution(run, fm, changed)


def what_if_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounds, changes, re-scores and attributions for every customer and scenario, as tables."""
    run = Run(spark, source_dir)
    fm, matched, bounds, changed = _scenario_frames(run)
    ws = run.workspace
    ws.write(bounds, "whatif_bounds")
    ws.write(scenarios.scenario_changes(bounds, matched), "whatif_changes")
    scored = ws.write(_score_scenarios(run, fm, changed), "whatif_scores")
    ws.write(_scenario_attribution(run, fm, changed), "whatif_attributions")
    return scored
