"""Jobs that train, save, reload and evaluate the customer models.

The revenue and churn tree models are trained once per input set on the
calibration feature matrix (robust-scaled) and saved under the shared folder.
A finished training run is published: scoring jobs load the models of the
newest published run, also after the inputs have changed.  Splits, folds and class weights depend
only on the seed and customer ids.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.parallel import side_by_side
from patronage.operators import boosting, clustering, evaluation, monitoring, probabilistic, scaling, segments, splits, supervised
from patronage.plans import probabilistic as pp
from patronage.plans.context import Run
from patronage.plans.features import customer_table
from patronage.sources.storage import path_exists

SEED = 42


def labelled_matrix(run: Run) -> DataFrame:
    """Feature matrix with revenue and churn labels and both validation flags."""
    return run.workspace.table("labelled_matrix", lambda: _labelled(run))


def _labelled(run: Run) -> DataFrame:
    fm = pp.feature_matrix_of(run)
    labels = customer_table(run).select(
        "customer_id",
        F.col("holdout_revenue").cast("double").alias("holdout_revenue"),
        (F.col("holdout_frequency") == 0).cast("int").alias("churned"),
    )
    df = fm.join(labels, "customer_id")
    rev = splits.validation_split(df.select("customer_id"), SEED).withColumnRenamed("is_validation", "rev_val")
    chu = splits.stratified_split(df.select("customer_id", "churned"), "churned", SEED).select(
        "customer_id", F.col("is_validation").alias("churn_val")
    )
    return df.join(rev, "customer_id").join(chu, "customer_id")


def churn_weight(df: DataFrame) -> float:
    """What a churned customer counts in training: retained / max(churned, 1) of ``df``."""
    return float(splits.class_weights(df, "churned").where("churned = 1").first()["weight"])


def train_tree_models(
    run: Run,
    revenue_params: supervised.BoostParams = supervised.REVENUE_PARAMS,
    churn_params: supervised.BoostParams = supervised.CHURN_PARAMS,
    hold_back: bool = False,
) -> supervised.TreeModels:
    """Fit both tree models; the validation customers decide when to stop.

    With ``hold_back`` they have no part in scaling or stopping either, so that
    they can judge the models afterwards; a fifth of the others stops the fits.
    """
    data = labelled_matrix(run)
    feats = pp.MODEL_FEATURES
    if hold_back:
        data = data.where(~F.col("rev_val") & ~F.col("churn_val")).drop("rev_val", "churn_val")
        inner = splits.validation_split(data.select("customer_id"), SEED + 1)
        stops = inner.select("customer_id", F.col("is_validation").alias("rev_val"), F.col("is_validation").alias("churn_val"))
        data = data.join(stops, "customer_id")
    scaler = scaling.fit_robust(data, feats)
    booster = boosting.Booster(scaler.apply(data), feats, ["holdout_revenue", "churned", "rev_val", "churn_val"])
    revenue, churn = booster.run([
        revenue_params.as_fit("regression", "holdout_revenue", "rev_val", 1.0),
        churn_params.as_fit("classification", "churned", "churn_val", 1.0, positive_weight=churn_weight(data)),
    ])
    path = models_path(run, f"fitted_{'held_back' if hold_back else 'all'}")
    return _as_tree_models(booster, scaler, revenue, churn, path)


def _as_tree_models(
    booster: boosting.Booster, scaler: scaling.Scaler, revenue: boosting.Boosted, churn: boosting.Boosted, path: str
) -> supervised.TreeModels:
    saved = side_by_side(
        booster.spark,
        lambda: booster.to_mllib(revenue, posixpath.join(path, "revenue")),
        lambda: booster.to_mllib(churn, posixpath.join(path, "churn")),
    )
    return supervised.TreeModels(booster.features, scaler, *saved, revenue.best_round, churn.best_round)


def models_path(run: Run, name: str = "tree_models") -> str:
    return posixpath.join(run.workspace.root, "models", name)


def saved_models(run: Run, name: str = "tree_models", **kwargs) -> supervised.TreeModels:
    """Saved tree models of this input set, trained and saved on first use."""
    path = models_path(run, name)
    if not path_exists(run.spark, posixpath.join(path, "meta", "_SUCCESS")):
        train_tree_models(run, **kwargs).save(path)
    return supervised.TreeModels.load(run.spark, path)


PUBLISHED = "root string, trees string, trained_at timestamp"


def publish_models(run: Run, trees: str | None = None) -> None:
    """Let scoring jobs use the models of this input set from now on.

    ``trees`` names saved tree models other than those of the training job.  The
    switch is one new row, so a scoring job sees either the old set or the new one.
    """
    trees = trees or models_path(run)
    entry = run.spark.createDataFrame([(run.workspace.root, trees)], "root string, trees string")
    entry.withColumn("trained_at", F.current_timestamp()).write.mode("append").parquet(_published(run))


def _published(run: Run) -> str:
    return posixpath.join(run.home, "training_runs")


def has_published_models(run: Run) -> bool:
    return path_exists(run.spark, posixpath.join(_published(run), "_SUCCESS"))


def _newest(run: Run) -> Row:
    if not has_published_models(run):
        raise FileNotFoundError(f"no models were trained for {run.source_dir}")
    runs = run.spark.read.schema(PUBLISHED).parquet(_published(run))
    return runs.agg(F.max_by(F.struct("root", "trees"), "trained_at")).first()[0]


def published_root(run: Run) -> str:
    """Folder of the newest published training run; fails when there is none."""
    return _newest(run)["root"]


def published_trees(run: Run) -> str:
    """Folder of the tree models in use, with their prediction baselines."""
    newest = _newest(run)
    return newest["trees"] or posixpath.join(newest["root"], "models", "tree_models")


def training_baselines(run: Run) -> DataFrame:
    """What drift checks compare later features with."""
    return monitoring.feature_baselines(pp.feature_matrix_of(run), pp.MODEL_FEATURES)


PREDICTIONS = ["predicted_clv_ml", "churn_probability_ml"]


def save_prediction_baselines(predictions: DataFrame, trees: str) -> DataFrame:
    """Keep the training predictions' mean, spread and range beside the models that made them."""
    path = posixpath.join(trees, "prediction_baselines")
    monitoring.prediction_baselines(predictions, PREDICTIONS).coalesce(1).write.mode("overwrite").parquet(path)
    return predictions.sparkSession.read.parquet(path)


def prediction_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number, mean, spread and range of the trained models' predictions, as saved with them."""
    run = Run(spark, source_dir)
    path = posixpath.join(models_path(run), "prediction_baselines")
    if not path_exists(spark, posixpath.join(path, "_SUCCESS")):
        train(run)
    return spark.read.parquet(path)


def ml_predictions(run: Run, models: supervised.TreeModels | None = None) -> DataFrame:
    models = models or saved_models(run)
    data = labelled_matrix(run)
    scored = supervised.score_ml(data, models)
    return data.join(scored, "customer_id")


def fit_clv_regressor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted-tree revenue model: per customer, split flag, label and floored prediction."""
    df = ml_predictions(Run(spark, source_dir))
    return df.select("customer_id", F.col("rev_val").alias("is_validation"), "holdout_revenue", "predicted_clv_ml")


def fit_churn_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-weighted boosted-tree churn model: per customer, split flag, label, probability."""
    df = ml_predictions(Run(spark, source_dir))
    return df.select("customer_id", F.col("churn_val").alias("is_validation"), "churned", "churn_probability_ml")


# The challenger family grows leaf by leaf: up to 31 leaves a tree, 20 customers in each.
CHALLENGER = dict(leaves=31, depth=12, min_rows=20, rate=0.05, l2=0.0)


def _challengers(run: Run) -> supervised.TreeModels:
    data, feats = labelled_matrix(run), pp.MODEL_FEATURES
    scaler = scaling.fit_standard(pp.feature_matrix_of(run), feats)
    booster = boosting.Booster(scaler.apply(data), feats, ["holdout_revenue", "churned", "rev_val", "churn_val"])
    revenue, churn = booster.run([
        boosting.Fit("regression", "holdout_revenue", "rev_val", 1.0, rounds=500, **CHALLENGER),
        boosting.Fit("classification", "churned", "churn_val", 1.0, positive_weight=churn_weight(data), rounds=300, **CHALLENGER),
    ])
    return _as_tree_models(booster, scaler, revenue, churn, models_path(run, "challenger_trees"))


def fit_challenger_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """The challenger tree family, grown leaf by leaf on standardised features."""
    run = Run(spark, source_dir)
    path = models_path(run, "challenger_models")
    if not path_exists(spark, posixpath.join(path, "meta", "_SUCCESS")):
        _challengers(run).save(path)
    models = supervised.TreeModels.load(spark, path)
    data = labelled_matrix(run)
    scored = supervised.score_ml(data, models)
    return data.join(scored, "customer_id").select(
        "customer_id",
        F.col("rev_val").alias("is_validation"),
        F.col("predicted_clv_ml").alias("predicted_clv_challenger"),
        F.col("churn_probability_ml").alias("churn_probability_challenger"),
    )


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    models = saved_models(Run(spark, source_dir))
    rows = supervised.feature_importance(models.revenue, models.features, "revenue") + supervised.feature_importance(
        models.churn, models.features, "churn"
    )
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def score_ml(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved models applied to the feature matrix (columns in any order)."""
    run = Run(spark, source_dir)
    return supervised.score_ml(pp.feature_matrix_of(run), saved_models(run))


# ---------------------------------------------------------------- churn evaluation


def churn_baseline_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    df = ml_predictions(run)
    base = evaluation.churn_metrics(df.withColumn("s", F.round(1 - F.col("p_alive"), 10)), "s")
    ml = evaluation.churn_metrics(df.withColumn("s", F.round("churn_probability_ml", 10)), "s")
    gain = (ml["auc"] - base["auc"]) / base["auc"] * 100 if base["auc"] else None
    rows = [
        ("baseline", base["auc"], base["threshold"], base["f1_churn"], base["accuracy"], gain),
        ("ml", ml["auc"], ml["threshold"], ml["f1_churn"], ml["accuracy"], gain),
    ]
    return spark.createDataFrame(
        rows, "model string, auc double, threshold double, f1_churn double, accuracy double, auc_gain_pct double"
    )


def fitted_probabilistic(run: Run) -> tuple[probabilistic.BgNbd, probabilistic.GammaGamma]:
    """Fitted purchase and spend parameters, fitted and saved on first use."""
    spark = run.spark
    root = posixpath.join(run.workspace.root, "models")
    purchase, spend = posixpath.join(root, "purchase_model"), posixpath.join(root, "spend_model")
    if not (path_exists(spark, posixpath.join(purchase, "_SUCCESS")) and path_exists(spark, posixpath.join(spend, "_SUCCESS"))):
        rfm = pp.calibration_rfm(run)
        (bg, *_), (gg, *_) = side_by_side(
            spark, lambda: probabilistic.fit_bgnbd(rfm), lambda: probabilistic.fit_gamma_gamma(rfm)
        )
        spark.createDataFrame([(bg.r, bg.alpha, bg.a, bg.b)], "r double, alpha double, a double, b double").write.mode(
            "overwrite"
        ).parquet(purchase)
        spark.createDataFrame([(gg.p, gg.q, gg.v)], "p double, q double, v double").write.mode("overwrite").parquet(spend)
    return load_probabilistic(spark, root)


def load_probabilistic(spark: SparkSession, root: str) -> tuple[probabilistic.BgNbd, probabilistic.GammaGamma]:
    """Purchase and spend parameters saved under ``root``; names what is missing."""
    paths = [posixpath.join(root, name) for name in ("purchase_model", "spend_model")]
    missing = [path for path in paths if not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError("saved models missing: " + ", ".join(missing))
    b, g = (spark.read.parquet(path).first() for path in paths)
    return probabilistic.BgNbd(b["r"], b["alpha"], b["a"], b["b"]), probabilistic.GammaGamma(g["p"], g["q"], g["v"])


def _predictions_frame(run: Run, *fits: Callable) -> DataFrame:
    """Per customer: holdout truth, fitted probabilistic CLV and p_alive, ML scores.

    Other ``fits`` run beside those that this needs.
    """
    rfm = pp.calibration_rfm(run)
    # The fits only read the tables that are built before them.
    labelled_matrix(run)
    (bg, gg), trees, *_ = side_by_side(run.spark, lambda: fitted_probabilistic(run), lambda: saved_models(run), *fits)
    disc = probabilistic.discounted_clv(rfm, bg, gg).withColumn("p_alive", probabilistic.p_alive(bg))
    ml = ml_predictions(run, trees).select(
        "customer_id", "holdout_revenue", "churned", "rev_val", "churn_val", "predicted_clv_ml", "churn_probability_ml"
    )
    return ml.join(disc.select("customer_id", "predicted_clv", "p_alive"), "customer_id"), bg, gg


def train_customer_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, save and publish every model; write and return per-customer predictions."""
    return train(Run(spark, source_dir))


def train(run: Run) -> DataFrame:
    """Train on the run's own calibration and holdout dates.

    Beside the models lie what monitoring compares with: the baselines of the
    training features and of the predictions.
    """
    spark = run.spark
    preds, bg, gg = _predictions_frame(run, lambda: saved_segments(run))
    out = preds.select("customer_id", "holdout_revenue", "predicted_clv", "p_alive", "predicted_clv_ml", "churn_probability_ml")
    ws = run.workspace
    models_root = posixpath.join(ws.root, "models")
    scores = preds.select(F.round("churn_probability_ml", 10).alias("score"), F.col("churned").alias("label"))
    cut = evaluation.youden_threshold(scores).first()["threshold"]
    spark.createDataFrame([(float(cut),)], "threshold double").write.mode("overwrite").parquet(
        posixpath.join(models_root, "churn_threshold")
    )
    written = ws.write(out, "predictions")
    save_prediction_baselines(written, models_path(run))
    ws.table("feature_baselines_table", lambda: training_baselines(run))
    publish_models(run)
    return written


def evaluate_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and churn metrics for every model on all and on validation customers."""
    run = Run(spark, source_dir)
    preds, _, _ = _predictions_frame(run)
    preds = preds.persist()
    rows = []
    # Each score's threshold, chosen on all customers, also judges the validation customers.
    cuts: dict[str, float] = {}
    try:
        for subset, rev_cond, churn_cond in [
            ("all", F.lit(True), F.lit(True)),
            ("validation", F.col("rev_val"), F.col("churn_val")),
        ]:
            rv = preds.where(rev_cond)
            reg = {}
            for model, col in [("probabilistic", "predicted_clv"), ("ml_revenue", "predicted_clv_ml")]:
                m = evaluation.regression_metrics(rv, col, "holdout_revenue").first().asDict()
                reg[model] = m
                rows += [(model, subset, k, None if v is None else float(v)) for k, v in m.items()]
            cv = preds.where(churn_cond)
            aucs = {}
            for model, score in [("baseline_churn", F.round(1 - F.col("p_alive"), 10)), ("ml_churn", F.round("churn_probability_ml", 10))]:
                m = evaluation.churn_metrics(cv.withColumn("s", score), "s", cut=cuts.get(model))
                cuts[model] = m["threshold"]
                aucs[model] = m["auc"]
                named = {"auc": "auc", "precision": "precision", "recall": "recall", "f1": "f1_churn", "accuracy": "accuracy"}
                rows += [(model, subset, k, None if m[v] is None else float(m[v])) for k, v in named.items()]
            for metric in ("mae", "rmse"):
                b, c = reg["probabilistic"][metric], reg["ml_revenue"][metric]
                rows.append(("comparison", subset, metric + "_gain_pct", (b - c) / b * 100 if b else None))
            b, c = aucs["baseline_churn"], aucs["ml_churn"]
            rows.append(("comparison", subset, "auc_gain_pct", (c - b) / b * 100 if b else None))
    finally:
        preds.unpersist()
    out = spark.createDataFrame(rows, "model string, subset string, metric string, value double")
    return run.workspace.write(out, "model_metrics")


# ---------------------------------------------------------------- cross-validation


def _cv(run: Run, kind: str, params: supervised.BoostParams, k: int = 5) -> DataFrame:
    """Fit all folds at once; a seeded fifth of each fold's training customers decides when to stop."""
    data, feats = labelled_matrix(run), pp.MODEL_FEATURES
    data = splits.assign_folds(data, k, SEED, label="churned").persist()
    label = "holdout_revenue" if kind == "regression" else "churned"
    role, fits = {}, []
    for fold in range(k):
        train = data.where(F.col("fold") != fold)
        stops = F.pmod(splits.seeded_hash(SEED + 1 + fold), F.lit(5)) == 0
        role[f"role_{fold}"] = F.when(F.col("fold") == fold, 2.0).when(stops, 1.0).otherwise(0.0)
        weight = churn_weight(train) if kind == "classification" else 1.0
        fits.append(params.as_fit(kind, label, f"role_{fold}", 1.0, unseen=2.0, positive_weight=weight))
    booster = boosting.Booster(data.withColumns(role), feats, [label, *role])
    data.unpersist()
    scores = booster.held_out_scores(booster.run(fits), unseen=True)
    if kind == "regression":
        name, found = "rmse", scores.groupBy("fit").agg(F.sqrt(F.avg((F.col("score") - F.col("label")) ** 2)).alias("value"))
    else:
        name, found = "auc", evaluation.auc_by(scores, "fit").withColumnRenamed("auc", "value")
    by_fold = {r["fit"]: r["value"] for r in found.collect()}
    values = [v for v in by_fold.values() if v is not None]
    rows = [(-1, sum(values) / len(values) if values else None), *[(fold, by_fold.get(fold)) for fold in range(k)]]
    return run.spark.createDataFrame(rows, f"fold int, {name} double")


def cross_validate_clv(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE of the revenue model on each held-out fold and their mean (fold -1)."""
    return _cv(Run(spark, source_dir), "regression", supervised.REVENUE_PARAMS)


def cross_validate_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC AUC of the class-weighted churn model on each held-out fold and their mean."""
    return _cv(Run(spark, source_dir), "classification", supervised.CHURN_PARAMS)


# ---------------------------------------------------------------- segments


def saved_segments(run: Run):
    path = posixpath.join(run.workspace.root, "models", "segments")
    if path_exists(run.spark, posixpath.join(path, "_SUCCESS")):
        return clustering.Segments.load(run.spark, path), None
    fm = pp.feature_matrix_of(run)
    seg, costs = clustering.fit_segments(fm, segments.CLUSTER_FEATURES, 5, 10, SEED)
    seg.save(run.spark, path)
    return seg, costs


def fit_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best of ten seeded k-means fits: centroid, size and cost per cluster."""
    run = Run(spark, source_dir)
    seg, _ = saved_segments(run)
    return clustering.cluster_rows(pp.feature_matrix_of(run), seg)


def silhouette_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated mean silhouette for k = 3..8; advisory, the configured k stays 5."""
    run = Run(spark, source_dir)
    fm = pp.feature_matrix_of(run)
    rows = []
    for k in range(3, 9):
        seg, _ = clustering.fit_segments(fm, segments.CLUSTER_FEATURES, k, 10, SEED)
        rows.append((k, clustering.silhouette(fm, seg)))
    best = max(rows, key=lambda t: (t[1], -t[0]))[0]
    return spark.createDataFrame([(k, s, k == best) for k, s in rows], "k int, score double, is_best boolean")


def assign_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest saved centroid under the training-time scaling."""
    run = Run(spark, source_dir)
    seg, _ = saved_segments(run)
    table = customer_table(run)
    return clustering.assign_segments(table, seg).select("customer_id", "behavioral_cluster")


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means cluster, ML value tier and churn override per calibration customer."""
    run = Run(spark, source_dir)
    seg, _ = saved_segments(run)
    preds = run.workspace.read("predictions") if run.workspace.has("predictions") else train(run)
    table = customer_table(run)
    clustered = clustering.assign_segments(table, seg, out="cluster").select("customer_id", "cluster")
    tiers = segments.value_tiers(preds, "predicted_clv_ml").select("customer_id", "clv_tier")
    joined = clustered.join(preds.select("customer_id", "predicted_clv_ml", "p_alive"), "customer_id").join(
        tiers, "customer_id"
    )
    out = segments.churn_override(joined, "p_alive", 0.5).select(
        "customer_id", "cluster", "predicted_clv_ml", "p_alive", "clv_tier"
    )
    ws = run.workspace
    saved = ws.write(out, "segments")
    ws.write(segments.cluster_profile(table.join(clustered, "customer_id")), "cluster_profile_table")
    ws.write(
        segments.tier_summary(saved.withColumnRenamed("predicted_clv_ml", "clv"), "clv", "p_alive"), "tier_summary_table"
    )
    return saved


def repeat_purchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cumulative holdout purchases against the fitted purchase model's expectation.

    For each week w of the holdout period: the calibration customers' actual
    holdout invoices up to the end of that week, and the sum over those
    customers of the expected purchases over the same days (the last week
    ends with the holdout period).  Each customer is expanded to one row per
    week, so the work is spread over the customer partitions.
    """
    import datetime as dt

    run = Run(spark, source_dir)
    bg, _ = fitted_probabilistic(run)
    rfm = pp.calibration_rfm(run)
    days = (dt.date.fromisoformat(run.dates.holdout_end) - dt.date.fromisoformat(run.dates.calibration_end)).days
    weeks = -(-days // 7)
    horizons = rfm.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    span = F.least(F.col("week") * 7, F.lit(days)).cast("double")
    expected = horizons.groupBy("week").agg(
        F.sum(probabilistic.expected_purchases(bg, span)).alias("expected_cumulative")
    )
    start = F.lit(run.dates.holdout_start).cast("date")
    invoices = (
        run.holdout()
        .join(rfm.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id", "invoice")
        .agg(F.min("invoice_date").alias("t"))
        .withColumn("week", (F.floor(F.date_diff(F.to_date("t"), start) / 7) + 1).cast("int"))
        .groupBy("week")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    weekly = expected.join(invoices, "week", "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    # One row per week: a window over a few dozen rows.
    upto = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.select(
        F.col("week").cast("int").alias("week"),
        F.sum("actual").over(upto).cast("bigint").alias("actual_cumulative"),
        "expected_cumulative",
    )
