"""Tree models and segments on generated data with a planted signal."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.operators import clustering, scaling, supervised


def test_best_round_waits_for_patience():
    losses = [5, 4, 3, 3.5, 3.6, 3.7, 3.8]
    assert supervised.best_round(losses, 3) == (3, True)
    assert supervised.best_round(losses[:4], 3) == (3, False)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    n = 600
    X = rng.normal(size=(n, 3))
    revenue = np.maximum(0, 100 + 60 * X[:, 0] + rng.normal(scale=10, size=n))
    churned = (X[:, 1] + rng.normal(scale=0.5, size=n) > 0).astype(int)
    rows = [(i, float(a), float(b), float(c), float(r), int(ch), i % 5 == 0) for i, ((a, b, c), r, ch) in enumerate(zip(X, revenue, churned))]
    return spark.createDataFrame(rows, "customer_id long, f0 double, f1 double, f2 double, revenue double, churned int, is_val boolean")


def test_trees_learn_the_signal_and_survive_reloading(spark, planted):
    feats = ["f0", "f1", "f2"]
    scaler = scaling.fit_robust(planted, feats)
    vec = supervised.prepared_vectors(planted, feats, scaler)
    params = supervised.BoostParams(rounds=40, depth=3, rate=0.2, patience=10)
    rev = vec.withColumn("label", F.col("revenue"))
    rev_model, k = supervised.fit_with_patience(rev.where(~F.col("is_val")), rev.where("is_val"), "regression", params)
    assert 1 <= k <= 40
    ch = vec.withColumn("label", F.col("churned").cast("double")).withColumn("weight", F.lit(1.0))
    churn_model, _ = supervised.fit_with_patience(ch.where(~F.col("is_val")), ch.where("is_val"), "classification", params, "weight")
    models = supervised.TreeModels(feats, scaler, rev_model, churn_model, k, 0)
    scored = supervised.score_ml(planted, models).join(planted, "customer_id").where("is_val")
    stats = scored.agg(
        F.avg(F.abs(F.col("predicted_clv_ml") - F.col("revenue"))).alias("mae"),
    ).first()
    train_mean = planted.where(~F.col("is_val")).agg(F.avg("revenue")).first()[0]
    base = planted.where("is_val").agg(F.avg(F.abs(F.col("revenue") - F.lit(train_mean)))).first()[0]
    assert stats["mae"] < base
    path = os.path.join(tempfile.mkdtemp(prefix="models-"), "m")
    models.save(path)
    again = supervised.TreeModels.load(spark, path)
    a = {r["customer_id"]: (r["predicted_clv_ml"], r["churn_probability_ml"]) for r in supervised.score_ml(planted, models).collect()}
    b = {r["customer_id"]: (r["predicted_clv_ml"], r["churn_probability_ml"]) for r in supervised.score_ml(planted, again).collect()}
    assert a == b
    with pytest.raises(ValueError, match="f1"):
        supervised.score_ml(planted.drop("f1"), again)


def test_missing_saved_parts_are_named(spark):
    with pytest.raises(FileNotFoundError, match="revenue"):
        supervised.TreeModels.load(spark, tempfile.mkdtemp(prefix="empty-"))


def test_segments_assign_the_same_cluster_to_a_subset(spark, planted):
    feats = ["f0", "f1", "f2"]
    seg, costs = clustering.fit_segments(planted, feats, 3, 3, 42)
    assert seg.centroids == sorted(seg.centroids)
    full = {r["customer_id"]: r["behavioral_cluster"] for r in clustering.assign_segments(planted, seg).collect()}
    part = clustering.assign_segments(planted.where("customer_id % 7 = 0"), seg).collect()
    assert all(full[r["customer_id"]] == r["behavioral_cluster"] for r in part)
    rows = clustering.cluster_rows(planted, seg).collect()
    assert sum(r["size"] for r in rows) == 600
    assert sum(r["cost"] for r in rows) <= min(costs) * (1 + 1e-6)
    with pytest.raises(ValueError, match="f2"):
        clustering.assign_segments(planted.drop("f2"), seg)


def test_kept_rounds_have_the_measured_loss(spark, planted):
    feats = ["f0", "f1", "f2"]
    vec = supervised.prepared_vectors(planted, feats, scaling.fit_robust(planted, feats)).persist()
    params = supervised.BoostParams(rounds=20, depth=3, rate=0.3)
    for kind, label, loss in (("regression", "revenue", ["squared"]), ("classification", "churned", [])):
        rows = vec.withColumn("label", F.col(label).cast("double"))
        whole = supervised._estimator(kind, params, params.rounds, None).fit(rows)
        kept = supervised.first_rounds(spark, whole, 7)
        assert kept.getNumTrees == 7
        measured = list(whole.evaluateEachIteration(rows, *loss))[:7]
        assert list(kept.evaluateEachIteration(rows, *loss)) == pytest.approx(measured, rel=1e-12)
        assert kept.featureImportances.size == 3


def test_forecast_fits_run_beside_the_tree_models(spark, small_dir, monkeypatch, tmp_path):
    import threading

    from patronage.plans import models
    from patronage.plans.context import Run

    # Each fit waits for the others, so that it fails when they only start after it.
    met = threading.Barrier(3, timeout=120)
    for name in ("fitted_probabilistic", "saved_models", "saved_segments"):
        fit = getattr(models, name)
        monkeypatch.setattr(models, name, lambda run, fit=fit, **more: (met.wait(), fit(run, **more))[1])
    scored = models.train(Run(spark, small_dir, root=str(tmp_path)))
    assert scored.count() == models.labelled_matrix(Run(spark, small_dir, root=str(tmp_path))).count()
