"""Boosted trees against a search over all splits, and between their ways of running."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from patronage.operators import evaluation
from patronage.operators.boosting import BINS, Boosted, Booster, Fit, best_splits, grow_here

FEATURES = ["f0", "f1", "f2"]


@pytest.fixture(scope="module")
def customers(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 3)).round(2)
    revenue = 50 * x[:, 0] + np.where(x[:, 1] > 0, 40, -10) * x[:, 2] + rng.normal(scale=5, size=900)
    churned = (x[:, 1] + x[:, 0] * x[:, 2] > 0).astype(float)
    table = pd.DataFrame({**dict(zip(FEATURES, x.T)), "revenue": revenue, "churned": churned, "role": np.arange(900) % 5.0})
    return spark.createDataFrame(table)


def best_by_trying(bins, g, h, rows, fit):
    """(gain, feature, cut) over every feature and cut of the given rows."""
    worth = lambda at: max(abs(g[at].sum()) - fit.l1, 0) ** 2 / (h[at].sum() + fit.l2)
    best = (0.0, -1, -1)
    for feature in range(bins.shape[1]):
        for cut in range(BINS - 1):
            left, right = rows[bins[rows, feature] <= cut], rows[bins[rows, feature] > cut]
            if min(len(left), len(right)) >= max(1, fit.min_rows):
                gain = worth(left) + worth(right) - worth(rows)
                if gain > best[0] + 1e-7:
                    best = (gain, feature, cut)
    return best


def test_split_is_the_best_of_all():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 9, (60, 3))
    for fit in (Fit("regression", "y"), Fit("regression", "y", min_rows=20, l1=0.7, l2=3.0)):
        g, h = rng.normal(size=60), rng.random(60)
        sums = np.zeros((1, 3, 3, BINS))
        for i, feature in np.ndindex(60, 3):
            sums[0, :, feature, bins[i, feature]] += g[i], h[i], 1
        found = best_splits(sums, fit, np.ones(3, dtype=bool))[0]
        gain, feature, cut = best_by_trying(bins, g, h, np.arange(60), fit)
        assert found[0] == pytest.approx(gain) and tuple(found[1:3]) == (feature, cut)
        assert found[8] == 60


def test_leaves_with_the_largest_gain_are_split_first():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 12, (400, 3)).astype(np.uint8)
    label = bins[:, 0] * 2.0 + (bins[:, 1] > 5) * bins[:, 2] + rng.normal(size=400)
    fit = Fit("regression", "y", rounds=1, leaves=9, depth=30, subsample=1.0, colsample=1.0, min_rows=10)
    tree = grow_here(Boosted(fit, 0.0), bins, {"y": label}, None).trees[0]
    g, h, leaves = -label, np.ones(400), [np.arange(400)]
    while len(leaves) < 9:
        tried = [best_by_trying(bins, g, h, rows, fit) for rows in leaves]
        i = max(range(len(leaves)), key=lambda i: tried[i][0])
        _, feature, cut = tried[i]
        rows = leaves.pop(i)
        leaves += [rows[bins[rows, feature] <= cut], rows[bins[rows, feature] > cut]]
    places = tree.places(bins)
    assert {frozenset(np.flatnonzero(places == p)) for p in set(places)} == {frozenset(rows) for rows in leaves}


def fits():
    more = dict(rate=0.3, subsample=1.0, patience=5)
    return [
        Fit("regression", "revenue", "role", 0.0, rounds=12, depth=3, **more),
        Fit("classification", "churned", "role", 1.0, unseen=2.0, positive_weight=2.0, rounds=14, leaves=8, depth=9, min_rows=5, **more),
    ]


def test_blocks_change_nothing_and_mllib_predicts_the_same(spark, customers, tmp_path):
    columns = ["revenue", "churned", "role"]
    one = Booster(customers, FEATURES, columns)
    here = one.run(fits())
    many = Booster(customers, FEATURES, columns, block_rows=250, local_rows=0)
    assert many.blocks > 1
    for a, b in zip(here, many.run(fits())):
        assert a.losses == pytest.approx(b.losses) and a.losses[-1] < 0.5 * a.losses[0]
        assert [t.feature for t in a.trees] == [t.feature for t in b.trees]
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(customers)
    for i, (model, role) in enumerate(zip(here, (0, 1))):
        out = one.to_mllib(model, str(tmp_path / str(i))).transform(vectors.where(F.col("role") == role)).toPandas()
        value = out["prediction"] if i == 0 else out["probability"].map(lambda p: np.log(p[1] / p[0]))
        assert sorted(value) == pytest.approx(sorted(one.held_out_scores([model]).toPandas()["score"]))


def test_trees_over_few_rows_need_one_job_each(spark, customers):
    booster = Booster(customers, FEATURES, ["revenue", "churned", "role"], block_rows=700, local_rows=0)
    assert booster.blocks == 2
    fit = Fit("regression", "revenue", "role", 0.0, rounds=8, depth=5)
    spark.sparkContext.setJobGroup("few_rows", "trees over two blocks")
    try:
        model = booster.run([fit])[0]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.trees) == 8 and max(len(t.feature) for t in model.trees) > 15
    # One a tree, a second one for the first tree, and a few to find the mean and to store predictions.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few_rows")) <= 8 + 10


def test_models_grow_in_one_job_over_several_blocks(spark, customers):
    columns = ["revenue", "churned", "role"]
    booster, apart = Booster(customers, FEATURES, columns, block_rows=250), Booster(customers, FEATURES, columns, block_rows=250, local_rows=0)
    assert booster.blocks > 1
    drawn = [Fit("regression", "revenue", "role", 0.0, rounds=9, depth=3), Fit("classification", "churned", "role", 1.0, rounds=9, depth=3)]
    spark.sparkContext.setJobGroup("several_blocks", "trees over several blocks")
    try:
        here = booster.run(drawn)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # The mean takes two jobs at most; the shuffle of blocks and the growing are others.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("several_blocks")) <= 5
    for a, b in zip(here, apart.run(drawn)):
        assert len(a.trees) == 9 and a.losses == pytest.approx(b.losses)
        assert [(t.feature, t.cut) for t in a.trees] == [(t.feature, t.cut) for t in b.trees]


def test_fits_can_pause(customers):
    booster = Booster(customers, FEATURES, ["revenue", "churned", "role"])
    paused = booster.run(fits(), until=4)
    assert [len(m.trees) for m in paused] == [4, 4]
    assert [m.losses for m in booster.run([], models=paused)] == [m.losses for m in booster.run(fits())]


def test_auc_of_many_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(rng.integers(0, 6)), float(rng.random() < 0.4)) for g in range(4) for _ in range(80)] + [(9, 1.0, 1.0)]
    found = {r["g"]: r["auc"] for r in evaluation.auc_by(spark.createDataFrame(rows, "g int, score double, label double"), "g").collect()}
    for g in range(4):
        pos = [s for k, s, l in rows if k == g and l == 1]
        neg = [s for k, s, l in rows if k == g and l == 0]
        assert found[g] == pytest.approx(np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg]))
    assert found[9] is None
