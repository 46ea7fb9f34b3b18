from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from conftest import as_documents

from patronage.llm.crf import ChainModel, fit, marginals
from patronage.llm.quality import score_quality, train_quality_model
from patronage.llm.queries import quality_scores


def slow_marginals(unary, model):
    """Sum over all labellings of one chain."""
    weight = np.zeros(len(unary))
    total = 0.0
    for labels in product((0, 1), repeat=len(unary)):
        pairs = list(zip(labels, labels[1:]))
        score = np.dot(unary, labels) + model.stay_good * pairs.count((1, 1)) + model.stay_bad * pairs.count((0, 0))
        weight += np.exp(score) * np.array(labels)
        total += np.exp(score)
    return weight / total


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(2)
    model = ChainModel(np.zeros(0), 0.8, -0.3)
    lengths = np.array([1, 6, 3, 1, 8])
    starts = np.cumsum(lengths) - lengths
    unary = rng.normal(size=lengths.sum())
    expected = np.concatenate([slow_marginals(unary[s : s + n], model) for s, n in zip(starts, lengths)])
    assert marginals(unary, starts, lengths, model) == pytest.approx(expected)


def test_fit_separates_chains():
    rng = np.random.default_rng(4)
    good = np.arange(80) % 2
    lengths = np.full(80, 5)
    starts = np.cumsum(lengths) - lengths
    features = np.hstack([np.ones((400, 1)), np.repeat(good, 5)[:, None] + 0.5 * rng.normal(size=(400, 1))])
    model = fit(features, starts, lengths, good)
    found = marginals(features @ model.weights, starts, lengths, model)[starts] > 0.5
    assert (found == good).mean() > 0.9


def test_held_out_documents(spark, medium_dir):
    scores = quality_scores(spark, medium_dir).toPandas()
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    assert len(scores) == documents.count()
    judged = scores[scores["held_out"]].merge(spark.read.parquet(f"{medium_dir}/labels.parquet").toPandas(), on="doc_id")
    good, bad = (judged.loc[judged["quality"] == q, "score"].to_numpy() for q in (1, 0))
    assert len(bad) and (good[:, None] > bad).mean() > 0.95
    assert (scores.loc[scores["doc_id"].isin(judged.loc[judged["quality"] == 1, "doc_id"]), "predicted"]).mean() > 0.95


def test_odd_texts(spark, odd_documents):
    labels = spark.createDataFrame([(7, 1), (10, 1), (12, 0), (2, 0), (None, 1), (8, None)], "doc_id long, quality int")
    found = score_quality(odd_documents.withColumnRenamed("source", "score"), train_quality_model(odd_documents, labels))
    rows = found.collect()
    assert len(rows) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    untaught = score_quality(odd_documents, train_quality_model(odd_documents, labels.where("false")))
    assert {r["score"] for r in untaught.collect()} == {0.5}
    assert score_quality(as_documents(spark, []), ChainModel(np.zeros(30))).count() == 0
