"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

import pytest

from patronage.operators import behavior, cleaning, rfm
from patronage.plans.context import Run


def plan_text(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return Run(spark, small_dir)


def test_feature_plans_stay_distributed_and_in_the_jvm(spark, run):
    cal = run.calibration()
    for df in (rfm.rfm_summary(cal, "2011-06-30"), behavior.behavioral_features(cal, "2011-07-01 00:00:00")):
        text = plan_text(spark, df)
        assert "SinglePartition" not in text
        assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|PythonUDF", text)


def test_cleaning_pushes_filters_to_the_scan(spark, run):
    text = plan_text(spark, cleaning.clean_transactions(run.raw_lines(with_order=True), run.rules()))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(customer_id\)", text)


def test_line_shuffle_is_keyed_on_customer_and_invoice(spark, run):
    text = plan_text(spark, cleaning.clean_transactions(run.raw_lines(with_order=True), run.rules()))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert keys and all("invoice" in k for k in keys)


def test_calibration_jobs_prune_the_holdout_partition(spark, run):
    text = plan_text(spark, run.calibration())
    assert re.search(r"PartitionFilters: \[[^\]]*calibration", text)


def test_scoring_the_calibration_lines_passes_over_them_once_for_their_invoices(spark, small_dir, monkeypatch, tmp_path):
    from patronage.operators import behavior
    from patronage.plans import features, probabilistic
    from patronage.plans.context import Run

    run, passes, totals = Run(spark, small_dir, root=str(tmp_path)), [], behavior.invoice_totals
    monkeypatch.setattr(behavior, "invoice_totals", lambda tx: (passes.append(1), totals(tx))[1])
    features.customer_table(run)
    kept = probabilistic.calibration_scoring_features(run)
    assert len(passes) == 1
    anew = probabilistic.scoring_features_of(run, run.calibration())
    rows = lambda df: sorted(tuple(round(v, 9) for v in r) for r in df.collect())
    assert rows(kept) == rows(anew)
