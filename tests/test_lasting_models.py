"""Models and snapshots stay in use when new files arrive."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from patronage.operators.supervised import BoostParams
from patronage.plans import models, scoring
from patronage.plans.context import Run
from patronage.sources import extracts

TABLES = ["invoice_lines", "invoice_lines_archive", "fee_codes", "segment_names", "what_if_scenarios"]


@pytest.fixture(scope="module")
def folder(small_dir, tmp_path_factory):
    """The small tables in a folder of their own, each table a folder of files."""
    root = tmp_path_factory.mktemp("shop")
    for name in TABLES:
        source = os.path.join(small_dir, f"{name}.parquet")
        if os.path.isdir(source):
            shutil.copytree(source, root / f"{name}.parquet")
        else:
            (root / f"{name}.parquet").mkdir()
            shutil.copy(source, root / f"{name}.parquet" / "part-0.parquet")
    return str(root)


def test_scoring_fails_without_models_and_snapshots(spark, folder):
    for job in (scoring.score_customers, scoring.what_if_analysis):
        with pytest.raises(FileNotFoundError, match="no models"):
            job(spark, folder)
    for job in (scoring.latest_snapshot, scoring.dashboard_refresh, scoring.monitor_scoring):
        with pytest.raises(FileNotFoundError, match="no scoring snapshot"):
            job(spark, folder)


def test_new_files_are_scored_with_the_models_trained_before(spark, folder):
    before = Run(spark, folder)
    few = BoostParams(rounds=5, depth=2)
    models.saved_models(before, revenue_params=few, churn_params=few)
    trained = models.train_customer_models(spark, folder)
    first = scoring.score_customers(spark, folder)
    assert first.count() == trained.count()
    assert first.where("predicted_clv_ml is null or churn_probability_ml not between 0 and 1").isEmpty()

    # A made-up purchase after the last day that was scored.
    late = [("999001", "11111", "cup", 2, dt.datetime(2011, 11, 30, 12), 1.5, 999_999, "UK")]
    spark.createDataFrame(late, extracts.CURRENT_SCHEMA).write.mode("append").parquet(f"{folder}/invoice_lines.parquet")
    after = Run(spark, folder)
    assert after.workspace.root != before.workspace.root
    assert models.published_root(after) == before.workspace.root
    scoring.write_scoring_run(after, after.in_periods())
    store = spark.read.parquet(os.path.join(scoring.snapshot_root(after), "scores"))
    assert store.select("run_date").distinct().count() == 2
    newest = scoring.latest_snapshot(spark, folder)
    assert newest.where("customer_id = 999999").count() == 1
    report = {r["check"]: r for r in scoring.monitor_scoring(spark, folder).collect()}
    assert report["coverage"]["value"] == 1.0 and "overall" in report
    board = scoring.dashboard_refresh(spark, folder)
    assert board.count() == newest.count()
    assert board.where("clv_percentile is null or clv_percentile not between 0 and 100").isEmpty()
