"""Each query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from patronage.plans import campaigns, features, prepare, probabilistic, reports
from patronage.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

QUERIES = {
    "load_extracts": prepare.load_extracts,
    "drop_non_products": prepare.drop_non_products,
    "dedupe_lines": prepare.dedupe_lines,
    "clean_transactions": prepare.clean_transactions,
    "cleaning_audit": prepare.cleaning_audit,
    "prepare_transactions": prepare.prepare_transactions,
    "dataset_summary": prepare.dataset_summary,
    "numeric_profile": prepare.numeric_profile,
    "rfm_summary": features.rfm_summary,
    "holdout_actuals": features.holdout_actuals,
    "churn_labels": features.churn_labels,
    "rfm_overview": features.rfm_overview,
    "invoice_rollup": features.invoice_rollup,
    "basket_features": features.basket_features,
    "timing_features": features.timing_features,
    "category_mix": features.category_mix,
    "purchase_gap_stats": features.purchase_gap_stats,
    "trend_features": features.trend_features,
    "behavioral_features": features.behavioral_features,
    "build_customer_features": features.build_customer_features,
    "best_repeat_customers": features.best_repeat_customers,
    "cohort_retention": features.cohort_retention,
    "score_probabilistic": probabilistic.score_probabilistic,
    "discounted_clv": probabilistic.discounted_clv,
    "class_weights": reports.class_weights,
    "roc_curve": probabilistic.roc_curve,
    "roc_auc": probabilistic.roc_auc,
    "youden_threshold": probabilistic.youden_threshold,
    "classification_report": probabilistic.classification_report,
    "alive_confusion": probabilistic.alive_confusion,
    "alive_summary": probabilistic.alive_summary,
    "independence_check": probabilistic.independence_check,
    "name_segments": reports.name_segments,
    "cluster_profile": reports.cluster_profile,
    "peer_comparison": reports.peer_comparison,
    "scenario_bounds": reports.scenario_bounds,
    "scenario_changes": reports.scenario_changes,
    "reconcile_extracts": campaigns.reconcile_extracts,
}

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(n for n in SQL if n in QUERIES))
def test_matches_reference_sql(spark, medium_dir, name):
    df = QUERIES[name](spark, medium_dir)
    rows = df.collect()
    cols, duck = duckdb_rows(medium_dir, SQL[name])
    assert_same_rows(rows, df.columns, cols, duck)


@pytest.mark.parametrize("name", sorted(n for n in SQL if n in QUERIES))
def test_matches_reference_sql_on_odd_rows(spark, name):
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    df = QUERIES[name](spark, folder)
    rows = df.collect()
    cols, duck = duckdb_rows(folder, SQL[name])
    assert_same_rows(rows, df.columns, cols, duck)


def test_every_sql_file_has_a_query():
    assert set(SQL) <= set(QUERIES)
