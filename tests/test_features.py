"""RFM and behavioural features on hand-computed inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.operators import behavior, rfm
from tests.fixtures import five_customer_lines, lines

AS_OF_DATE = "2010-12-31"
AS_OF = "2010-12-31 00:00:00"

# Expected values at the as-of date, worked out apart from the library.
EXPECTED = {
    "frequency": {501: 3, 502: 0, 503: 2, 504: 1, 505: 4},
    "recency": {501: 82, 502: 0, 503: 154, 504: 360, 505: 257},
    "T": {501: 333, 502: 142, 503: 243, 504: 361, 505: 303},
    "monetary_value": {501: 23.666667, 502: 0, 503: 21, 504: 60, 505: 26.75},
    "n_orders": {501: 4, 502: 1, 503: 3, 504: 2, 505: 5},
    "avg_basket_size": {501: 1.5, 502: 1, 503: 1, 504: 1, 505: 1},
    "avg_basket_value": {501: 23.25, 502: 21, 503: 18, 504: 61, 505: 23.2},
    "max_single_transaction": {501: 35, 502: 21, 503: 22, 504: 62, 505: 40},
    "days_since_last_purchase": {501: 251, 502: 142, 503: 89, 504: 1, 505: 46},
    "lifecycle_stage": {501: 0.246246, 502: 0, 503: 0.633745, 504: 0.99723, 505: 0.848185},
    "weekend_purchase_ratio": {501: 0.25, 502: 0, 503: 1, 504: 0, 505: 0},
    "category_breadth": {501: 3, 502: 1, 503: 2, 504: 2, 505: 3},
    "category_concentration": {501: 0.338189, 502: 1, 503: 0.517147, 504: 0.500134, 505: 0.497473},
    "inter_purchase_time_mean": {501: 27.333333, 502: 0, 503: 77, 504: 360, 505: 64.25},
    "inter_purchase_time_std": {501: 10.402991, 502: 0, 503: 70, 504: 0, 505: 70.460539},
    "inter_purchase_time_trend": {501: -1, 502: 0, 503: 140, 504: 0, 505: -55.5},
    "monetary_trend": {501: 0.5, 502: 0, 503: 5, 504: -2, 505: 6.5},
    "monetary_cv": {501: 0.300114, 502: 0, 503: 0.240027, 504: 0.016393, 505: 0.447446},
    "basket_size_trend": {501: -0.6, 502: 0, 503: 0, 504: 0, 505: 0},
    "purchase_velocity_recent_vs_early": {501: 1, 502: 1, 503: 0.5, 504: 1, 505: 4},
}


@pytest.fixture(scope="module")
def five(spark):
    tx = five_customer_lines(spark)
    r = rfm.rfm_summary(tx, AS_OF_DATE)
    b = behavior.behavioral_features(tx, AS_OF)
    return {row["customer_id"]: row.asDict() for row in r.join(b, "customer_id").collect()}


@pytest.mark.parametrize("feature", sorted(EXPECTED))
def test_five_customer_features(five, feature):
    for cust, want in EXPECTED[feature].items():
        assert five[cust][feature] == pytest.approx(want, abs=1e-5), (cust, feature)


def test_late_evening_and_early_morning_are_two_days_but_no_gap(spark):
    tx = lines(
        spark,
        [
            (1, "A", dt.datetime(2010, 3, 1, 23, 0), "11111", 1, 5),
            (1, "B", dt.datetime(2010, 3, 2, 1, 0), "11111", 1, 5),
        ],
    )
    r = rfm.rfm_summary(tx, "2010-04-01").first()
    b = behavior.behavioral_features(tx, "2010-04-01 00:00:00").first()
    assert (r["frequency"], r["recency"]) == (1, 1)
    assert b["inter_purchase_time_mean"] == 0


def test_two_invoices_at_one_instant(spark):
    ts = dt.datetime(2010, 3, 1, 10, 0)
    tx = lines(spark, [(1, "A", ts, "11111", 1, 5), (1, "B", ts, "22222", 1, 5)])
    r = rfm.rfm_summary(tx, "2010-04-01").first()
    b = behavior.behavioral_features(tx, "2010-04-01 00:00:00").first()
    assert r["frequency"] == 0
    assert b["n_orders"] == 2
    assert b["purchase_velocity_recent_vs_early"] == 0


def test_hot_customer_sequence_matches_plain_window(spark):
    """A customer with most invoices, spread over many hours, is numbered exactly."""
    from pyspark.sql import Window

    rows = []
    base = dt.datetime(2010, 1, 1)
    for i in range(3000):
        rows.append((7, f"H{i:05d}", base + dt.timedelta(minutes=17 * i), "11111", 1, 2))
    for c in range(20):
        for i in range(5):
            rows.append((100 + c, f"C{c}-{i}", base + dt.timedelta(days=3 * i, hours=c), "22222", 1, 3))
    # Ties in time are broken by invoice number.
    rows.append((7, "H99999", base, "11111", 1, 2))
    tx = lines(spark, rows)
    got = behavior.invoice_rollup(tx).select("customer_id", "invoice", "k")
    w = Window.partitionBy("customer_id").orderBy("invoice_time", "invoice")
    want = behavior.invoice_totals(tx).select("customer_id", "invoice", F.row_number().over(w).alias("k"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lines_are_shuffled_once_for_invoice_totals(spark):
    day = dt.datetime(2010, 1, 1)
    tx = lines(spark, [(1, "A", day, "11111", 1, 2), (1, "A", day, "11111", 1, 3), (1, "A", day, "22222", 1, 4), (2, "A", day, "11111", 1, 5)])
    totals = behavior.invoice_totals(tx)
    totals.createOrReplaceTempView("invoice_totals_under_test")
    plan = spark.sql("EXPLAIN SELECT * FROM invoice_totals_under_test").first()[0]
    assert plan.count("Exchange hashpartitioning") == 1
    assert {(r["customer_id"], r["total_value"], r["n_items"]) for r in totals.collect()} == {(1, 9.0, 2), (2, 5.0, 1)}
