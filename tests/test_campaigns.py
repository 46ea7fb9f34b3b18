"""Returns, diverging extracts and campaign reports on small tables with worked-out answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from patronage.operators import campaigns, returns
from patronage.operators.cleaning import CleaningRules, clean_transactions

NOON = dt.datetime(2011, 3, 1, 12)
LINES = (
    "source string, invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, "
    "price double, customer_id long, country string, line_order long"
)


def lines_of(spark, rows):
    """Lines from (source, invoice, stock code, quantity, time, price, customer)."""
    return spark.createDataFrame(
        [(src, inv, code, "Mug", n, when, price, who, "Malta", i) for i, (src, inv, code, n, when, price, who) in enumerate(rows)], LINES
    )


def test_return_rates(spark):
    tx = lines_of(spark, [
        ("archive", "1", "20001", 10, NOON, 2.0, 7),
        ("archive", "C2", "20001", -4, NOON, 2.0, 7), ("current", "C2", "20001", -4, NOON, 2.0, 7),  # in both extracts
        ("current", "3", "20002", -1, NOON, 1.5, 7),  # returned without a cancellation invoice
        ("current", "C4", "20001", 3, NOON, 2.0, 7),  # neither sale nor return
        ("current", "C5", "post", -1, NOON, 9.0, 7),  # a fee taken back
        ("current", "C6", "20001", None, NOON, 2.0, 7), ("current", "C7", "20001", -1, NOON, 0.0, 7),
        ("current", "C8", "20001", -5, NOON, 3.0, 8),  # returns only
        ("current", "9", "20001", 2, NOON, 3.0, 9),  # sales only
        ("current", "C10", "20001", -2, NOON, 3.0, None),
        ("current", "C11", "20001", -2, NOON, None, 9),  # worth nothing known
    ])
    rules = CleaningRules(spark.createDataFrame([("POST",)], "stock_code string"))
    rates = returns.return_rates(clean_transactions(tx, rules), returns.returned_lines(tx, rules))
    assert [tuple(r) for r in rates.orderBy("customer_id").collect()] == [
        (7, Decimal(20), Decimal("9.5"), Decimal("10.5"), 0.475, 2),
        (8, Decimal(0), Decimal(15), Decimal(-15), None, 1),
        (9, Decimal(6), Decimal(0), Decimal(6), 0.0, 1),
    ]


def test_reconcile(spark):
    day = dt.datetime(2010, 12, 3, 9)
    both = lambda *line: [("archive", *line), ("current", *line)]
    rows = [
        *both("1", "a", 1, day, 2.0, 5), *both("1", "a", 1, day, 2.0, 5), *both("1", "b", None, day, None, None),
        ("archive", "1", "c", 1, day, 2.0, 5), ("current", "1", "c", 1, day, None, 5),
        ("archive", "1", "d", 1, None, 2.0, 5), ("current", "1", "d", 1, day, 2.0, 5),
        ("current", "2", "a", 1, day, 2.0, 5), ("archive", "3", "a", 1, NOON, 2.0, 5),
    ]
    found = returns.reconcile(returns.compare_extracts(lines_of(spark, rows), "2010-12-01", "2010-12-09"))
    assert [tuple(r) for r in found.orderBy("invoice").collect()] == [("1", 3, 1, 1, 1), ("2", 0, 0, 1, 0)]


def test_reactivated(spark):
    rows = [
        (1, "Regulars", "Gold", 0.4, 2, Decimal(30)), (1, "Regulars", "Gold", 0.1, 0, Decimal(0)),
        (1, "Regulars", "Gold", 0.5, 4, Decimal(99)), (2, "Rare", "Bronze", 0.2, 0, Decimal(0)), (3, "New", "Gold", 1.0, 0, Decimal(0)),
    ]
    table = spark.createDataFrame(
        rows, "cluster int, segment_name string, clv_tier string, p_alive double, holdout_frequency long, holdout_revenue decimal(38,4)"
    )
    assert [tuple(r) for r in campaigns.reactivated(table).orderBy("cluster").collect()] == [
        (1, "Regulars", "Gold", 2, 1, 0.5, Decimal(30)), (2, "Rare", "Bronze", 1, 0, 0.0, Decimal(0))
    ]


def test_spend_model_check(spark):
    customers = spark.createDataFrame(
        [(1, 1, 10.0), (2, 3, 20.0), (3, 2, 40.0), (4, 0, 5.0), (5, 13, 8.0)], "customer_id long, frequency long, expected_avg_value double"
    )
    days = spark.createDataFrame([(2, 10.0), (2, 20.0), (3, 25.0), (4, 7.0), (5, 0.0)], "customer_id long, spend double")
    assert [tuple(r) for r in campaigns.spend_model_check(customers, days).orderBy("frequency_band").collect()] == [
        ("1", 1, 0, None, None, None), ("13+", 1, 1, 8.0, 0.0, None), ("2-3", 2, 2, 30.0, 20.0, 50.0)
    ]


def test_targeting_gains(spark):
    rows = [(i, float(v), Decimal(r)) for i, (v, r) in enumerate([(5, 0), (9, 10), (5, 30), (1, 60)])]
    customers = spark.createDataFrame(rows, "customer_id long, value double, revenue decimal(18,4)")
    gains = campaigns.targeting_gains(customers, {"model": "value", "perfect": "revenue"}, "revenue", tops=(1, 10, 50, 100))
    found = {(r["ranking"], r["top_pct"]): (r["customers"], r["reached_revenue"], r["revenue_share"], r["lift"]) for r in gains.collect()}
    # Of the two customers with value 5 the lower id goes first.
    assert found["model", 1] == found["model", 10] == (1, Decimal(10), 0.1, 0.4)
    assert found["model", 50] == (2, Decimal(10), 0.1, 0.2)
    assert found["perfect", 50] == (2, Decimal(90), 0.9, 1.8)
    assert found["model", 100] == found["perfect", 100] == (4, Decimal(100), 1.0, 1.0)
    unsold = campaigns.targeting_gains(customers.withColumn("revenue", customers["revenue"] * 0), {"model": "value"}, "revenue")
    assert {(r["revenue_share"], r["lift"]) for r in unsold.collect()} == {(None, None)}


def test_campaign_targets(spark):
    scored = spark.createDataFrame(
        [(1, "Gold", 100.0, 0.5, "a"), (2, "Gold", 100.0, 0.5, "b"), (3, "Silver", 80.0, 0.9, "c")],
        "customer_id long, clv_tier string, predicted_clv_ml double, churn_probability_ml double, top_3_shap_drivers string",
    )
    gains = spark.createDataFrame([(1, 1, 5.0), (2, 1, 5.0), (3, 1, 4.0), (1, 2, 0.0), (2, 2, -3.0)], "scenario_id long, customer_id long, delta_clv double")
    found = campaigns.campaign_targets(scored, gains).orderBy("target_rank")
    columns = ["target_rank", "customer_id", "value_at_risk", "best_scenario_id", "scenario_gain", "top_3_shap_drivers"]
    assert [tuple(r) for r in found.select(columns).collect()] == [
        (1, 3, pytest.approx(72.0), None, None, "c"), (2, 1, 50.0, 1, 5.0, "a"), (3, 2, 50.0, None, None, "b")
    ]
