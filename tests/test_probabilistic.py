"""Purchase-model formulas against hand-checked values and fits on generated data."""

from __future__ import annotations

import numpy as np
import pytest

from patronage.operators import probabilistic as P

MODEL = P.BgNbd(r=0.243, alpha=4.414, a=0.793, b=2.426)

# (x, recency, T, horizon, p_alive, expected purchases); values checked
# against a Monte Carlo average over the dropout posterior.
CASES = [
    (2, 30.43, 38.86, 39, 0.726579, 1.226028),
    (0, 0.0, 38.86, 39, 1.0, 0.195098),
    (5000, 38.86, 38.86, 39, 0.999841, 3435.849363),
    (0, 0.0, 0.0, 180, 1.0, 2.976128),
]


def test_p_alive_and_expected_purchases(spark):
    df = spark.createDataFrame(
        [(float(x), tx, T, float(h)) for x, tx, T, h, _, _ in CASES], "frequency double, recency double, T double, h double"
    )
    rows = df.select(P.p_alive(MODEL).alias("p"), P.expected_purchases(MODEL, P.F.col("h")).alias("y")).collect()
    for row, (_, _, _, _, p, y) in zip(rows, CASES):
        assert row["p"] == pytest.approx(p, abs=1e-6)
        assert row["y"] == pytest.approx(y, rel=1e-5)


def test_bgnbd_fit_recovers_generating_parameters(spark):
    rng = np.random.default_rng(3)
    r, alpha, a, b = 0.8, 20.0, 0.6, 2.5
    n = 4000
    lam = rng.gamma(r, 1 / alpha, n)
    p = rng.beta(a, b, n)
    T = rng.uniform(100, 300, n).round()
    rows = []
    for i in range(n):
        t, x, tx = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / lam[i])
            if t > T[i]:
                break
            x, tx = x + 1, t
            if rng.random() < p[i]:
                break
        rows.append((i, x, float(round(tx)), float(T[i])))
    rfm = spark.createDataFrame(rows, "customer_id long, frequency long, recency double, T double")
    model, _, rep = P.fit_bgnbd(rfm, penalizer=0.0)
    assert rep.converged
    assert model.r == pytest.approx(r, rel=0.25)
    assert model.a == pytest.approx(a, rel=0.4)


def test_fit_is_insensitive_to_partitioning(spark):
    rows = [(i, i % 7, float(i % 7) * 3, 60.0 + i % 11) for i in range(300)]
    rfm = spark.createDataFrame(rows, "customer_id long, frequency long, recency double, T double")
    m1, _, _ = P.fit_bgnbd(rfm)
    m2, _, _ = P.fit_bgnbd(rfm.repartition(5))
    assert m1.r == pytest.approx(m2.r, rel=1e-6) and m1.b == pytest.approx(m2.b, rel=1e-6)


def test_repeat_purchase_curve_ends_at_the_holdout_invoices(spark, small_dir):
    from pyspark.sql import functions as F

    from patronage.plans import features, models

    curve = models.repeat_purchase_curve(spark, small_dir).orderBy("week").collect()
    actual = [r["actual_cumulative"] for r in curve]
    expected = [r["expected_cumulative"] for r in curve]
    assert actual == sorted(actual) and expected == sorted(expected)
    total = features.holdout_actuals(spark, small_dir).agg(F.sum("holdout_frequency")).first()[0]
    assert actual[-1] == total


def long_series(A, B, C, z, terms=4_000_000):
    """The hypergeometric series summed term by term, as far as it takes."""
    j = np.arange(terms, dtype=float)
    return 1.0 + np.cumprod(z * (A + j) * (B + j) / ((C + j) * (j + 1))).sum()


def test_hypergeometric_function_near_one(spark):
    cases = [
        (A, a - 1, A + r + x, z)
        for A, a, r, x in [(2.2, 0.8, 0.5, 0), (0.1, 0.3, 1.0, 1), (3.0, 2.0, 1.0, 3), (40.0, 1.5, 0.7, 0), (2.2, 0.8, 0.5, 150), (-0.4, 0.2, 0.9, 12)]
        for z in (0.0, 0.3, 0.9, 0.93, 0.999, 0.99999)
    ]
    df = spark.createDataFrame(cases, "A double, B double, C double, z double")
    for row in df.select("*", P.hyp2f1(P.F.col("A"), P.F.col("B"), P.F.col("C"), P.F.col("z")).alias("w")).collect():
        assert row["w"] == pytest.approx(long_series(*row[:4]), rel=1e-9), row


def test_fits_in_shared_jobs_equal_single_fits(spark):
    rows = [(k, i % (5 + k), float(i % (5 + k)) * 3, 60.0 + 9 * k + i % 11, 10.0 + i % 17 + k) for k in range(3) for i in range(200)]
    rfm = spark.createDataFrame(rows, "fold int, frequency long, recency double, T double, monetary_value double")
    purchases, spends = P.fit_bgnbd_sets(rfm, "fold"), P.fit_gamma_gamma_sets(rfm, "fold")
    assert purchases.keys() == spends.keys() == {0, 1, 2}
    for k in range(3):
        alone = rfm.where(P.F.col("fold") == k)
        model, ll, _ = P.fit_bgnbd(alone)
        assert [*vars(purchases[k][0]).values(), purchases[k][1]] == pytest.approx([*vars(model).values(), ll], rel=1e-6)
        spend, n, _, _ = P.fit_gamma_gamma(alone)
        assert [*vars(spends[k][0]).values(), spends[k][1]] == pytest.approx([*vars(spend).values(), n], rel=1e-6)


def test_each_month_of_the_value_is_forecast_once(spark):
    model, spend = P.BgNbd(0.7, 60.0, 0.8, 2.5), P.F.lit(10.0)
    rows = spark.createDataFrame([(3, 40, 90)], "frequency int, recency int, T int")
    plan = lambda column: rows.select(column.alias("c"))._jdf.queryExecution().optimizedPlan().toString()
    one = plan(P.expected_purchases(model, 30)).count("aggregate(")
    assert plan(P.discounted_clv_expr(model, spend, months=6)).count("aggregate(") == 6 * one


def test_the_series_of_many_rows_are_summed_at_once(spark):
    model, spend = P.BgNbd(0.7, 60.0, 0.8, 2.5), P.F.lit(10.0)
    rows = spark.createDataFrame([(3, 40, 90), (None, 40, 90)], "frequency int, recency int, T int")
    valued = rows.select(P.discounted_clv_expr(model, spend, months=6).alias("c"))
    plan = valued._jdf.queryExecution().optimizedPlan().toString()
    assert "aggregate(" not in plan
    evaluated = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert len(evaluated) == 1 and evaluated[0].count("hypergeometric(") == 6
    assert [r["c"] is None for r in valued.collect()] == [False, True]
