"""Operators on small made-up tables, with the expected values worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.functions.ordering import ordered_prefix, value_ranks
from patronage.functions.quantiles import exact_quantiles
from patronage.operators import evaluation, monitoring, portfolio, segments, splits


def test_value_tiers_share_average_ranks(spark):
    values = [0, 0, 0, 0, 10, 20, 30, 40, 50, 60]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "customer_id long, v double")
    rows = {r["customer_id"]: r for r in segments.value_tiers(df, "v").collect()}
    assert rows[0]["pct"] == pytest.approx(0.25)
    tiers = [rows[i]["clv_tier"] for i in range(10)]
    assert tiers.count("Bronze") == 4 and tiers.count("Silver") == 3
    assert tiers.count("Gold") == 2 and tiers.count("Platinum") == 1


def test_null_value_is_bronze_without_rank(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0)], "customer_id long, v double")
    rows = {r["customer_id"]: r for r in segments.value_tiers(df, "v").collect()}
    assert rows[1]["pct"] is None and rows[1]["clv_tier"] == "Bronze"


def test_ordered_prefix_matches_a_sort(spark):
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 50, 5000)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id long, v double")
    got = ordered_prefix(df, ["v", "id"], sums={"cum": "v"}).orderBy("position").collect()
    order = sorted(range(len(vals)), key=lambda i: (vals[i], i))
    assert [r["id"] for r in got] == order
    assert got[-1]["cum"] == pytest.approx(float(vals.sum()))


def test_value_ranks_descending(spark):
    df = spark.createDataFrame([(float(v),) for v in [3, 1, 3, 2]], "v double")
    rows = {r["v"]: (r["below"], r["cnt"], r["n"]) for r in value_ranks(df, "v", descending=True).collect()}
    assert rows == {3.0: (0, 2, 4), 2.0: (2, 1, 4), 1.0: (3, 1, 4)}


@pytest.mark.parametrize("limit", [0, 10**9])
def test_exact_quantiles_interpolate_like_numpy(spark, limit):
    rng = np.random.default_rng(2)
    vals = np.round(rng.lognormal(2, 1, 3000), 2)
    groups = rng.integers(0, 3, 3000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    got = {r["g"]: r["q"] for r in exact_quantiles(df, "v", probs, by=["g"], max_distinct=limit).collect()}
    for g in range(3):
        want = np.quantile(vals[groups == g], probs)
        assert got[g] == pytest.approx(list(want), rel=1e-9)


def test_right_and_left_closed_bins(spark):
    df = spark.createDataFrame([(float(v), 0) for v in [1, 2, 3, 4, 5]], "p double, a int")
    edges = F.array(F.lit(3.0))
    right = df.select(F.size(F.filter(edges, lambda e: e < F.col("p"))).alias("b")).groupBy("b").count()
    left = df.select(F.size(F.filter(edges, lambda e: e <= F.col("p"))).alias("b")).groupBy("b").count()
    assert {r["b"]: r["count"] for r in right.collect()} == {0: 3, 1: 2}
    assert {r["b"]: r["count"] for r in left.collect()} == {0: 2, 1: 3}


def test_psi_of_a_known_shift(spark):
    base = spark.createDataFrame(
        [("f", 0, float("-inf"), 0.5, 0.5, 0.0, 1.0, 10), ("f", 1, 0.5, float("inf"), 0.5, 0.0, 1.0, 10)],
        "feature string, bin int, lower double, upper double, share double, mean double, std double, n bigint",
    )
    score = spark.createDataFrame([(0.0,)] * 8 + [(1.0,)] * 2, "f double")
    row = monitoring.feature_drift(base, score, ["f"]).first()
    assert row["psi"] == pytest.approx(0.4159, abs=1e-4)
    assert row["status"] == "ALERT"


def test_two_drift_alerts_alone_leave_status_ok(spark):
    drift = spark.createDataFrame([("a", "ALERT"), ("b", "ALERT"), ("c", "OK")], "feature string, status string")
    shift = spark.createDataFrame([("p", "OK")], "prediction string, status string")
    churn = spark.createDataFrame([("OK",)], "status string")
    cov = spark.createDataFrame([("WARNING",)], "status string")
    row = monitoring.monitoring_status(drift, shift, churn, cov).first()
    assert row["overall_status"] == "OK" and row["drift_alerts"] == 2


def test_revenue_concentration_example(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([10, 10, 10, 20, 50])], "customer_id long, v double")
    row = portfolio.revenue_concentration(portfolio.lorenz_curve(df, "v")).first()
    assert row["crossing_customer_share"] == pytest.approx(1.0)
    assert row["top_share_holding"] == pytest.approx(0.6)


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "score double, label int")
    row = evaluation.roc_auc(df).first()
    assert row["auc"] == pytest.approx((1 + 1 + 1 + 0.5) / 4)
    pts = {r["threshold"]: (r["fpr"], r["tpr"]) for r in evaluation.roc_curve(df).collect()}
    assert pts[0.1] == (1.0, 1.0)


def test_splits_are_exact_and_partition_independent(spark):
    df = spark.createDataFrame([(i, i % 3 == 0) for i in range(1001)], "customer_id long, churned boolean").withColumn(
        "churned", F.col("churned").cast("int")
    )
    a = splits.stratified_split(df, "churned", 42)
    b = splits.stratified_split(df.repartition(7), "churned", 42)
    counts = {r["churned"]: r["n"] for r in a.where("is_validation").groupBy("churned").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: round(0.2 * 334 + 1e-9), 0: 133}
    assert a.exceptAll(b.select(*a.columns)).count() == 0
    folds = splits.assign_folds(df, 5, 42, label="churned").groupBy("churned", "fold").count().collect()
    by_class = {}
    for r in folds:
        by_class.setdefault(r["churned"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_class.values())


def test_sample_is_nested(spark):
    df = spark.range(2000).withColumnRenamed("id", "customer_id")
    small = {r[0] for r in splits.sample_customers(df, 50).collect()}
    big = {r[0] for r in splits.sample_customers(df, 500).collect()}
    assert len(small) == 50 and small <= big


def test_csv_extract_is_normalised_and_typed(spark, tmp_path):
    from patronage.sources import extracts

    # A made-up two-line spreadsheet export with the usual header spellings.
    text = (
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
        '489434,85048,"LED, WHITE",12,2009-12-01 07:45:00,6.95,13085.0,United Kingdom\n'
        "C489449,22087,PAPER BUNTING,-12,2009-12-01 10:33:00,2.95,,Australia\n"
    )
    path = tmp_path / "lines.csv"
    path.write_text(text)
    df = extracts.read_transactions(spark, str(path), fmt="csv")
    rows = df.orderBy("invoice").collect()
    assert df.columns == list(extracts.LINE_COLUMNS)
    assert rows[0]["customer_id"] == 13085 and rows[0]["description"] == "LED, WHITE"
    assert rows[1]["customer_id"] is None and rows[1]["quantity"] == -12
    assert str(df.schema["invoice_date"].dataType) == "TimestampNTZType()"


def test_silhouette_estimate_is_close_to_exact(spark):
    from patronage.operators import clustering

    rng = np.random.default_rng(9)
    feats = ["f1", "f2"]
    X = np.vstack([rng.normal(loc=c, scale=0.7, size=(150, 2)) for c in (0.0, 3.0, 6.0)])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(X)], "customer_id long, f1 double, f2 double")
    seg, _ = clustering.fit_segments(df, feats, 3, 2, 42)
    scaled = (X - np.array(seg.scaler.centre)) / np.array(seg.scaler.scale)
    cent = np.array(seg.centroids)
    lab = ((scaled[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    d = np.sqrt(((scaled[:, None, :] - scaled[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(X)):
        same = lab == lab[i]
        a = d[i, same].sum() / max(same.sum() - 1, 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    exact = float(np.mean(s))
    assert clustering.silhouette(df, seg) == pytest.approx(exact, abs=1e-9)
    assert clustering.silhouette(df, seg, references=60) == pytest.approx(exact, abs=0.02)


def test_silhouette_takes_as_many_jobs_for_many_clusters_as_for_few(spark):
    from patronage.operators import clustering
    from patronage.operators.scaling import Scaler

    df = spark.range(240).selectExpr("id as customer_id", "double(id % 12) as f1")
    jobs = []
    for k in (2, 12):
        seg = clustering.Segments(Scaler(("f1",), (0.0,), (1.0,)), [[11.0 * i / (k - 1)] for i in range(k)])
        spark.sparkContext.setJobGroup(f"silhouette_{k}", "silhouette")
        score = clustering.silhouette(df, seg)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"silhouette_{k}")))
    spark.sparkContext.setJobGroup("", "")
    assert score == 1.0 and jobs[0] == jobs[1]


def test_cleaning_rules_compose_to_clean_transactions(spark, small_dir):
    from patronage.operators import cleaning
    from patronage.plans.context import Run

    run = Run(spark, small_dir)
    rules = run.rules()
    raw = run.raw_lines(with_order=True)
    step = cleaning.drop_anonymous(raw)
    step = cleaning.drop_cancellations(step, rules.cancel_prefix)
    step = cleaning.drop_returns(step)
    step = cleaning.drop_non_products(step, rules.fee_codes)
    step = cleaning.drop_bad_prices(step)
    step = cleaning.filter_dates(step, rules.min_date, rules.max_date)
    chained = cleaning.line_totals(cleaning.dedupe_lines(step)).select(*cleaning.CLEAN_COLUMNS)
    whole = cleaning.clean_transactions(raw, rules)
    assert chained.exceptAll(whole).count() == 0 and whole.exceptAll(chained).count() == 0
    cal, hold = cleaning.temporal_split(cleaning.assign_period(whole))
    assert cal.count() + hold.count() <= whole.count()


def test_many_lines_are_cleaned_in_more_tasks(spark):
    from dataclasses import replace

    from patronage.operators import cleaning

    tx = spark.range(60).selectExpr(
        "string(id % 20) as invoice", "'cup' as stock_code", "'' as description", "1L as quantity", "2.5D as price",
        "timestamp_ntz'2010-01-05 10:00:00' as invoice_date", "id % 10 as customer_id", "'UK' as country", "id as line_order",
    )
    rules = cleaning.CleaningRules()
    few, many = (cleaning.clean_transactions(tx, replace(rules, lines=n)) for n in (60, 20_000_000))
    assert many.rdd.getNumPartitions() == 20
    assert few.count() == many.count() == 20 and few.exceptAll(many).count() == 0


def test_code_tables_of_any_size_are_applied(spark):
    from patronage.operators import cleaning

    codes = spark.range(150_000).selectExpr("concat('fee', id) as stock_code").union(
        spark.createDataFrame([(None,), ("FEE7",)], "stock_code string")
    )
    tx = spark.createDataFrame([(1, "Fee149999"), (2, "cup"), (3, None), (4, "FEE7")], "line int, stock_code string")
    assert sorted(r["line"] for r in cleaning.drop_non_products(tx, codes).collect()) == [2, 3]
    marked = {r["line"]: r["non_product"] for r in cleaning.mark_non_products(tx, codes).collect()}
    assert marked == {1: True, 2: False, 3: False, 4: True}
