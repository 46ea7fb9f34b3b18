"""Jobs around the probabilistic purchase and spend models.

Checks that should not depend on a fit score customers with fixed
parameters: BG/NBD r = 0.5, alpha = 60 days, a = 0.8, b = 2.5 and
Gamma-Gamma p = 6, q = 4, v = 600, over a 180-day horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.columns import finite_or_zero
from patronage.functions.ordering import with_scalars
from patronage.functions.quantiles import median
from patronage.operators import backtest, behavior, evaluation, probabilistic, rfm
from patronage.plans.context import Run
from patronage.plans.features import behavior_as_of, customer_table

# Fixed parameters for fit-independent scoring checks (days, currency units).
PINNED_PURCHASE_MODEL = probabilistic.BgNbd(r=0.5, alpha=60.0, a=0.8, b=2.5)
PINNED_SPEND_MODEL = probabilistic.GammaGamma(p=6.0, q=4.0, v=600.0)
HORIZON_DAYS = 180

# Quarter ends at which past forecasts are made again, and how far they look ahead.
CUTOFFS = [dt.date(2010, 6, 30), dt.date(2010, 9, 30), dt.date(2010, 12, 31), dt.date(2011, 3, 31), dt.date(2011, 6, 30)]
HORIZONS = [90, 180, 360]

MODEL_FEATURES = [
    "frequency",
    "recency",
    "T",
    "monetary_value",
    "predicted_purchases",
    "p_alive",
    "expected_avg_value",
    *behavior.BEHAVIOR_COLUMNS,
]


def calibration_rfm(run: Run) -> DataFrame:
    return customer_table(run).select("customer_id", *rfm.RFM_COLUMNS)


def scored_calibration(run: Run) -> DataFrame:
    """Calibration customers scored with the pinned parameters (a stage table)."""

    def build():
        scored = probabilistic.score_probabilistic(
            calibration_rfm(run), PINNED_PURCHASE_MODEL, PINNED_SPEND_MODEL, HORIZON_DAYS
        )
        disc = probabilistic.discounted_clv_expr(PINNED_PURCHASE_MODEL, F.col("expected_avg_value"))
        return scored.withColumn("predicted_clv", disc)

    return run.workspace.table("pinned_scores", build)


def with_actuals(run: Run, scored: DataFrame) -> DataFrame:
    actuals = customer_table(run).select("customer_id", "holdout_frequency", "holdout_revenue")
    return scored.join(actuals, "customer_id")


def score_probabilistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected purchases, p_alive, expected order value and CLV per customer."""
    scored = scored_calibration(Run(spark, source_dir))
    return scored.select(
        "customer_id", "predicted_purchases", "p_alive", "expected_avg_value", "predicted_clv_probabilistic"
    )


def discounted_table(run: Run) -> DataFrame:
    return scored_calibration(run).select("customer_id", *[c for c in RFM_AND_SPEND], "predicted_clv")


RFM_AND_SPEND = [*rfm.RFM_COLUMNS, "expected_avg_value"]


def discounted_clv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-month discounted CLV with one spend rule for every customer."""
    return discounted_table(Run(spark, source_dir)).select("customer_id", "predicted_clv")


def decile_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted against actual holdout purchases across quantile bins."""
    run = Run(spark, source_dir)
    df = with_actuals(run, scored_calibration(run))
    return probabilistic.decile_calibration(df, "predicted_purchases", "holdout_frequency")


def alive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    return probabilistic.alive_summary(with_actuals(run, scored_calibration(run)))


def independence_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return probabilistic.independence_check(calibration_rfm(Run(spark, source_dir)))


def _clv_frame(run: Run) -> DataFrame:
    scored = scored_calibration(run).select(
        "customer_id", "predicted_purchases", "p_alive", "predicted_clv_probabilistic"
    )
    disc = discounted_table(run).select("customer_id", "predicted_clv")
    return with_actuals(run, scored.join(disc, "customer_id"))


def probabilistic_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of predicted purchases and CLV against holdout, with CLV totals and centres."""
    df = _clv_frame(Run(spark, source_dir))
    pp, hf = F.col("predicted_purchases"), F.col("holdout_frequency").cast("double")
    clv, rev = F.col("predicted_clv"), F.col("holdout_revenue").cast("double")
    stats = df.agg(
        F.avg(F.abs(pp - hf)).alias("purchases_mae"),
        F.sqrt(F.avg((pp - hf) * (pp - hf))).alias("purchases_rmse"),
        F.avg(F.abs(clv - rev)).alias("clv_mae"),
        F.sqrt(F.avg((clv - rev) * (clv - rev))).alias("clv_rmse"),
        F.avg(F.when(rev > 0, F.abs(clv - rev) / rev)).alias("clv_mape"),
        F.avg(clv).alias("clv_mean_predicted"),
        F.avg(rev).alias("clv_mean_actual"),
        F.sum(clv).alias("clv_total_predicted"),
        F.sum(rev).alias("clv_total_actual"),
    )
    stats = with_scalars(stats, median(df, "predicted_clv", "clv_median_predicted"))
    stats = with_scalars(stats, median(df, "holdout_revenue", "clv_median_actual"))
    names = stats.columns
    rows = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    return stats.select(F.inline(rows))


def rolling_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts of purchases and revenue, refitted at five quarter ends, against what followed."""
    run = Run(spark, source_dir)
    return backtest.rolling_backtest(run.prepared(), CUTOFFS, HORIZONS, dt.date.fromisoformat(run.dates.holdout_end))


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _clv_frame(Run(spark, source_dir))
    return evaluation.regression_metrics(df, "predicted_clv", "holdout_revenue")


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _clv_frame(Run(spark, source_dir))
    return evaluation.model_comparison(df, "predicted_clv", "predicted_clv_probabilistic", "holdout_revenue")


def revenue_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _clv_frame(Run(spark, source_dir))
    return evaluation.revenue_capture(
        df, {"discounted_clv": "predicted_clv", "scoring_clv": "predicted_clv_probabilistic"}, "holdout_revenue"
    )


def alive_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    return evaluation.alive_confusion(with_actuals(run, scored_calibration(run)))


def baseline_churn_scores(run: Run) -> DataFrame:
    """Score 1 - p_alive (rounded half-up to 10 places) and the churn label."""
    df = with_actuals(run, scored_calibration(run))
    return df.select(
        "customer_id",
        F.round(F.lit(1.0) - F.col("p_alive"), 10).alias("score"),
        (F.col("holdout_frequency") == 0).cast("int").alias("label"),
    )


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.roc_curve(baseline_churn_scores(Run(spark, source_dir)))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.roc_auc(baseline_churn_scores(Run(spark, source_dir)))


def youden_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.youden_threshold(baseline_churn_scores(Run(spark, source_dir)))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    scores = baseline_churn_scores(Run(spark, source_dir))
    cut = evaluation.youden_threshold(scores).first()["threshold"]
    return evaluation.classification_report(scores, F.lit(cut))


def fit_bgnbd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penalised maximum-likelihood BG/NBD parameters (alpha in days)."""
    model, ll, _ = probabilistic.fit_bgnbd(calibration_rfm(Run(spark, source_dir)))
    return spark.createDataFrame(
        [(model.r, model.alpha, model.a, model.b, float(ll))],
        "r double, alpha double, a double, b double, mean_log_likelihood double",
    )


def fit_gamma_gamma(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penalised maximum-likelihood Gamma-Gamma parameters over repeat customers."""
    model, n, ll, _ = probabilistic.fit_gamma_gamma(calibration_rfm(Run(spark, source_dir)))
    return spark.createDataFrame(
        [(model.p, model.q, model.v, int(n), float(ll))],
        "p double, q double, v double, n_customers bigint, mean_log_likelihood double",
    )


# ---------------------------------------------------------------- model input


def raw_feature_join(rfm_t: DataFrame, beh: DataFrame, m=PINNED_PURCHASE_MODEL, g=PINNED_SPEND_MODEL) -> DataFrame:
    scored = probabilistic.score_probabilistic(rfm_t, m, g, HORIZON_DAYS)
    probs = scored.select("customer_id", "predicted_purchases", "p_alive", "expected_avg_value")
    joined = rfm_t.join(probs, "customer_id").join(beh, "customer_id")
    return joined.select("customer_id", *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])


def sanitize_features(df: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Null, NaN and infinite feature values become 0."""
    return df.withColumns({c: finite_or_zero(c) for c in features})


def feature_matrix_of(run: Run) -> DataFrame:
    """The sanitised calibration feature matrix (a stage table)."""

    def build():
        table = customer_table(run)
        rfm_t = table.select("customer_id", *rfm.RFM_COLUMNS)
        beh = table.select("customer_id", *behavior.BEHAVIOR_COLUMNS)
        return sanitize_features(raw_feature_join(rfm_t, beh))

    return run.workspace.table("feature_matrix", build)


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 23-feature model input per calibration customer, sanitised."""
    return feature_matrix_of(Run(spark, source_dir))


def feature_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature before sanitising: mean, sample std, nulls, infinities."""
    run = Run(spark, source_dir)
    table = customer_table(run)
    raw = raw_feature_join(
        table.select("customer_id", *rfm.RFM_COLUMNS), table.select("customer_id", *behavior.BEHAVIOR_COLUMNS)
    )
    inf = F.lit(float("inf"))
    aggs = []
    for c in MODEL_FEATURES:
        v = F.col(c)
        finite = F.when(~(v.isNull() | F.isnan(v) | (F.abs(v) == inf)), v)
        aggs += [
            F.avg(finite).alias(f"{c}__mean"),
            F.stddev_samp(finite).alias(f"{c}__std"),
            F.count_if(v.isNull() | F.isnan(v)).alias(f"{c}__nulls"),
            F.count_if(F.abs(v) == inf).alias(f"{c}__infs"),
        ]
    stats = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                F.col(f"{c}__infs").cast("bigint").alias("infs"),
            )
            for c in MODEL_FEATURES
        ]
    )
    return stats.select(F.inline(rows))


def scoring_features_of(run: Run, lines: DataFrame | None = None) -> DataFrame:
    """The 23 features over a whole line table, as of its newest invoice.

    Without ``lines`` this is every line with a period, kept as a stage table.
    """
    if lines is None:
        return run.workspace.table("scoring_features", lambda: _scoring_features(run.in_periods()))
    return _scoring_features(lines)


def calibration_scoring_features(run: Run) -> DataFrame:
    """The 23 features over the calibration lines, as of the newest of them."""
    return _scoring_features(run.calibration(), lambda _, as_of: behavior_as_of(run, as_of))


def _scoring_features(lines: DataFrame, behave=behavior.behavioral_features) -> DataFrame:
    newest = lines.agg(F.max("invoice_date").alias("t")).first()["t"]
    if newest is None:
        raise ValueError("no dated lines to score")
    as_of_ts = F.lit(newest).cast("timestamp_ntz")
    rfm_t = rfm.rfm_summary(lines, F.to_date(as_of_ts))
    beh = behave(lines, as_of_ts)
    return sanitize_features(raw_feature_join(rfm_t, beh))


def scoring_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model features over calibration and holdout lines together, as of the newest line."""
    return scoring_features_of(Run(spark, source_dir))
