"""Jobs that turn prepared lines into per-customer features.

Calibration features are computed as of the calibration cutoff; the customer
feature table (RFM, the sixteen behavioural features and holdout actuals) is
a stage table written once per input set, which model, segment and report
jobs read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import behavior, rfm, segments
from patronage.plans.context import Run

CUSTOMER_FEATURE_COLUMNS = [
    "customer_id",
    *rfm.RFM_COLUMNS,
    *behavior.BEHAVIOR_COLUMNS,
    "holdout_frequency",
    "holdout_revenue",
]


def _rfm(run: Run) -> DataFrame:
    return rfm.rfm_summary(run.calibration(), run.dates.calibration_end)


def calibration_invoices(run: Run) -> DataFrame:
    """Numbered calibration invoices (a stage table)."""
    build = lambda: behavior.sequenced_invoices(behavior.invoice_totals(run.calibration()))
    return run.workspace.table("calibration_invoices", build)


def behavior_as_of(run: Run, as_of: str | Column) -> DataFrame:
    """Behavioural features of the calibration lines, counted to any instant.

    What takes a pass over the lines doesn't depend on the instant and is kept.
    """
    mix = run.workspace.table("calibration_categories", lambda: behavior.category_mix(run.calibration()))
    return behavior.features_as_of(calibration_invoices(run), mix, as_of)


def _behavior(run: Run) -> DataFrame:
    return behavior_as_of(run, run.dates.as_of)


def _invoice_features(run: Run) -> DataFrame:
    return behavior.invoice_features(calibration_invoices(run), F.lit(run.dates.as_of).cast("timestamp_ntz"))


def build_customer_table(run: Run) -> DataFrame:
    actuals = rfm.holdout_actuals(run.prepared())
    joined = _rfm(run).join(_behavior(run), "customer_id").join(actuals, "customer_id", "left")
    return joined.select(*CUSTOMER_FEATURE_COLUMNS)


def customer_table(run: Run) -> DataFrame:
    """The customer feature stage table, built on first use."""
    return run.workspace.table("customer_features", lambda: build_customer_table(run))


def rfm_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibration RFM per customer on calendar days, as of the cutoff."""
    return _rfm(Run(spark, source_dir))


def holdout_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout invoices and revenue of each calibration customer."""
    return rfm.holdout_actuals(Run(spark, source_dir).prepared())


def churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """churned = 1 for calibration customers with no holdout purchase."""
    return rfm.churn_labels(rfm.holdout_actuals(Run(spark, source_dir).prepared()))


def rfm_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row overview of the customer base."""
    return rfm.rfm_overview(customer_table(Run(spark, source_dir)))


def invoice_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibration invoices with time, value, distinct products and position."""
    return behavior.invoice_rollup(Run(spark, source_dir).calibration())


def basket_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.basket_features(_invoice_features(Run(spark, source_dir)))


def timing_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.timing_features(_invoice_features(Run(spark, source_dir)))


def purchase_gap_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.purchase_gap_stats(_invoice_features(Run(spark, source_dir)))


def trend_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.trend_features(_invoice_features(Run(spark, source_dir)))


def category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.category_mix(Run(spark, source_dir).calibration())


def behavioral_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen behavioural features of each calibration customer."""
    return _behavior(Run(spark, source_dir))


def build_customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM, behavioural and holdout columns; writes the RFM and behaviour tables."""
    run = Run(spark, source_dir)
    ws = run.workspace
    table = ws.write(build_customer_table(run), "customer_features")
    ws.write(table.select("customer_id", *rfm.RFM_COLUMNS, "holdout_frequency", "holdout_revenue"), "rfm_table")
    ws.write(table.select("customer_id", *behavior.BEHAVIOR_COLUMNS), "behavior_table")
    return table


def best_repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat buyers tiered on frequency x spend, with how they buy.

    One plan from the raw extracts: clean, roll up, aggregate, rank.  Tiers
    are ranked among repeat buyers only.
    """
    run = Run(spark, source_dir)
    calibration = run.calibration()
    rfm_t = rfm.rfm_summary(calibration, run.dates.calibration_end).where(F.col("frequency") >= 1)
    beh = _behavior(run)
    joined = rfm_t.join(beh, "customer_id").withColumn(
        "value", F.col("frequency").cast("double") * F.col("monetary_value")
    )
    tiers = segments.value_tiers(joined, "value").select("customer_id", "pct", "clv_tier")
    out = joined.join(tiers, "customer_id")
    return out.select(
        "customer_id",
        "frequency",
        "monetary_value",
        "value",
        "pct",
        "clv_tier",
        "n_orders",
        "avg_basket_value",
        "category_breadth",
        "inter_purchase_time_mean",
        "purchase_velocity_recent_vs_early",
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts over every clean line with a period."""
    return rfm.cohort_retention(Run(spark, source_dir).in_periods())
