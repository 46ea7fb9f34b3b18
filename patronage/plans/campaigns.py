"""Jobs on returned goods, diverging extracts, lapsed customers and campaign targets."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import campaigns, returns, rfm, segments
from patronage.plans import probabilistic as pp
from patronage.plans import reports, scoring
from patronage.plans.context import Run
from patronage.plans.features import customer_table

# Both extracts hold the invoices of these days.
OVERLAP = ("2010-12-01", "2010-12-09")


def customer_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's gross, returned and net revenue over all clean lines."""
    run = Run(spark, source_dir)
    return returns.return_rates(run.prepared(), returns.returned_lines(run.raw_lines(with_order=True), run.rules()))


def reconcile_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoice in both extracts' days, the lines that agree and those that don't.

    Lines of one extract only, and lines with other prices, are written to
    ``extract_differences`` with where they were found.
    """
    run = Run(spark, source_dir)
    compared = run.workspace.write(returns.compare_extracts(run.raw_lines(), *OVERLAP), "extract_comparison")
    differences = compared.where("price_conflict or not (archive and current)")
    source = F.when(~F.col("current"), "archive").when(~F.col("archive"), "current").otherwise("both")
    run.workspace.write(differences.select(*returns.LINE_KEY, "price_conflict", source.alias("source")), "extract_differences")
    return returns.reconcile(compared)


def reactivated_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likely lapsed customers who bought again, per segment and value tier; their list is written too."""
    run = Run(spark, source_dir)
    named = segments.name_segments(reports.clustered_features(run).select("customer_id", "cluster"), run.segment_names())
    tiers = segments.value_tiers(pp.discounted_table(run), "predicted_clv").select("customer_id", "clv_tier")
    alive = pp.with_actuals(run, pp.scored_calibration(run).select("customer_id", "p_alive"))
    lapsed = alive.where("p_alive < 0.5").join(named, "customer_id").join(tiers, "customer_id")
    stored = run.workspace.write(lapsed, "lapsed_customers")
    run.workspace.write(stored.where("holdout_frequency > 0"), "reactivated_customers")
    return campaigns.reactivated(stored)


def spend_model_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spend model's order value against what repeat buyers spent per order in the holdout."""
    run = Run(spark, source_dir)
    scored = pp.scored_calibration(run).select("customer_id", "frequency", "expected_avg_value")
    return campaigns.spend_model_check(scored, rfm.purchase_days(run.holdout()))


def targeting_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout revenue of the top customers by predicted value, by past spend, and at best."""
    run = Run(spark, source_dir)
    past = run.calibration().groupBy("customer_id").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("past_spend"))
    revenue = customer_table(run).select("customer_id", "holdout_revenue")
    customers = pp.discounted_table(run).select("customer_id", "predicted_clv").join(past, "customer_id").join(revenue, "customer_id")
    rankings = {"model": "predicted_clv", "past_spend": "past_spend", "perfect": "holdout_revenue"}
    return campaigns.targeting_gains(customers, rankings, "holdout_revenue")


def campaign_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the newest scoring run by value at risk, with the what-if change that gains most.

    Fails without a scoring run or a saved model.  The result replaces the table
    ``campaign_targets``.
    """
    run = Run(spark, source_dir)
    snapshot = scoring.latest_snapshot(spark, source_dir)
    run_date = snapshot.first()["run_date"]
    features = spark.read.parquet(posixpath.join(scoring.snapshot_root(run), "features"))
    scores = scoring.scenario_scores(run, features.where(F.col("run_date") == F.lit(run_date)).drop("run_date"))
    return run.workspace.write(campaigns.campaign_targets(snapshot, scores), "campaign_targets")
