"""Recency-frequency-monetary summaries and holdout labels.

RFM works on calendar days: several invoices on one date are one purchase.
``frequency`` is purchase days minus one, ``recency`` the days from the first
to the last purchase day (not the time since the last purchase), ``T`` the
days from the first purchase day to the as-of date, and ``monetary_value``
the mean day spend over the days after the first.

Every step is a grouped aggregate with map-side partial aggregation, so a
customer holding a large share of all lines costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import safe_div

RFM_COLUMNS = ["frequency", "recency", "T", "monetary_value"]


def purchase_days(tx: DataFrame) -> DataFrame:
    """Spend per customer and calendar day; null amounts count as 0."""
    return (
        tx.where(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", F.to_date("invoice_date").alias("day"))
        .agg(F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("spend"))
    )


def rfm_from_days(days: DataFrame, as_of: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """RFM per customer from its purchase days, ``T`` counted to ``as_of`` (a date).

    With ``by`` there is one row for each of those columns' values and customer,
    and ``as_of`` may be one of them.
    """
    per_customer = days.groupBy(*by, "customer_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("spend").alias("_spend"),
        F.min_by("spend", "day").alias("_first_spend"),
    )
    freq = F.col("_days") - 1
    repeat_spend = F.col("_spend") - F.col("_first_spend")
    return per_customer.select(
        *by,
        "customer_id",
        freq.cast("bigint").alias("frequency"),
        F.date_diff("last_day", "first_day").cast("bigint").alias("recency"),
        F.date_diff(as_of, "first_day").cast("bigint").alias("T"),
        F.when(freq > 0, safe_div(repeat_spend, freq)).otherwise(F.lit(0.0)).alias("monetary_value"),
        "first_day",
        "last_day",
    )


def rfm_summary(tx: DataFrame, as_of: str | Column) -> DataFrame:
    """Per-customer RFM on calendar days up to ``as_of`` (a date or a column)."""
    as_of_col = F.lit(as_of).cast("date") if isinstance(as_of, str) else F.to_date(as_of)
    return rfm_from_days(purchase_days(tx), as_of_col).select("customer_id", *RFM_COLUMNS)


def holdout_actuals(tx: DataFrame) -> DataFrame:
    """Holdout invoices and revenue of every customer with a calibration line.

    Invoices are counted by rolling lines up to (customer, invoice) first, so
    the distinct count is itself a partial aggregate.
    """
    calibration = (
        tx.where(F.col("period") == "calibration").select("customer_id").distinct()
    )
    invoices = (
        tx.where(F.col("period") == "holdout")
        .groupBy("customer_id", "invoice")
        .agg(F.sum("total_amount").alias("_rev"))
    )
    holdout = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_rev").alias("_rev")
    )
    out = calibration.join(holdout, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("holdout_frequency"),
        F.coalesce("_rev", F.lit(0)).cast("decimal(38,4)").alias("holdout_revenue"),
    )


def churn_labels(actuals: DataFrame) -> DataFrame:
    """churned = 1 when the customer made no holdout purchase."""
    return actuals.select(
        "customer_id",
        "holdout_frequency",
        (F.col("holdout_frequency") == 0).cast("int").alias("churned"),
    )


def rfm_overview(features: DataFrame) -> DataFrame:
    """One-row overview: repeat and one-time buyers, RFM means, holdout return."""
    repeat = F.col("frequency") >= 1
    returned = F.avg((F.col("holdout_frequency") > 0).cast("double"))
    return features.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(repeat).cast("bigint").alias("repeat_customers"),
        F.count_if(F.col("frequency") == 0).cast("bigint").alias("one_time_customers"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        F.avg(F.col("T").cast("double")).alias("mean_T"),
        F.avg(F.when(repeat, F.col("monetary_value"))).alias("mean_monetary_value"),
        returned.alias("returned_share"),
        (F.lit(1.0) - returned).alias("lapsed_share"),
        F.avg(F.col("holdout_revenue").cast("double")).alias("mean_holdout_revenue"),
        F.sum(F.col("holdout_revenue").cast("double")).alias("total_holdout_revenue"),
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort still buying in later months.

    One row per (cohort month, months since the first month): active
    customers, cohort size and their ratio.  Both inputs are grouped
    aggregates (customer months, then cohorts), so a customer with a huge
    share of the lines adds only one row per month it bought in.
    """
    months = (
        tx.where(F.col("invoice_date").isNotNull())
        .select("customer_id", F.trunc(F.to_date("invoice_date"), "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = months.join(first, "customer_id").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "customer_id",
    )
    counts = active.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        F.col("cohort").alias("cohort_month"),
        "months_since",
        F.col("active_customers").cast("bigint").alias("active_customers"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )
