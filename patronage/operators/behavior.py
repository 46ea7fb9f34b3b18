"""Behavioural features from a customer's invoices.

Lines are rolled up to invoices first (an invoice has at most a few hundred
lines, so that shuffle is balanced).  Invoices are then numbered within each
customer by time with :func:`sequence_within`, which splits a hot customer
across tasks, and every feature is a grouped aggregate over the numbered
invoices.  Day counts here are whole elapsed 24-hour periods, unlike RFM's
calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import elapsed_micros, safe_div, weekend, whole_days
from patronage.functions.ordering import sequence_within, spread

BEHAVIOR_COLUMNS = [
    "n_orders",
    "avg_basket_size",
    "avg_basket_value",
    "max_single_transaction",
    "days_since_last_purchase",
    "lifecycle_stage",
    "weekend_purchase_ratio",
    "category_breadth",
    "category_concentration",
    "inter_purchase_time_mean",
    "inter_purchase_time_std",
    "inter_purchase_time_trend",
    "monetary_trend",
    "monetary_cv",
    "basket_size_trend",
    "purchase_velocity_recent_vs_early",
]


def invoice_totals(tx: DataFrame) -> DataFrame:
    """One row per (customer, invoice): earliest time, total value, distinct products.

    An invoice repeats few products, so summing up before the lines are shuffled
    would save little; sent by invoice, they need no second shuffle to count products.
    """
    lines = tx.select("customer_id", "invoice", "invoice_date", "total_amount", "stock_code")
    return spread(lines, ["customer_id", "invoice"], tx.count()).groupBy("customer_id", "invoice").agg(
        F.min("invoice_date").alias("invoice_time"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).cast("double").alias("total_value"),
        F.count_distinct("stock_code").cast("bigint").alias("n_items"),
    )


def sequenced_invoices(inv: DataFrame) -> DataFrame:
    """Invoices numbered ``k`` by (time, invoice) within each customer.

    Adds ``prev_invoice_time``, the customer's first and last invoice time
    and ``group_rows`` (the customer's invoice count).
    """
    return sequence_within(
        inv,
        "customer_id",
        ["invoice_time", "invoice"],
        carry=["invoice_time"],
        extent=["invoice_time"],
    )


def invoice_rollup(tx: DataFrame) -> DataFrame:
    """Invoices with their position ``k`` in the customer's history."""
    seq = sequenced_invoices(invoice_totals(tx))
    return seq.select("customer_id", "invoice", "invoice_time", "total_value", "n_items", "k")


def _slope(y: str | Column, k: Column) -> Column:
    y = F.col(y) if isinstance(y, str) else y
    return F.coalesce(F.regr_slope(y.cast("double"), k.cast("double")), F.lit(0.0))


def invoice_features(seq: DataFrame, as_of: Column) -> DataFrame:
    """Basket, timing, gap and trend features in one aggregate per customer.

    ``seq`` comes from :func:`sequenced_invoices`; ``as_of`` is an instant.
    """
    gap = whole_days("prev_invoice_time", "invoice_time")
    mid_later = F.lit(2) * elapsed_micros("first_invoice_time", "invoice_time") > elapsed_micros(
        "first_invoice_time", "last_invoice_time"
    )
    staged = seq.withColumns({"_gap": gap.cast("double"), "_later": mid_later})
    k = F.col("k")
    agg = staged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(F.col("n_items").cast("double")).alias("avg_basket_size"),
        F.avg("total_value").alias("avg_basket_value"),
        F.max("total_value").alias("max_single_transaction"),
        F.max("invoice_time").alias("_last"),
        F.min("invoice_time").alias("_first"),
        F.avg(weekend("invoice_time").cast("double")).alias("weekend_purchase_ratio"),
        F.avg("_gap").alias("_gap_mean"),
        F.count("_gap").alias("_gaps"),
        F.stddev_pop("_gap").alias("_gap_std"),
        F.regr_slope("_gap", k.cast("double")).alias("_gap_trend"),
        _slope("total_value", k).alias("monetary_trend"),
        F.stddev_pop("total_value").alias("_value_std"),
        _slope("n_items", k).alias("basket_size_trend"),
        F.count_if(F.col("_later")).alias("_later"),
    )
    dsl = whole_days("_last", as_of)
    tenure = whole_days("_first", as_of)
    n = F.col("n_orders")
    two_gaps = F.col("_gaps") >= 2
    return agg.select(
        "customer_id",
        n.cast("bigint").alias("n_orders"),
        "avg_basket_size",
        "avg_basket_value",
        "max_single_transaction",
        dsl.alias("days_since_last_purchase"),
        (F.lit(1.0) - dsl.cast("double") / F.greatest(tenure, F.lit(1)).cast("double")).alias(
            "lifecycle_stage"
        ),
        "weekend_purchase_ratio",
        F.coalesce("_gap_mean", F.lit(0.0)).alias("inter_purchase_time_mean"),
        F.when(two_gaps, F.col("_gap_std")).otherwise(F.lit(0.0)).alias("inter_purchase_time_std"),
        F.when(two_gaps, F.coalesce("_gap_trend", F.lit(0.0))).otherwise(F.lit(0.0)).alias(
            "inter_purchase_time_trend"
        ),
        F.when(n > 1, F.col("monetary_trend")).otherwise(F.lit(0.0)).alias("monetary_trend"),
        F.when(
            (n > 1) & (F.col("avg_basket_value") > 0),
            F.col("_value_std") / F.col("avg_basket_value"),
        )
        .otherwise(F.lit(0.0))
        .alias("monetary_cv"),
        F.when(n > 1, F.col("basket_size_trend")).otherwise(F.lit(0.0)).alias("basket_size_trend"),
        F.when(n == 1, F.lit(1.0))
        .otherwise(safe_div(F.col("_later"), n - F.col("_later")))
        .alias("purchase_velocity_recent_vs_early"),
    )


def category_mix(tx: DataFrame, category: Column | None = None) -> DataFrame:
    """Distinct categories and Herfindahl index of spend shares per customer.

    The category is the first two characters of the stock code by default.
    """
    category = category if category is not None else F.substring("stock_code", 1, 2)
    per_category = tx.groupBy("customer_id", category.alias("category")).agg(
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).cast("double").alias("spend")
    )
    per_customer = per_category.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("category_breadth"),
        F.sum(F.col("spend") * F.col("spend")).alias("_sq"),
        F.sum("spend").alias("_total"),
    )
    return per_customer.select(
        "customer_id",
        F.col("category_breadth").cast("bigint").alias("category_breadth"),
        F.coalesce(safe_div(F.col("_sq"), F.col("_total") * F.col("_total")), F.lit(0.0)).alias(
            "category_concentration"
        ),
    )


def behavioral_features(tx: DataFrame, as_of: str | Column) -> DataFrame:
    """All sixteen behavioural features, one row per customer, in model order."""
    return features_as_of(sequenced_invoices(invoice_totals(tx)), category_mix(tx), as_of)


def features_as_of(seq: DataFrame, mix: DataFrame, as_of: str | Column) -> DataFrame:
    """:func:`behavioral_features` from the numbered invoices and the category mix of the lines."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else as_of
    return invoice_features(seq, as_of_col).join(mix, "customer_id").select("customer_id", *BEHAVIOR_COLUMNS)


def basket_features(inv_features: DataFrame) -> DataFrame:
    return inv_features.select(
        "customer_id", "n_orders", "avg_basket_size", "avg_basket_value", "max_single_transaction"
    )


def timing_features(inv_features: DataFrame) -> DataFrame:
    return inv_features.select(
        "customer_id", "days_since_last_purchase", "lifecycle_stage", "weekend_purchase_ratio"
    )


def purchase_gap_stats(inv_features: DataFrame) -> DataFrame:
    return inv_features.select(
        "customer_id",
        "inter_purchase_time_mean",
        "inter_purchase_time_std",
        "inter_purchase_time_trend",
    )


def trend_features(inv_features: DataFrame) -> DataFrame:
    return inv_features.select(
        "customer_id",
        "monetary_trend",
        "monetary_cv",
        "basket_size_trend",
        "purchase_velocity_recent_vs_early",
    )
