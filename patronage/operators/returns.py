"""Cancelled and returned goods, and lines on which two extracts disagree."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import safe_div
from patronage.operators import cleaning

LINE_KEY = ["invoice", "stock_code", "quantity", "invoice_date", "customer_id"]


def returned_lines(tx: DataFrame, rules: cleaning.CleaningRules) -> DataFrame:
    """Lines of goods taken back: they pass every cleaning rule but have a negative quantity.

    Cancellation invoices count too.  A null quantity is no return.
    """
    # Turned round, a return has to pass the same rules as a sale.
    turned = tx.where(F.col("quantity") < 0).withColumn("quantity", -F.col("quantity"))
    return cleaning.clean_transactions(turned, replace(rules, cancel_prefix=None)).withColumns(
        {"quantity": -F.col("quantity"), "total_amount": -F.col("total_amount")}
    )


def return_rates(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Gross, returned and net revenue per customer with a sale or a return; null amounts count as 0.

    Both sides are stacked and grouped once.  ``return_rate`` is null without sales revenue.
    """
    amount = F.coalesce("total_amount", F.lit(0))
    none = F.lit(0).cast("decimal(18,4)")
    stacked = sales.select("customer_id", amount.alias("sold"), none.alias("back"), F.lit(0).alias("line")).unionByName(
        returns.select("customer_id", none.alias("sold"), (-amount).alias("back"), F.lit(1).alias("line"))
    )
    money = {name: F.sum(column).cast("decimal(38,4)") for name, column in (("gross_revenue", "sold"), ("returned_revenue", "back"))}
    per = stacked.groupBy("customer_id").agg(*[m.alias(name) for name, m in money.items()], F.sum("line").alias("return_lines"))
    return per.select(
        "customer_id",
        "gross_revenue",
        "returned_revenue",
        (F.col("gross_revenue") - F.col("returned_revenue")).cast("decimal(38,4)").alias("net_revenue"),
        safe_div("returned_revenue", "gross_revenue").alias("return_rate"),
        "return_lines",
    )


def compare_extracts(lines: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Lines of invoices in the overlap of two extracts, with where each occurs.

    ``lines`` has a ``source`` of 'archive' or 'current'.  An invoice is in the overlap
    when any of its lines is dated from ``first_day`` to ``last_day``; all its lines
    count then.  Repeats are one line.  ``price_conflict`` says that both extracts
    hold the line but not with the same prices, null being a price of its own.
    """
    overlap = lines.where(F.to_date("invoice_date").between(F.lit(first_day), F.lit(last_day))).select("invoice").distinct()
    here = {name: F.bool_or(F.col("source") == name).alias(name) for name in ("archive", "current")}
    prices = lines.join(overlap, "invoice", "left_semi").groupBy(*LINE_KEY, "price").agg(*here.values())
    compared = prices.groupBy(*LINE_KEY).agg(
        F.bool_or("archive").alias("archive"),
        F.bool_or("current").alias("current"),
        F.bool_or(F.col("archive") != F.col("current")).alias("_differs"),
    )
    return compared.withColumn("price_conflict", F.col("archive") & F.col("current") & F.col("_differs")).drop("_differs")


def reconcile(compared: DataFrame) -> DataFrame:
    """Per invoice: lines in both extracts, in one only, and lines whose prices differ."""
    return compared.groupBy("invoice").agg(
        F.count_if(F.col("archive") & F.col("current")).alias("shared_lines"),
        F.count_if(~F.col("current")).alias("archive_only_lines"),
        F.count_if(~F.col("archive")).alias("current_only_lines"),
        F.count_if("price_conflict").alias("price_conflicts"),
    )
