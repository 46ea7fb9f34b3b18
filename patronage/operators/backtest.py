"""Rolling back-tests: refit the purchase and spend models at past cutoffs and judge their forecasts.

Lines are rolled up to (customer, day) once.  Histories and what followed are
grouped by cutoff and customer together, and the models of all cutoffs are
fitted in the same jobs, so more cutoffs add rows but no passes over the lines.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators import probabilistic, rfm
from patronage.sources.storage import ensure_checkpoint_dir


def histories(days: DataFrame, cutoffs: list[dt.date], horizons: list[int]) -> DataFrame:
    """RFM of each cutoff's customers, with purchase days and spend within each horizon after it.

    ``days`` is :func:`rfm.purchase_days`.  ``fold`` is the cutoff's place in
    ``cutoffs``; ``bought_<h>`` and ``spent_<h>`` hold what followed.  Customers
    who first buy after a cutoff aren't among its customers.
    """
    folds = F.posexplode(F.array(*[F.lit(c) for c in cutoffs])).alias("fold", "cutoff")
    per_fold = days.select("*", folds)
    known = rfm.rfm_from_days(per_fold.where("day <= cutoff"), F.col("cutoff"), by=("fold", "cutoff"))
    within = {h: F.col("day") <= F.date_add("cutoff", h) for h in horizons}
    later = (
        per_fold.where((F.col("day") > F.col("cutoff")) & within[max(horizons)])
        .groupBy("fold", "cutoff", "customer_id")
        .agg(
            *[F.count_if(inside).alias(f"bought_{h}") for h, inside in within.items()],
            *[F.sum(F.when(inside, F.col("spend"))).alias(f"spent_{h}") for h, inside in within.items()],
        )
    )
    joined = known.join(later, ["fold", "cutoff", "customer_id"], "left")
    return joined.select("fold", "cutoff", "customer_id", *rfm.RFM_COLUMNS, *[
        F.coalesce(f"{name}_{h}", F.lit(0)).alias(f"{name}_{h}") for name in ("bought", "spent") for h in horizons
    ])


def rolling_backtest(lines: DataFrame, cutoffs: list[dt.date], horizons: list[int], until: dt.date) -> DataFrame:
    """One row per cutoff and horizon that ends by ``until``: forecast and actual purchases and revenue.

    Each cutoff's models see only the lines up to it, so later lines change no
    forecast.  A purchase is a day with a line; null amounts count as 0.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    data = histories(rfm.purchase_days(lines), cutoffs, horizons).checkpoint()
    purchases = probabilistic.fit_bgnbd_sets(data, "fold")
    spends = probabilistic.fit_gamma_gamma_sets(data, "fold")
    parts = []
    for fold, (model, _, _) in sorted(purchases.items()):
        if fold not in spends:
            raise ValueError(f"no repeat customers up to {cutoffs[fold]} to fit the spend model")
        valued = probabilistic.expected_order_value(data.where(F.col("fold") == fold), spends[fold][0])
        ends = [h for h in horizons if cutoffs[fold] + dt.timedelta(days=h) <= until]
        forecasts = F.array(*[
            F.struct(
                F.lit(h).alias("horizon_days"),
                probabilistic.expected_purchases(model, h).alias("predicted"),
                F.col(f"bought_{h}").alias("bought"),
                F.col(f"spent_{h}").alias("spent"),
            )
            for h in ends
        ])
        if ends:
            parts.append(valued.select("cutoff", "expected_avg_value", F.inline(forecasts)))
    if not parts:
        raise ValueError("no cutoff has customers and a horizon that ends in time")
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("cutoff", "horizon_days")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("predicted").alias("predicted_purchases"),
            F.sum("bought").alias("actual_purchases"),
            F.avg(F.abs(F.col("predicted") - F.col("bought"))).alias("purchases_mae"),
            F.sum(F.col("predicted") * F.col("expected_avg_value")).alias("predicted_revenue"),
            F.sum("spent").cast("decimal(38,4)").alias("actual_revenue"),
        )
    )
