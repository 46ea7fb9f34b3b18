"""Error and classification metrics against holdout truth.

Each metric is one aggregate over the customer table.  ROC curves group equal
scores first and take cumulative class counts with a sliced prefix sum, so a million customers sharing a score are one row and no window
covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import safe_div
from patronage.functions.ordering import ordered_prefix, with_scalars


def regression_aggs(pred: str, actual: str, prefix: str = "") -> list:
    p = F.col(pred).cast("double")
    a = F.col(actual).cast("double")
    err = p - a
    return [
        F.count(F.lit(1)).alias(prefix + "n"),
        F.avg(F.abs(err)).alias(prefix + "mae"),
        F.sqrt(F.avg(err * err)).alias(prefix + "rmse"),
        F.avg(err * err).alias(prefix + "_mse"),
        F.var_pop(a).alias(prefix + "_var"),
        F.avg(F.when(a > 0, F.abs(err) / a)).alias(prefix + "mape"),
        F.avg(p).alias(prefix + "mean_predicted"),
        F.avg(a).alias(prefix + "mean_actual"),
    ]


def regression_metrics(df: DataFrame, pred: str, actual: str) -> DataFrame:
    """n, MAE, RMSE, R2 (null when actuals are constant), MAPE over actual > 0, means."""
    stats = df.agg(*regression_aggs(pred, actual))
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
    return stats.select(
        F.col("n").cast("bigint").alias("n"), "mae", "rmse", r2.alias("r2"), "mape", "mean_predicted", "mean_actual"
    )


def model_comparison(df: DataFrame, base: str, challenger: str, actual: str) -> DataFrame:
    """MAE and RMSE of a base and a challenger prediction and the challenger's gain."""
    stats = df.agg(*regression_aggs(base, actual, "b_"), *regression_aggs(challenger, actual, "c_"))
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col("b_" + m).alias("base"),
                F.col("c_" + m).alias("challenger"),
                F.when(F.col("b_" + m) != 0, (F.col("b_" + m) - F.col("c_" + m)) / F.col("b_" + m) * 100).alias(
                    "gain_pct"
                ),
            )
            for m in ("mae", "rmse")
        ]
    )
    return stats.select(F.inline(rows))


def revenue_capture(df: DataFrame, predictions: dict[str, str], actual: str) -> DataFrame:
    """Each prediction's total as a percentage of the actual total."""
    aggs = [F.sum(F.col(actual).cast("double")).alias("_a")]
    aggs += [F.sum(F.col(c).cast("double")).alias("_p_" + name) for name, c in predictions.items()]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("prediction"),
                F.col("_p_" + name).alias("predicted_total"),
                F.col("_a").alias("actual_total"),
                F.when(F.col("_a") != 0, F.col("_p_" + name) / F.col("_a") * 100).alias("capture_pct"),
            )
            for name in predictions
        ]
    )
    return stats.select(F.inline(rows))


def alive_confusion(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion of p_alive > threshold against any holdout revenue."""
    pred = F.coalesce(F.col("p_alive") > threshold, F.lit(False))
    act = F.coalesce(F.col("holdout_revenue") != 0, F.lit(False))
    c = df.agg(
        F.count_if(pred & act).alias("tp"),
        F.count_if(pred & ~act).alias("fp"),
        F.count_if(~pred & ~act).alias("tn"),
        F.count_if(~pred & act).alias("fn"),
        F.count(F.lit(1)).alias("_n"),
    )
    return c.select(
        *[F.col(k).cast("bigint").alias(k) for k in ("tp", "fp", "tn", "fn")],
        safe_div(F.col("tp") + F.col("tn"), F.col("_n")).alias("accuracy"),
        (F.col("tp") / F.greatest(F.col("tp") + F.col("fp"), F.lit(1))).alias("precision"),
        (F.col("tp") / F.greatest(F.col("tp") + F.col("fn"), F.lit(1))).alias("recall"),
    )


def roc_points(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score (descending): class counts at and above it.

    Columns: threshold, pos, neg (at this score), tp, fp (at or above),
    P, N (class totals).
    """
    per_score = df.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    cum = ordered_prefix(per_score, ["threshold"], [True], {"tp": "pos", "fp": "neg"}, position="_rank")
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return with_scalars(cum.drop("_rank"), totals)


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    pts = roc_points(df, score, label)
    return pts.select(
        "threshold",
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )


def roc_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """P(random positive scores above random negative), ties counted half."""
    pts = roc_points(df, score, label)
    pairs = F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))
    s = pts.agg(F.sum(pairs).alias("_s"), F.first("P").alias("P"), F.first("N").alias("N"))
    counts = df.agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) != 1).alias("negatives")
    )
    out = with_scalars(counts, s)
    return out.select(
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_s") / (F.col("positives") * F.col("negatives")),
        ).alias("auc"),
    )


def auc_by(scores: DataFrame, group: str) -> DataFrame:
    """Area under the ROC curve of every ``group``, ties counted half; null with one class only.

    From the ranks of the positives.  Groups are ranked in one global order, so
    neither many groups nor large ones meet in one task.
    """
    points = scores.groupBy(group, "score").agg(F.count_if(F.col("label") == 1).alias("p"), F.count(F.lit(1)).alias("n"))
    ranked = ordered_prefix(points, [group, "score"], sums={"upto": "n"})
    middle = F.col("upto") - (F.col("n") - 1) / 2
    sums = ranked.groupBy(group).agg(
        F.sum(F.col("p") * middle).alias("_ranks"), F.min(F.col("upto") - F.col("n")).alias("_before"),
        F.sum("p").alias("_p"), F.sum(F.col("n") - F.col("p")).alias("_q"),
    )
    above = F.col("_ranks") - F.col("_p") * F.col("_before") - F.col("_p") * (F.col("_p") + 1) / 2
    return sums.select(group, F.when((F.col("_p") > 0) & (F.col("_q") > 0), above / (F.col("_p") * F.col("_q"))).alias("auc"))


def youden_threshold(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Threshold maximising tpr - fpr, compared as exact fractions; highest wins ties."""
    pts = roc_points(df, score, label)
    # Products of two counts can exceed a bigint.
    tp, fp, p, n = (F.col(c).cast("decimal(19,0)") for c in ("tp", "fp", "P", "N"))
    j_exact = tp * n - fp * p
    best = pts.agg(F.max(F.struct(j_exact.alias("j"), F.col("threshold"), "tp", "fp", "P", "N")).alias("b"))
    tpr = F.when(F.col("b.P") > 0, F.col("b.tp") / F.col("b.P"))
    fpr = F.when(F.col("b.N") > 0, F.col("b.fp") / F.col("b.N"))
    return best.select(
        F.col("b.threshold").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"), (tpr - fpr).alias("j")
    )


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, cut, score: str = "score", label: str = "label") -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    cut = cut if isinstance(cut, F.Column) else F.lit(cut)
    pred = F.coalesce(F.col(score) >= cut, F.lit(False))
    pos = F.col(label) == 1
    c = df.agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(~pred & pos).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(k).cast("double") for k in ("tp", "fp", "tn", "fn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * p1 * r1, p1 + r1), _ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    acc = _ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row(
            "weighted avg",
            _ratio(p0 * s0 + p1 * s1, n),
            _ratio(r0 * s0 + r1 * s1, n),
            _ratio(f1_0 * s0 + f1_1 * s1, n),
            n,
        ),
    )
    return c.select(F.inline(rows))


def churn_metrics(df: DataFrame, score: str, label: str = "churned", cut: float | None = None) -> dict:
    """AUC, threshold, and churn figures at that threshold, for one score.

    The threshold is ``cut``, or else the Youden threshold of these rows.
    """
    scored = df.select(F.col(score).alias("score"), F.col(label).alias("label"))
    auc = roc_auc(scored).first()["auc"]
    if cut is None:
        youden = youden_threshold(scored).first()
        cut = youden["threshold"] if youden is not None else None
    report = {r["row"]: r for r in classification_report(scored, F.lit(cut)).collect()}
    return {
        "auc": auc,
        "threshold": cut,
        "precision": report["1"]["precision"],
        "recall": report["1"]["recall"],
        "f1_churn": report["1"]["f1"],
        "accuracy": report["accuracy"]["f1"],
    }
