"""Drift baselines and scoring-run checks.

Baselines hold, per feature, the decile bins of the training values with
their (floored and renormalised) shares, mean, population spread and count.
A scoring run is binned on the training edges and compared by population
stability index.  Features are unpivoted so one grouped pass serves all of
them; edges are joined back per feature, never collected per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.columns import round_even
from patronage.functions.ordering import with_scalars
from patronage.functions.quantiles import exact_quantiles

SHARE_FLOOR = 1e-4
DECILES = [i / 10 for i in range(1, 10)]
STATUS_ORDER = ["ALERT", "WARNING", "MISSING_BASELINE", "NO_DATA", "OK"]


def unpivot_features(df: DataFrame, features: list[str]) -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    ).alias("p")
    long = df.select(pairs).select("p.feature", "p.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _bin_of(edges: F.Column, value: F.Column) -> F.Column:
    """Left-closed bins: the number of inner edges at or below the value."""
    return F.size(F.filter(edges, lambda e: e <= value)).cast("int")


def _floored_shares(counts: DataFrame, by: list[str], count: str = "cnt", out: str = "share") -> DataFrame:
    w = Window.partitionBy(*by)
    raw = F.col(count) / F.sum(count).over(w)
    floored = F.greatest(raw, F.lit(SHARE_FLOOR))
    staged = counts.withColumn("_f", floored)
    return staged.withColumn(out, F.col("_f") / F.sum("_f").over(w)).drop("_f")


def feature_baselines(fm: DataFrame, features: list[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Decile bins, floored shares, mean, population std and n per feature.

    ``exact`` uses interpolated percentiles; otherwise a quantile sketch with
    rank error about ``1 / accuracy``.  Windows here run over bins of one
    feature (at most ten rows each).
    """
    long = unpivot_features(fm, features)
    if exact:
        edges = exact_quantiles(long, "value", DECILES, by=["feature"]).select(
            "feature", F.array_distinct("q").alias("edges")
        )
    else:
        arr = F.array(*[F.lit(p) for p in DECILES])
        edges = long.groupBy("feature").agg(
            F.array_distinct(F.percentile_approx("value", arr, accuracy).cast("array<double>")).alias("edges")
        )
    moments = long.groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.count(F.lit(1)).alias("n")
    )
    # Edges are one small row per feature: broadcast them to the values.
    binned = long.join(F.broadcast(edges), "feature").withColumn("bin", _bin_of(F.col("edges"), F.col("value")))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("cnt"))
    all_bins = edges.select(
        "feature", "edges", F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin")
    )
    full = all_bins.join(counts, ["feature", "bin"], "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)))
    shares = _floored_shares(full, ["feature"])
    lower = F.when(F.col("bin") == 0, F.lit(float("-inf"))).otherwise(F.element_at("edges", F.col("bin")))
    upper = F.when(F.col("bin") == F.size("edges"), F.lit(float("inf"))).otherwise(
        F.element_at("edges", F.col("bin") + 1)
    )
    return shares.join(moments, "feature").select(
        "feature",
        F.col("bin").cast("int").alias("bin"),
        lower.cast("double").alias("lower"),
        upper.cast("double").alias("upper"),
        "share",
        "mean",
        "std",
        F.col("n").cast("bigint").alias("n"),
    )


def feature_drift(baselines: DataFrame, scoring: DataFrame, features: list[str]) -> DataFrame:
    """PSI per scoring feature against its baseline, with status and position."""
    spark = scoring.sparkSession
    long = unpivot_features(scoring, features)
    edges = baselines.groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("bin", "lower"))).alias("_b"),
        F.first("mean").alias("train_mean"),
    ).select(
        "feature",
        F.transform(F.slice("_b", 2, 1_000_000), lambda s: s["lower"]).alias("edges"),
        "train_mean",
    )
    binned = long.join(F.broadcast(edges), "feature").withColumn("bin", _bin_of(F.col("edges"), F.col("value")))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("cnt"))
    expected = baselines.select("feature", "bin", F.col("share").alias("e"))
    full = expected.join(counts, ["feature", "bin"], "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)))
    actual = _floored_shares(full, ["feature"], out="a")
    a = F.greatest(F.col("a"), F.lit(SHARE_FLOOR))
    e = F.greatest(F.col("e"), F.lit(SHARE_FLOOR))
    psi = actual.groupBy("feature").agg(
        F.sum((a - e) * F.log(a / e)).alias("psi"), F.sum("cnt").alias("_seen")
    )
    score_means = long.groupBy("feature").agg(F.avg("value").alias("score_mean"))
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    joined = (
        names.join(edges.select("feature", "train_mean"), "feature", "left")
        .join(psi, "feature", "left")
        .join(score_means, "feature", "left")
    )
    has_base = F.col("train_mean").isNotNull()
    status = (
        F.when(~has_base, "MISSING_BASELINE")
        .when(F.col("score_mean").isNull(), "NO_DATA")
        .when(F.col("psi") < 0.1, "OK")
        .when(F.col("psi") < 0.2, "WARNING")
        .otherwise("ALERT")
    )
    shaped = joined.withColumn("status", status).select(
        "feature",
        F.when(F.col("status").isin("MISSING_BASELINE", "NO_DATA"), F.lit(None)).otherwise(
            round_even("psi", 4)
        ).alias("psi"),
        "status",
        round_even("train_mean", 4).alias("train_mean"),
        round_even("score_mean", 4).alias("score_mean"),
        F.col("psi").alias("_raw"),
    )
    rank = F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("status"))
    # One row per feature: a window over a few dozen rows.
    order = Window.orderBy(rank, F.col("_raw").desc_nulls_last(), F.col("feature"))
    return shaped.withColumn("position", F.row_number().over(order).cast("int")).drop("_raw")


def drift_overall(drift: DataFrame) -> DataFrame:
    """Overall drift status: ALERT above two alerts, else WARNING on any warning."""
    c = drift.agg(
        F.count_if(F.col("status") == "ALERT").alias("a"), F.count_if(F.col("status") == "WARNING").alias("w")
    )
    status = F.when(F.col("a") > 2, "ALERT").when(F.col("w") > 0, "WARNING").otherwise("OK")
    return c.select(
        F.lit("overall").alias("feature"),
        F.lit(None).cast("double").alias("psi"),
        status.alias("status"),
        F.lit(None).cast("double").alias("train_mean"),
        F.lit(None).cast("double").alias("score_mean"),
        F.lit(0).alias("position"),
    )


def prediction_baselines(predictions: DataFrame, columns: list[str]) -> DataFrame:
    """Number, mean, population std, min and max of each prediction's non-null values.

    Columns that are missing or hold no value have no row.
    """
    known = [F.col(c) if c in predictions.columns else F.lit(None).cast("double").alias(c) for c in columns]
    long = unpivot_features(predictions.select(known), columns)
    return long.groupBy(F.col("feature").alias("prediction")).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.when(F.min("value") == F.max("value"), 0.0).otherwise(F.stddev_pop("value")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def prediction_shift(train: DataFrame, score: DataFrame, columns: list[str], sigma: float = 2.0) -> DataFrame:
    """Compare a scoring run's predictions with those of training; see :func:`shift_from_baselines`."""
    return shift_from_baselines(prediction_baselines(train, columns), score, columns, sigma)


def shift_from_baselines(baselines: DataFrame, score: DataFrame, columns: list[str], sigma: float = 2.0) -> DataFrame:
    """z = |score mean - train mean| / train std; ALERT above ``sigma``.

    A column without a baseline or a score has status MISSING_BASELINE.
    """

    def pick(table: DataFrame, side: str) -> DataFrame:
        own = lambda c, v: F.max(F.when(F.col("prediction") == c, F.col(v)))
        return table.agg(
            *[own(c, "mean").alias(f"{side}m_{c}") for c in columns], *[own(c, "std").alias(f"{side}s_{c}") for c in columns]
        )

    both = with_scalars(pick(baselines, "t"), pick(prediction_baselines(score, columns), "s"))
    rows = []
    for c in columns:
        tm, ts = F.col("tm_" + c), F.col("ts_" + c)
        sm, ss = F.col("sm_" + c), F.col("ss_" + c)
        diff = F.abs(sm - tm)
        z = F.when(ts > 0, diff / ts).otherwise(F.lit(0.0))
        status = (
            F.when(tm.isNull() | sm.isNull(), "MISSING_BASELINE")
            .when(ts > 0, F.when(z > sigma, "ALERT").otherwise("OK"))
            .when(diff < 1e-6, "OK")
            .otherwise("ALERT")
        )
        missing = tm.isNull() | sm.isNull()
        rows.append(
            F.struct(
                F.lit(c).alias("prediction"),
                F.when(~missing, round_even(tm, 2)).alias("train_mean"),
                F.when(~missing, round_even(ts, 2)).alias("train_std"),
                F.when(~missing, round_even(sm, 2)).alias("score_mean"),
                F.when(~missing, round_even(ss, 2)).alias("score_std"),
                F.when(~missing, round_even(z, 2)).alias("z_score"),
                status.alias("status"),
            )
        )
    return both.select(F.inline(F.array(*rows)))


def churn_rate_check(df: DataFrame, prob: str, threshold: float = 0.5, lo: float = 0.15, hi: float = 0.70) -> DataFrame:
    c = df.agg(F.count(F.lit(1)).alias("customers"), F.avg((F.col(prob) >= threshold).cast("double")).alias("_r"))
    return c.select(
        F.col("customers").cast("bigint").alias("customers"),
        round_even("_r", 4).alias("churn_rate"),
        F.when((F.col("_r") >= lo) & (F.col("_r") <= hi), "OK").otherwise("WARNING").alias("status"),
    )


def coverage_check(inputs: DataFrame, scored: DataFrame, key: str = "customer_id") -> DataFrame:
    """Scored customers over distinct input customers, with status."""
    want = inputs.select(key).distinct()
    got = scored.select(key).distinct()
    joined = want.join(got.withColumn("_s", F.lit(1)), key, "left")
    c = joined.agg(F.count(F.lit(1)).alias("total_input"), F.count("_s").alias("scored"))
    cov = F.when(F.col("total_input") > 0, F.col("scored") / F.col("total_input")).otherwise(F.lit(0.0))
    return c.select(
        F.col("total_input").cast("bigint").alias("total_input"),
        F.col("scored").cast("bigint").alias("scored"),
        (F.col("total_input") - F.col("scored")).cast("bigint").alias("failed"),
        round_even(cov, 4).alias("coverage"),
        F.when(cov >= 0.95, "OK").when(cov >= 0.80, "WARNING").otherwise("ALERT").alias("status"),
    )


def monitoring_status(drift: DataFrame, shift: DataFrame, churn: DataFrame, coverage: DataFrame) -> DataFrame:
    """Overall status with the counts behind it.

    ALERT on more than two drift alerts, any prediction alert or a coverage
    alert; otherwise WARNING on any drift warning or a churn-rate warning;
    otherwise OK.  One or two drift alerts alone leave the status OK, and a
    coverage warning is not escalated.
    """
    d = drift.agg(
        F.count_if(F.col("status") == "ALERT").alias("drift_alerts"),
        F.count_if(F.col("status") == "WARNING").alias("drift_warnings"),
        F.count_if(F.col("status") == "OK").alias("features_ok"),
    )
    p = shift.agg(F.count_if(F.col("status") == "ALERT").alias("prediction_alerts"))
    c = churn.select(F.col("status").alias("churn_status"))
    v = coverage.select(F.col("status").alias("coverage_status"))
    row = with_scalars(with_scalars(with_scalars(d, p), c), v)
    overall = (
        F.when(
            (F.col("drift_alerts") > 2) | (F.col("prediction_alerts") > 0) | (F.col("coverage_status") == "ALERT"),
            "ALERT",
        )
        .when((F.col("drift_warnings") > 0) | (F.col("churn_status") != "OK"), "WARNING")
        .otherwise("OK")
    )
    return row.select(
        overall.alias("overall_status"),
        F.col("drift_alerts").cast("bigint").alias("drift_alerts"),
        F.col("drift_warnings").cast("bigint").alias("drift_warnings"),
        F.col("features_ok").cast("bigint").alias("features_ok"),
        F.col("prediction_alerts").cast("bigint").alias("prediction_alerts"),
        "churn_status",
        "coverage_status",
    )
