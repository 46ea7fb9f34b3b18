"""Feature scaling fitted on one table and applied as a projection.

Fitting collects a handful of numbers per feature (median and quartiles, or
mean and standard deviation); applying them is a column expression, so
scoring needs no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.quantiles import exact_quantiles


@dataclass(frozen=True)
class Scaler:
    """Per-feature centre and scale: value -> (value - centre) / scale."""

    features: tuple[str, ...]
    centre: tuple[float, ...]
    scale: tuple[float, ...]

    def apply(self, df: DataFrame, nulls_as_zero: bool = False) -> DataFrame:
        cols = {}
        for f, c, s in zip(self.features, self.centre, self.scale):
            x = F.col(f).cast("double")
            if nulls_as_zero:
                x = F.coalesce(x, F.lit(0.0))
            cols[f] = (x - F.lit(c)) / F.lit(s)
        return df.withColumns(cols)

    def as_rows(self) -> list[tuple[str, float, float]]:
        return list(zip(self.features, self.centre, self.scale))


def _long(df: DataFrame, features: list[str], key: str = "customer_id") -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    ).alias("p")
    return df.select(key, pairs).select(key, "p.feature", "p.value")


def fit_robust(df: DataFrame, features: list[str]) -> Scaler:
    """Median and interquartile range (linear interpolation); IQR 0 becomes 1."""
    qs = exact_quantiles(_long(df, features), "value", [0.5, 0.25, 0.75], by=["feature"]).collect()
    stats = {r["feature"]: r["q"] for r in qs}
    centre, scale = [], []
    for f in features:
        med, p25, p75 = stats.get(f, [0.0, 0.0, 0.0])
        iqr = p75 - p25
        centre.append(float(med))
        scale.append(float(iqr) if iqr != 0 else 1.0)
    return Scaler(tuple(features), tuple(centre), tuple(scale))


def fit_standard(df: DataFrame, features: list[str], nulls_as_zero: bool = False) -> Scaler:
    """Mean and population standard deviation; a deviation of 0 becomes 1."""
    def x(f):
        c = F.col(f).cast("double")
        return F.coalesce(c, F.lit(0.0)) if nulls_as_zero else c

    row = df.agg(
        *[F.avg(x(f)).alias("m_" + f) for f in features], *[F.stddev_pop(x(f)).alias("s_" + f) for f in features]
    ).first()
    centre = tuple(float(row["m_" + f] or 0.0) for f in features)
    scale = tuple(float(row["s_" + f]) if row["s_" + f] else 1.0 for f in features)
    return Scaler(tuple(features), centre, scale)


def scaled_long(df: DataFrame, scaler: Scaler, key: str = "customer_id") -> DataFrame:
    """One row per (customer, feature) with the scaled value."""
    return _long(scaler.apply(df.select(key, *scaler.features)), list(scaler.features), key)
