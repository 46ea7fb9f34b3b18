"""Data-quality checks and numeric profiles of clean lines.

All 19 checks come from one fused aggregate over the lines, one grouped
count for duplicates and the table schema; they are returned as rows
``(check, observed, status)``.  A violation is FAIL, except for revenue and
duplicates, which WARN.  The gate that fails a run is separate from the
report, so the report can be saved first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.ordering import with_scalars
from patronage.functions.quantiles import exact_quantiles
from patronage.operators.cleaning import DUPLICATE_KEY

PROFILE_COLUMNS = ["quantity", "price", "total_amount"]
PROFILE_PROBS = [0.5, 0.05, 0.25, 0.75, 0.95]


@dataclass(frozen=True)
class Bounds:
    """Thresholds of the validation checks."""

    min_date: str = "2009-12-01 00:00:00"
    max_date: str = "2011-12-10 00:00:00"
    min_customers: int = 4000
    max_customers: int = 6000
    min_revenue: float = 5e6
    max_revenue: float = 25e6
    holdout_start: str = "2011-07-01 00:00:00"
    min_calibration_customers: int = 3000
    min_holdout_customers: int = 1000


def _text(c: F.Column) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def _status(ok: F.Column, soft: bool = False) -> F.Column:
    bad = "WARN" if soft else "FAIL"
    return F.when(F.coalesce(ok, F.lit(False)), "PASS").otherwise(bad)


def nan_or_null(c: str) -> F.Column:
    return F.col(c).isNull() | F.isnan(F.col(c).cast("double"))


def _numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def validation_report(tx: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """All 19 checks over lines labelled with ``period``."""
    cal = F.col("period") == "calibration"
    hold = F.col("period") == "holdout"
    stats = tx.agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count_if(F.col("invoice_date").isNull()).alias("null_invoice_date"),
        F.count_if(nan_or_null("quantity")).alias("null_quantity"),
        F.count_if(nan_or_null("price")).alias("null_price"),
        F.count_if(F.col("quantity").try_cast("double") <= 0).alias("nonpositive_quantity"),
        F.count_if(F.col("price").try_cast("double") <= 0).alias("nonpositive_price"),
        F.count_if(F.col("total_amount").try_cast("double") <= 0).alias("nonpositive_total_amount"),
        F.min("invoice_date").alias("min_date"),
        F.max("invoice_date").alias("max_date"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("total_revenue"),
        F.max(F.when(cal, F.col("invoice_date"))).alias("calibration_max_date"),
        F.min(F.when(hold, F.col("invoice_date"))).alias("holdout_min_date"),
        F.count_distinct(F.when(cal, F.col("customer_id"))).alias("calibration_customers"),
        F.count_distinct(F.when(hold, F.col("customer_id"))).alias("holdout_customers"),
    )
    dup_groups = tx.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("n"))
    dups = dup_groups.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_rows")
    )
    row = with_scalars(stats, dups)
    schema = {f.name: f.dataType for f in tx.schema.fields}
    ts_ok = isinstance(schema.get("invoice_date"), (T.TimestampType, T.TimestampNTZType))
    lo = F.lit(bounds.min_date).cast("timestamp_ntz")
    hi = F.lit(bounds.max_date).cast("timestamp_ntz")
    hstart = F.lit(bounds.holdout_start).cast("timestamp_ntz")
    checks = []

    def add(name: str, observed: F.Column, status: F.Column) -> None:
        checks.append(F.struct(F.lit(name).alias("check"), _text(observed).alias("observed"), status.alias("status")))

    for c in ["null_customer_id", "null_invoice_date", "null_quantity", "null_price"]:
        add(c, F.col(c), _status(F.col(c) == 0))
    for c in ["nonpositive_quantity", "nonpositive_price", "nonpositive_total_amount"]:
        add(c, F.col(c), _status(F.col(c) == 0))
    add("min_date", F.col("min_date"), _status(F.col("min_date") >= lo))
    add("max_date", F.col("max_date"), _status(F.col("max_date") <= hi))
    n = F.col("customer_count")
    add("customer_count", n, _status((n >= bounds.min_customers) & (n <= bounds.max_customers)))
    rev = F.col("total_revenue")
    add(
        "total_revenue",
        rev,
        _status((rev >= bounds.min_revenue) & (rev <= bounds.max_revenue), soft=True),
    )
    add("duplicate_rows", F.col("duplicate_rows"), _status(F.col("duplicate_rows") == 0, soft=True))
    add("type_invoice_date", F.lit(str(schema.get("invoice_date"))), _status(F.lit(ts_ok)))
    add("type_quantity", F.lit(str(schema.get("quantity"))), _status(F.lit(_numeric(schema.get("quantity")))))
    add("type_price", F.lit(str(schema.get("price"))), _status(F.lit(_numeric(schema.get("price")))))
    add("calibration_max_date", F.col("calibration_max_date"), _status(F.col("calibration_max_date") < hstart))
    add("holdout_min_date", F.col("holdout_min_date"), _status(F.col("holdout_min_date") >= hstart))
    cc = F.col("calibration_customers")
    add("calibration_customers", cc, _status(cc >= bounds.min_calibration_customers))
    hc = F.col("holdout_customers")
    add("holdout_customers", hc, _status(hc >= bounds.min_holdout_customers))
    return row.select(F.inline(F.array(*checks)))


class ValidationError(ValueError):
    """Raised when a validation report holds a FAIL."""


def raise_on_failure(report: DataFrame) -> None:
    failed = [r["check"] for r in report.where(F.col("status") == "FAIL").select("check").collect()]
    if failed:
        raise ValidationError("data validation failed: " + ", ".join(sorted(failed)))


def numeric_profile(tx: DataFrame, columns: list[str] = PROFILE_COLUMNS, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Mean, sample std, min, max, median and p5/p25/p75/p95 per column.

    Columns are unpivoted so one grouped pass serves them all.  ``exact``
    interpolates between closest ranks; otherwise a quantile sketch with
    relative rank error ``1 / accuracy`` is used.
    """
    long = tx.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("p")
    ).select("p.column_name", F.col("p.v").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    moments = long.groupBy("column_name").agg(
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    if exact:
        qs = exact_quantiles(long, "v", PROFILE_PROBS, by=["column_name"]).select("column_name", "q")
    else:
        arr = F.array(*[F.lit(p) for p in PROFILE_PROBS])
        qs = long.groupBy("column_name").agg(F.percentile_approx("v", arr, accuracy).cast("array<double>").alias("q"))
    names = tx.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _i int")
    out = names.join(moments, "column_name", "left").join(qs, "column_name", "left")
    return out.select(
        "column_name",
        "mean",
        "std",
        "min",
        "max",
        *[F.col("q")[i].alias(n) for i, n in enumerate(["median", "p5", "p25", "p75", "p95"])],
        "_i",
    ).orderBy("_i").drop("_i")
