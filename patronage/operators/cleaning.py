"""Cleaning invoice lines into purchase lines.

The rules run in a fixed order; a rule drops only the lines that *match* it,
so a null quantity, price or date survives cleaning (and is caught later by
validation).  Duplicates are lines equal in (invoice, stock_code, quantity,
invoice_date, customer_id), nulls equal to each other; the first in input
order survives, keeping its own price and description.

Line-level work is keyed on (customer_id, invoice): the duplicate key contains
both, and so do the invoice roll-ups downstream, so one shuffle of the lines
serves them all.  Keying on the customer alone would send a wholesale
account's lines to a single task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.ordering import spread, with_scalars

DUPLICATE_KEY = ["invoice", "stock_code", "quantity", "invoice_date", "customer_id"]

# Order in which cleaning rules are charged in the audit.
AUDIT_STEPS = [
    "missing_customer",
    "cancellation",
    "nonpositive_quantity",
    "non_product",
    "nonpositive_price",
    "duplicate",
    "out_of_range_date",
]


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning rules.

    ``fee_codes`` is a table whose ``stock_code`` lists the non-product codes.
    ``lines`` is about how many lines there are, if known: it changes no result,
    only among how many tasks they are shared out.
    """

    fee_codes: DataFrame | None = None
    cancel_prefix: str | None = "C"
    min_date: str = "2009-12-01 00:00:00"
    max_date: str = "2011-12-10 00:00:00"
    order_col: str = "line_order"
    lines: int | None = None
    extra: dict = field(default_factory=dict)


def _matches(cond) -> F.Column:
    """True only when ``cond`` is true; null counts as not matching."""
    return F.coalesce(cond, F.lit(False))


def is_anonymous(df=None) -> F.Column:
    return F.col("customer_id").isNull()


def is_cancellation(prefix: str | None = "C") -> F.Column:
    """Whether the invoice number starts with ``prefix``; without one, no line is a cancellation."""
    return F.lit(False) if prefix is None else _matches(F.col("invoice").startswith(prefix))


def is_return() -> F.Column:
    return _matches(F.col("quantity") <= 0)


def is_bad_price() -> F.Column:
    return _matches(F.col("price") <= 0)


def is_out_of_range(min_date: str, max_date: str) -> F.Column:
    ts = F.col("invoice_date")
    lo = F.lit(min_date).cast("timestamp_ntz")
    hi = F.lit(max_date).cast("timestamp_ntz")
    return _matches((ts < lo) | (ts > hi))


def drop_anonymous(tx: DataFrame) -> DataFrame:
    return tx.where(~is_anonymous())


def drop_cancellations(tx: DataFrame, prefix: str = "C") -> DataFrame:
    return tx.where(~is_cancellation(prefix))


def drop_returns(tx: DataFrame) -> DataFrame:
    return tx.where(~is_return())


def drop_non_products(tx: DataFrame, codes: DataFrame | None) -> DataFrame:
    """Drop lines whose stock code is listed in ``codes``, whatever its case."""
    if codes is None:
        return tx
    listed = codes.select(F.upper("stock_code").alias("_code"))
    return tx.join(listed, F.upper(tx["stock_code"]) == listed["_code"], "left_anti")


def mark_non_products(tx: DataFrame, codes: DataFrame | None) -> DataFrame:
    """Add ``non_product``: whether the line's stock code is listed in ``codes``."""
    if codes is None:
        return tx.withColumn("non_product", F.lit(False))
    listed = codes.select(F.upper("stock_code").alias("_code")).distinct()
    joined = tx.join(listed, F.upper(tx["stock_code"]) == listed["_code"], "left")
    return joined.withColumn("non_product", F.col("_code").isNotNull()).drop("_code")


def drop_bad_prices(tx: DataFrame) -> DataFrame:
    return tx.where(~is_bad_price())


def filter_dates(tx: DataFrame, min_date: str, max_date: str) -> DataFrame:
    return tx.where(~is_out_of_range(min_date, max_date))


def co_locate_lines(tx: DataFrame, lines: int | None = None) -> DataFrame:
    """Hash-partition lines on (customer_id, invoice) for the keyed steps after."""
    return spread(tx, ["customer_id", "invoice"], lines)


def dedupe_lines(
    tx: DataFrame, order_col: str = "line_order", with_copies: bool = False, lines: int | None = None
) -> DataFrame:
    """Keep the first line, by ``order_col``, of each duplicate key.

    With ``with_copies`` the survivor also carries ``copies``, the number of
    lines sharing its key.  ``lines`` is about how many there are, if known.
    """
    key = Window.partitionBy(*DUPLICATE_KEY)
    first = key.orderBy(order_col)
    out = co_locate_lines(tx, lines).withColumn("_rn", F.row_number().over(first))
    if with_copies:
        out = out.withColumn("copies", F.count(F.lit(1)).over(key))
    return out.where(F.col("_rn") == 1).drop("_rn")


def line_totals(tx: DataFrame) -> DataFrame:
    """Money as decimal(18,4): price rounded half-up, total = quantity x price."""
    price = F.col("price").cast("decimal(18,4)")
    total = (F.col("quantity").cast("decimal(20,0)") * price).cast("decimal(18,4)")
    return tx.withColumns({"price": price, "total_amount": total})


CLEAN_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "total_amount",
]


def clean_transactions(tx: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply every cleaning rule and add line totals.

    The row filters all precede the deduplication: a duplicate key includes
    the date, so copies are in or out of the date range together and the
    survivors are the same either way.  The filters are plain predicates, so
    the null-customer test reaches the Parquet scan.
    """
    deduped = dedupe_lines(passing_lines(tx, rules), rules.order_col, lines=rules.lines)
    return line_totals(deduped).select(*CLEAN_COLUMNS)


def passing_lines(tx: DataFrame, rules: CleaningRules) -> DataFrame:
    """Lines that no rule on single lines drops; copies are still in."""
    kept = (
        tx.where(~is_anonymous())
        .where(~is_cancellation(rules.cancel_prefix))
        .where(~is_return())
        .where(~is_bad_price())
        .where(~is_out_of_range(rules.min_date, rules.max_date))
    )
    return drop_non_products(kept, rules.fee_codes)


def cleaning_audit(tx: DataFrame, rules: CleaningRules) -> DataFrame:
    """Rows dropped per rule, each line charged to the first rule it fails.

    Duplicates are judged among the lines that pass the first five rules.
    Nine rows: input, the seven rules in order, output.
    """
    reason = (
        F.when(is_anonymous(), "missing_customer")
        .when(is_cancellation(rules.cancel_prefix), "cancellation")
        .when(is_return(), "nonpositive_quantity")
        .when(F.col("non_product"), "non_product")
        .when(is_bad_price(), "nonpositive_price")
    )
    # One scan and one keyed shuffle: rows failing an earlier rule form
    # their own window partition, so duplicates are ranked among passing
    # rows only.
    tagged = mark_non_products(tx, rules.fee_codes).withColumn("_reason", reason).withColumn("_passes", F.col("_reason").isNull())
    first = Window.partitionBy(*DUPLICATE_KEY, "_passes").orderBy(rules.order_col)
    ranked = co_locate_lines(tagged, rules.lines).withColumn("_rn", F.row_number().over(first))
    charged = ranked.select(
        F.when(~F.col("_passes"), F.col("_reason"))
        .when(F.col("_rn") > 1, "duplicate")
        .when(is_out_of_range(rules.min_date, rules.max_date), "out_of_range_date")
        .otherwise("output")
        .alias("_reason")
    )
    counts = charged.groupBy("_reason").agg(F.count(F.lit(1)).alias("rows"))
    steps = ["input", *AUDIT_STEPS, "output"]
    spark = tx.sparkSession
    order = spark.createDataFrame([(s, i) for i, s in enumerate(steps)], "step string, _i int")
    per_step = order.join(F.broadcast(counts.withColumnRenamed("_reason", "step")), "step", "left")
    total = counts.agg(F.sum("rows").alias("_input"))
    out = with_scalars(per_step, total)
    rows = F.when(F.col("step") == "input", F.col("_input")).otherwise(F.coalesce("rows", F.lit(0)))
    return out.select(
        "step",
        rows.cast("bigint").alias("rows"),
        F.try_divide(rows.cast("double"), F.col("_input").cast("double")).alias("share"),
        "_i",
    ).orderBy("_i").drop("_i")


def assign_period(
    tx: DataFrame,
    calibration_end: str = "2011-06-30",
    holdout_start: str = "2011-07-01",
    holdout_end: str = "2011-12-09",
) -> DataFrame:
    """Label each line 'calibration', 'holdout' or null by its calendar day.

    Date bounds cover their whole day, so lines in the daytime of the last
    calibration day are calibration lines.
    """
    day = F.to_date("invoice_date")
    period = F.when(day <= F.lit(calibration_end).cast("date"), "calibration").when(
        day.between(F.lit(holdout_start).cast("date"), F.lit(holdout_end).cast("date")), "holdout"
    )
    return tx.withColumn("period", period)


def temporal_split(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Calibration and holdout lines of a table labelled by :func:`assign_period`."""
    return (
        tx.where(F.col("period") == "calibration"),
        tx.where(F.col("period") == "holdout"),
    )


PERIODS = ["calibration", "holdout", "all"]


def dataset_summary(tx: DataFrame) -> DataFrame:
    """Lines, distinct customers, date span and revenue overall and per period.

    A rollup gives the periods and the grand total in one pass; a fixed list
    of periods makes empty periods appear with zeros.
    """
    rolled = tx.rollup("period").agg(
        F.grouping("period").alias("_g"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.sum("total_amount").alias("revenue"),
    )
    named = rolled.where((F.col("_g") == 1) | F.col("period").isNotNull()).select(
        F.when(F.col("_g") == 1, "all").otherwise(F.col("period")).alias("period"),
        "lines",
        "customers",
        "first_date",
        "last_date",
        "revenue",
    )
    spark = tx.sparkSession
    periods = spark.createDataFrame([(p, i) for i, p in enumerate(PERIODS)], "period string, _i int")
    out = periods.join(F.broadcast(named), "period", "left")
    return out.select(
        "period",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        "first_date",
        "last_date",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        "_i",
    ).orderBy("_i").drop("_i")


def approx_period_summary(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (period, country): exact lines and revenue, estimated distinct customers.

    HyperLogLog++ sketches merge map-side, so no per-customer shuffle is
    needed; ``rsd`` is the sketch's relative standard deviation.
    """
    return (
        tx.where(F.col("period").isNotNull())
        .groupBy("period", "country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
            F.approx_count_distinct("customer_id", rsd).alias("customers"),
        )
    )
