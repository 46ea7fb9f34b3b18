"""Jobs that ingest, clean, audit and profile the invoice lines.

Each job takes a Spark session and the folder holding the extracts and
returns a DataFrame; jobs that keep tables write them under the session's
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import cleaning, quality
from patronage.plans.context import PREPARED_COLUMNS, STUDY, Run
from patronage.sources import extracts
from patronage.sources.storage import write_table


def load_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both extracts with declared schemas, unioned by column name."""
    return Run(spark, source_dir).raw_lines()


def drop_non_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract lines without postage, fee, voucher and other non-product codes."""
    run = Run(spark, source_dir)
    return cleaning.drop_non_products(run.raw_lines(), run.rules().fee_codes)


def dedupe_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """First line of each duplicate key with the number of copies."""
    run = Run(spark, source_dir)
    out = cleaning.dedupe_lines(run.raw_lines(with_order=True), with_copies=True, lines=run.rules().lines)
    return out.select(
        "source", *cleaning.CLEAN_COLUMNS[:-1], F.col("copies").cast("bigint").alias("copies")
    )


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean purchase lines with line totals."""
    run = Run(spark, source_dir)
    return run.prepared().select(*cleaning.CLEAN_COLUMNS)


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped by each cleaning rule, first failing rule only."""
    run = Run(spark, source_dir)
    return cleaning.cleaning_audit(run.raw_lines(with_order=True), run.rules())


def prepare_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, label periods, and write the line tables and the cleaning log.

    The clean table is written once, partitioned by period: its
    ``period=calibration`` and ``period=holdout`` folders are the
    calibration and holdout tables, so no line is written twice.
    """
    run = Run(spark, source_dir)
    ws = run.workspace
    prepared = ws.write(run.build_prepared(), "prepared", partition_by=["period"])
    ws.write(cleaning.cleaning_audit(run.raw_lines(with_order=True), run.rules()), "cleaning_log")
    return prepared.select(*PREPARED_COLUMNS)


def prepare_csv_extracts(spark: SparkSession, archive_path: str, current_path: str, fee_codes_path: str, out: str) -> DataFrame:
    """Clean both extracts from their CSV exports, label periods and write the lines to ``out``.

    Like :func:`prepare_transactions`: one table, whose ``period=calibration`` and
    ``period=holdout`` folders are the tables of the periods.  Earlier output is replaced.
    """
    lines = extracts.load_csv_extracts(spark, archive_path, current_path)
    rules = cleaning.CleaningRules(extracts.read_fee_codes(spark, fee_codes_path))
    write_table(Run.with_period(cleaning.clean_transactions(lines, rules), STUDY), out, partition_by=["period"])
    return spark.read.parquet(out).select(*PREPARED_COLUMNS)


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, customers, date span and revenue overall and per period."""
    return cleaning.dataset_summary(Run(spark, source_dir).prepared())


def approx_period_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per period and country: exact lines and revenue, sketched customer counts."""
    return cleaning.approx_period_summary(Run(spark, source_dir).prepared())


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, sample std, extremes and exact interpolated percentiles per numeric column."""
    return quality.numeric_profile(Run(spark, source_dir).prepared())


def approx_numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric profile with sketched percentiles, one pass over the lines."""
    return quality.numeric_profile(Run(spark, source_dir).prepared(), exact=False)


def validate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 19 data-quality checks, saved with a numeric profile.

    Failed checks are rows like others; ``quality.raise_on_failure`` is the gate.
    """
    run = Run(spark, source_dir)
    prepared = run.prepared()
    report = quality.validation_report(prepared)
    saved = run.workspace.write(report, "validation_report")
    run.workspace.write(quality.numeric_profile(prepared), "numeric_profile")
    return saved
