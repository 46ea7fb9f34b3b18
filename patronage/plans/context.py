"""Inputs and stage tables of one run over a folder of extracts.

A folder holds ``invoice_lines``, ``invoice_lines_archive``, ``fee_codes``,
``segment_names`` and ``what_if_scenarios`` as Parquet.  Stages hand over
through tables in the session's shared folder: the prepared lines are
written once per input set and every later job reads them, with the period
as a partition column so calibration-only jobs prune the holdout files.
What must outlive a change of the inputs (the record of trained models,
scoring snapshots, stream progress) has a folder of its own.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import cleaning
from patronage.sources import extracts
from patronage.sources.storage import Workspace, lasting_folder, ship_package


@dataclass(frozen=True)
class Dates:
    """Calibration ends on one day, holdout runs from the next one to another; all days are whole."""

    calibration_end: str
    holdout_end: str

    @property
    def holdout_start(self) -> str:
        return str(dt.date.fromisoformat(self.calibration_end) + dt.timedelta(days=1))

    @property
    def as_of(self) -> str:
        """The end of the last calibration day, from which whole days are counted."""
        return f"{self.holdout_start} 00:00:00"


STUDY = Dates("2011-06-30", "2011-12-09")

PREPARED_COLUMNS = [*cleaning.CLEAN_COLUMNS, "period"]


class Run:
    """Paths, cleaning rules and stage tables for one folder of inputs.

    ``dates`` split the lines into calibration and holdout; other dates than the
    usual ones have features and models of their own.  ``line`` names a line of
    published models and their snapshots, apart from those in daily use.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, root: str | None = None, dates: Dates = STUDY, line: str | None = None
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.current_path = posixpath.join(source_dir, "invoice_lines.parquet")
        self.archive_path = posixpath.join(source_dir, "invoice_lines_archive.parquet")
        self.fee_codes_path = posixpath.join(source_dir, "fee_codes.parquet")
        self.segment_names_path = posixpath.join(source_dir, "segment_names.parquet")
        self.scenarios_path = posixpath.join(source_dir, "what_if_scenarios.parquet")
        self.dates = dates
        self.lines = Workspace(
            spark, [self.archive_path, self.current_path, self.fee_codes_path], root
        )
        self.workspace = self.lines if dates == STUDY else self.lines.part(f"until_{dates.calibration_end}_{dates.holdout_end}")
        # Models, snapshots and stream progress outlive a change of the inputs.
        self.home = posixpath.join(lasting_folder(spark, source_dir, root), line or "")
        self._rules: cleaning.CleaningRules | None = None
        ship_package(spark)

    # inputs -------------------------------------------------------------
    def raw_lines(self, with_order: bool = False) -> DataFrame:
        return extracts.load_extracts(
            self.spark, self.archive_path, self.current_path, with_order=with_order
        )

    def rules(self) -> cleaning.CleaningRules:
        if self._rules is None:
            codes = extracts.read_fee_codes(self.spark, self.fee_codes_path)
            # Parquet files know their number of rows, so no column is read.
            self._rules = cleaning.CleaningRules(codes, lines=self.raw_lines().count())
        return self._rules

    def segment_names(self) -> DataFrame:
        return extracts.read_segment_names(self.spark, self.segment_names_path)

    def scenarios(self) -> DataFrame:
        return extracts.read_scenarios(self.spark, self.scenarios_path)

    # stages -------------------------------------------------------------
    def build_prepared(self) -> DataFrame:
        clean = cleaning.clean_transactions(self.raw_lines(with_order=True), self.rules())
        return self.with_period(clean, STUDY)

    @staticmethod
    def with_period(clean: DataFrame, dates: Dates) -> DataFrame:
        return cleaning.assign_period(clean, dates.calibration_end, dates.holdout_start, dates.holdout_end)

    def prepared(self) -> DataFrame:
        """Clean lines with their period, from the stage table."""
        table = self.lines.table("prepared", self.build_prepared, partition_by=["period"])
        if self.dates != STUDY:
            table = self.with_period(table.drop("period"), self.dates)
        return table.select(*PREPARED_COLUMNS)

    def calibration(self) -> DataFrame:
        return self.prepared().where(F.col("period") == "calibration")

    def holdout(self) -> DataFrame:
        return self.prepared().where(F.col("period") == "holdout")

    def in_periods(self) -> DataFrame:
        return self.prepared().where(F.col("period").isNotNull())
