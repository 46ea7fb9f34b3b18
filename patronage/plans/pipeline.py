"""The whole refresh chain, resumable stage by stage.

Each finished stage leaves a one-row marker table in the workspace of its
inputs.  A run that starts again takes these rows as they are and goes on
with the first stage that has none; changed inputs have a workspace of their
own, so every stage runs again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import quality
from patronage.plans import features, models, prepare, scoring
from patronage.plans.context import Run
from patronage.sources.storage import path_exists

STAGES = [
    ("prepare", prepare.prepare_transactions),
    ("validate", prepare.validate_transactions),
    ("features", features.build_customer_features),
    ("train", models.train_customer_models),
    ("segment", models.segment_customers),
    ("score", scoring.score_customers),
    ("monitor", scoring.monitor_scoring),
    ("dashboard", scoring.dashboard_refresh),
]
ROWS = "stage_number int, stage string, status string, row_count bigint"


def refresh(spark: SparkSession, source_dir: str, report_only: bool = False) -> DataFrame:
    """Run or resume the chain; one row a stage: done, failed or not run.

    A failed check stops the chain after the validation stage, unless
    ``report_only`` is set.  An error in a stage fails the job.
    """
    markers = posixpath.join(Run(spark, source_dir).workspace.root, "stages")
    rows, open_gate = [], True
    for number, (name, job) in enumerate(STAGES, start=1):
        if not open_gate:
            rows.append((number, name, "not run", None))
            continue
        marker = posixpath.join(markers, name)
        if not path_exists(spark, posixpath.join(marker, "_SUCCESS")):
            result = job(spark, source_dir)
            status = "done"
            if name == "validate":
                try:
                    quality.raise_on_failure(result)
                except quality.ValidationError:
                    status = "failed"
            done = spark.createDataFrame([(number, name, status, result.count())], ROWS)
            done.coalesce(1).write.mode("overwrite").parquet(marker)
        row = spark.read.schema(ROWS).parquet(marker).first()
        rows.append(tuple(row))
        open_gate = report_only or row["status"] == "done"
    return spark.createDataFrame(rows, ROWS)


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole chain, with failed checks reported only."""
    return refresh(spark, source_dir, report_only=True)
