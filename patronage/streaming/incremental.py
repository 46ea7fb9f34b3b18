"""Incremental cleaning and RFM upkeep with Structured Streaming.

Invoice lines arrive as Parquet files.  Each micro-batch is cleaned with the
batch rules, deduplicated within itself in arrival order (file, then row),
and anti-joined against the keys already written by earlier batches, so the
first arrival of a duplicate key wins even when its copy comes later.  No
row is dropped for lateness; only the fixed date bounds apply.

Exactly once: the stream records its progress in a checkpoint folder, and
every table written from a batch is partitioned by batch id and written with
dynamic partition overwrite, so a batch replayed after a failure replaces
its own output instead of adding to it.  Earlier-batch lookups read only
partitions with a smaller batch id.

The customer RFM table is kept current the same way: each batch appends its
(customer, day, spend) deltas, then recomputes the figures of the customers
it touched from their day rows and appends them under its batch id.  The
current table is the newest row per customer; ``T`` counts to the newest
purchase day over all customers when it is read.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.functions.ordering import with_scalars
from patronage.operators import cleaning, rfm
from patronage.sources import extracts
from patronage.sources.storage import path_exists

BATCH = "batch_id"


def _write_batch(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``; None before the first write."""
    if not path_exists(spark, path):
        return None
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return None
    return table.where(F.col(BATCH) < batch_id)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def file_stream(spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int) -> DataFrame:
    """Stream the Parquet files of a folder, or a single file, in the order of their arrival."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        # Streams watch folders: take the file's folder and that file name only.
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _key_match(left: DataFrame, right: DataFrame) -> F.Column:
    cond = None
    for k in cleaning.DUPLICATE_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def clean_batch(batch: DataFrame, batch_id: int, rules: cleaning.CleaningRules, table: str) -> DataFrame:
    """Clean one batch and keep only first arrivals of each duplicate key."""
    spark = batch.sparkSession
    first = cleaning.dedupe_lines(cleaning.passing_lines(batch, rules), "line_order")
    earlier = _earlier(spark, table, batch_id)
    if earlier is not None:
        # Only dates this batch carries can clash; the range prunes row groups.
        span = first.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi")).first()
        seen = earlier.select(*cleaning.DUPLICATE_KEY)
        if span["lo"] is not None:
            seen = seen.where(
                F.col("invoice_date").isNull() | F.col("invoice_date").between(F.lit(span["lo"]), F.lit(span["hi"]))
            )
        else:
            seen = seen.where(F.col("invoice_date").isNull())
        first = first.join(seen, _key_match(first, seen), "left_anti")
    return cleaning.line_totals(first).select(*cleaning.CLEAN_COLUMNS)


def update_rfm(new_lines: DataFrame, batch_id: int, days_path: str, customers_path: str) -> None:
    """Append day deltas, then recompute and append the touched customers' figures.

    A batch without clean lines touches no customer and writes nothing.
    """
    if new_lines.isEmpty():
        return
    spark = new_lines.sparkSession
    deltas = rfm.purchase_days(new_lines).withColumn(BATCH, F.lit(batch_id))
    _write_batch(deltas, days_path)
    touched = deltas.select("customer_id").distinct()
    days = spark.read.parquet(days_path).where(F.col(BATCH) <= batch_id)
    mine = days.join(touched, "customer_id", "left_semi").groupBy("customer_id", "day").agg(
        F.sum("spend").alias("spend")
    )
    # T is resolved when the table is read; keep the first and last day here.
    figures = rfm.rfm_from_days(mine, F.current_date()).select(
        "customer_id", "frequency", "recency", "monetary_value", "first_day", "last_day"
    )
    _write_batch(figures.withColumn(BATCH, F.lit(batch_id)), customers_path)


def run_clean_stream(
    spark: SparkSession,
    current_path: str,
    fee_codes_path: str,
    out_root: str,
    with_rfm: bool = False,
    files_per_batch: int = 1000,
) -> None:
    """Process every available file of the current extract, then stop.

    Progress lives in ``out_root/_checkpoint``; rerunning resumes there.
    ``files_per_batch`` bounds what one micro-batch reads, not what is read.
    """
    rules = cleaning.CleaningRules(extracts.read_fee_codes(spark, fee_codes_path))
    table = posixpath.join(out_root, "clean_lines")
    days_path = posixpath.join(out_root, "rfm_days")
    customers_path = posixpath.join(out_root, "rfm_customers")
    source = file_stream(spark, current_path, extracts.CURRENT_SCHEMA, files_per_batch)
    stream = (
        source.select(
            *extracts.LINE_COLUMNS,
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.withColumn(
            "line_order", F.struct(F.lit(batch_id).cast("long"), F.col("_file"), F.col("_row"))
        )
        new_lines = clean_batch(ordered, batch_id, rules, table).persist()
        try:
            _write_batch(new_lines.withColumn(BATCH, F.lit(batch_id)), table)
            if with_rfm:
                update_rfm(new_lines, batch_id, days_path, customers_path)
        finally:
            new_lines.unpersist()

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", posixpath.join(out_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def clean_table(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(out_root, "clean_lines")).select(*cleaning.CLEAN_COLUMNS)


def current_rfm(spark: SparkSession, out_root: str) -> DataFrame:
    """Newest figures per customer, with T counted to the newest purchase day of all."""
    rows = spark.read.parquet(posixpath.join(out_root, "rfm_customers"))
    fields = [c for c in rows.columns if c not in ("customer_id", BATCH)]
    latest = rows.groupBy("customer_id").agg(F.max_by(F.struct(*fields), BATCH).alias("r"))
    flat = latest.select("customer_id", "r.*")
    newest = flat.agg(F.max("last_day").alias("_newest"))
    out = with_scalars(flat, newest)
    return out.select(
        "customer_id",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("recency").cast("bigint").alias("recency"),
        F.date_diff("_newest", "first_day").cast("bigint").alias("T"),
        "monetary_value",
    )

