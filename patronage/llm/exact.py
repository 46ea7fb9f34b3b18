"""Exact deduplication of documents as they arrive, on lasting keyed state."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import store
from patronage.streaming.incremental import file_stream

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# What a group keeps of the document that stays: its id, and where its content lies.
KEPT = "struct<doc_id: long, file: string, row: long>"


def normalised(text: str | Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null is empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


class ExactDeduplicator:
    """Finds equal texts in a growing folder of Parquet files.

    ``update`` takes in the files that are new since the last call.  Two
    streams do it.  The first reads each text once and writes its digest with
    its content's place, a file and row.  The second groups the digests:
    its state lies on disk (RocksDB), never expires, and holds for every
    digest the number of rows and the id and place of the one that stays.
    Each stream resumes after a failure without loss or repeats.

    Texts are equal if they are identical after A-Z are put in lower case.  A
    null text is an empty one.  Of equal texts the row with the largest doc_id
    stays, of equal ids the last by file and row; null ids come before all
    others.  ``digest`` makes a key of a normalised text.  Two texts that share
    it by chance are told apart by their bytes.

    ``folder`` is where the streams keep their progress, and belongs to one
    ``source`` for good.  Files of ``source`` may be added, not changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
        files_per_batch: int = 10_000,
    ):
        self.spark, self.source, self.digest, self.files_per_batch = spark, source, digest, files_per_batch
        self.digests, self.groups = posixpath.join(folder, "digests"), posixpath.join(folder, "groups")
        self.progress = posixpath.join(folder, "progress")

    def update(self) -> None:
        """Take in all files that have arrived."""
        texts = file_stream(self.spark, self.source, "doc_id long, text string", self.files_per_batch)
        self._run(
            texts.select(
                "doc_id",
                self.digest(normalised("text")).alias("digest"),
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ).writeStream.format("parquet").option("path", self.digests),
            "digests",
        )
        kept = F.max(F.struct("doc_id", "file", "row")).alias("kept")
        rows = self.spark.readStream.schema("doc_id long, digest string, file string, row long").parquet(self.digests)

        def save(changed: DataFrame, batch: int) -> None:
            # A batch that runs again after a failure replaces its own rows.
            changed.withColumn("batch", F.lit(batch)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch").parquet(self.groups)

        before = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            grouped = rows.groupBy("digest").agg(F.count("*").alias("group_size"), kept)
            self._run(grouped.writeStream.outputMode("update").foreachBatch(save), "groups")
        finally:
            self.spark.conf.set(STATE_STORE, before)

    def _run(self, writer, name: str) -> None:
        place = posixpath.join(self.progress, name)
        writer.option("checkpointLocation", place).trigger(availableNow=True).start().awaitTermination()

    def decisions(self) -> DataFrame:
        """One row for each document taken in.

        Columns: ``doc_id``, ``keep_id`` (the id of the row that stays),
        ``group_size``, ``kept`` and ``digest``.  No documents, no rows.
        """
        groups = f"digest string, group_size long, kept {KEPT}, batch int"
        latest = (
            self.spark.read.schema(groups).parquet(self.groups)
            .groupBy("digest").agg(F.max_by(F.struct("group_size", "kept"), "batch").alias("g")).select("digest", "g.*")
        )
        rows = self.spark.read.parquet(self.digests)
        placed = store(rows.join(latest, "digest"))
        apart = self._apart(placed.where("group_size > 1"))
        if not apart.isEmpty():
            placed = (
                placed.join(apart.withColumnsRenamed({"group_size": "_size", "kept": "_kept"}), ["file", "row"], "left")
                .withColumns({"group_size": F.coalesce("_size", "group_size"), "kept": F.coalesce("_kept", "kept")})
            )
        return placed.select(
            "doc_id",
            F.col("kept.doc_id").alias("keep_id"),
            "group_size",
            ((F.col("file") == F.col("kept.file")) & (F.col("row") == F.col("kept.row"))).alias("kept"),
            "digest",
        )

    def _apart(self, hits: DataFrame) -> DataFrame:
        """Compare the full texts of rows that share a digest.

        Returns ``file``, ``row`` and the true ``group_size`` and ``kept`` of the rows
        whose digest stands for several texts; there are hardly ever any.
        Copies are merged before they are moved, so large groups cost little.
        """
        texts = self.spark.read.schema("doc_id long, text string").parquet(self.source).select(
            normalised("text").alias("text"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
        found = texts.join(hits.select("file", "row", "doc_id", "digest"), ["file", "row"])
        several = store(
            found.groupBy("digest", "text").agg(F.count("*").alias("n"))
            .groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
        )
        if several.isEmpty():
            return self.spark.createDataFrame([], f"file string, row long, group_size long, kept {KEPT}")
        shared = store(found.join(several, "digest"))
        true = shared.groupBy("digest", "text").agg(
            F.count("*").alias("group_size"), F.max(F.struct("doc_id", "file", "row")).alias("kept")
        )
        return store(shared.join(true, ["digest", "text"]).select("file", "row", "group_size", "kept"))
