"""Contiguous shards of nearly equal size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.common import store


def shard_by_size(rows: DataFrame, shards: int, size: str = "size") -> DataFrame:
    """Cut rows, in input order, into ``shards`` runs of nearly equal total size.

    Each input partition's total is summed first; the running sum of those
    few totals gives every partition its global start, and a sum within the
    partition gives every row its global position.  A row belongs to the
    shard in which its middle falls, so a shard's total differs from the
    equal share by less than one row at each end.

    Adds ``shard`` (int, from 0) and ``slot`` (long, the row's position in
    its shard, gapless from 0); input columns of these names are replaced.
    A null or negative size counts as 0.  Rows without any size all go to
    shard 0, and an empty table stays empty.  Equal rows are told apart by
    their place in the input.
    """
    own = F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long")
    placed = store(
        rows.drop("shard", "slot").withColumns(
            {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id(), "_size": own}
        )
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = (
        placed.groupBy("_part")
        .agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
        .select(
            "_part",
            F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
            F.sum("_bytes").over(everything).alias("_total"),
        )
    )
    so_far = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    # The broadcast table has one row for each input partition.
    cut = (
        placed.withColumns({"_end": F.sum("_size").over(so_far), "_nth": F.count("*").over(so_far)})
        .join(F.broadcast(starts), "_part")
        .withColumn("_middle", F.col("_bytes_before") + F.col("_end") - F.col("_size") / 2)
        .withColumn(
            "shard",
            F.when(F.col("_total") == 0, F.lit(0))
            .otherwise(F.least(F.floor(F.col("_middle") / F.col("_total") * shards), F.lit(shards - 1)))
            .cast("int"),
        )
        .withColumn("_position", F.col("_rows_before") + F.col("_nth"))
    )
    # One row for each shard.
    first = cut.groupBy("shard").agg(F.min("_position").alias("_first"))
    return cut.join(F.broadcast(first), "shard").select(
        *[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")],
        "shard",
        (F.col("_position") - F.col("_first")).alias("slot"),
    )
