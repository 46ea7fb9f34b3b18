"""Orderings over large tables without sending a whole group to one task.

Two patterns recur.  ``sequence_within`` numbers the rows of each group (a
customer's invoices) in a given order and hands each row its predecessor's
values.  ``ordered_prefix`` gives every row of a table its global position
and running sums.  A plain window would put a whole group, or the whole
table, in one task; a wholesale account may hold a third of all invoices.

Both cut the ordering into contiguous slices, number rows within each slice
with a window, and turn local numbers into global ones with per-slice offsets
(one small row per slice).

* Within a group, the slice is a time bucket of the first ordering column
  (an hour by default), so a hot customer spreads over thousands of
  (customer, hour) groups.
* Globally, the slices are Spark's own range partitions, as many as the
  session shuffles into.  Rows are checkpointed with their slice, so the input
  is computed once and a lost executor moves no boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.sources.storage import ensure_checkpoint_dir

# Lookup tables up to this many rows are broadcast to the large side.
BROADCAST_MAX_ROWS = 100_000
# Lines that one task sorts or groups in memory, without spilling to disk.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, keys: list[str], rows: int | None = None, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Hash-partition ``df`` on ``keys``, into more tasks than usual if it has many ``rows``.

    With a fixed number of tasks each one's share grows with the table, until
    sorts and groupings spill.  Up to ``per_task`` rows for each of the session's
    shuffle partitions, or without ``rows``, Spark chooses the number.
    """
    tasks = -(-(rows or 0) // per_task)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, *keys)
    return df.repartition(*keys)


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Larger tables are returned unmarked, so the join falls back to a
    shuffle join instead of sending an unbounded table to every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast through an equi-join on a constant key, so
    the large side is never shuffled.
    """
    key = "_scalar_key"
    small = one_row.withColumn(key, F.lit(1))
    return df.withColumn(key, F.lit(1)).join(F.broadcast(small), key).drop(key)


def sequence_within(
    df: DataFrame,
    group: str,
    order: list[str],
    carry: list[str],
    position: str = "k",
    prefix: str = "prev_",
    extent: list[str] | None = None,
    bucket_unit: str = "hour",
) -> DataFrame:
    """Number rows 1.. within ``group`` in ``order`` and add predecessor values.

    ``order`` must break all ties within a group and its first column must
    be a timestamp.  For each column ``c`` in ``carry`` the result holds
    ``prefix + c``: the value on the previous row of the same group, null
    on its first row.  For each column ``c`` in ``extent`` it holds
    ``first_c`` and ``last_c``, the group's minimum and maximum.
    """
    extent = extent or []
    sliced = df.withColumn("_slice", F.date_trunc(bucket_unit, F.col(order[0])))
    local = Window.partitionBy(group, "_slice").orderBy(*order)
    numbered = sliced.withColumn("_pos", F.row_number().over(local))
    for c in carry:
        numbered = numbered.withColumn("_lag_" + c, F.lag(c).over(local))
    # The numbered rows feed both the per-slice offsets and the final join;
    # checkpointing them to the shared folder computes the input (often a
    # line-level aggregation) once instead of once per branch.
    ensure_checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)

    # One row per (group, slice): row count and the values on its last row.
    aggs = [F.count(F.lit(1)).alias("_n")]
    if carry:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in carry]), "_pos").alias("_last"))
    for c in extent:
        aggs += [F.min(c).alias("_min_" + c), F.max(c).alias("_max_" + c)]
    per_slice = numbered.groupBy(group, "_slice").agg(*aggs)
    across = Window.partitionBy(group).orderBy(F.col("_slice").asc_nulls_first())
    whole = Window.partitionBy(group)
    offsets = per_slice.select(
        group,
        "_slice",
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        *([F.lag("_last").over(across).alias("_carry")] if carry else []),
        *[F.min("_min_" + c).over(whole).alias("first_" + c) for c in extent],
        *[F.max("_max_" + c).over(whole).alias("last_" + c) for c in extent],
    )
    joined = numbered.join(offsets, [group, "_slice"])
    out = joined.withColumn(position, (F.col("_offset") + F.col("_pos")).cast("int"))
    for c in carry:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_pos") == 1, F.col("_carry")[c]).otherwise(F.col("_lag_" + c)),
        )
    drop = ["_slice", "_pos", "_offset"] + ["_lag_" + c for c in carry]
    if carry:
        drop.append("_carry")
    return out.drop(*drop)


def ordered_prefix(
    df: DataFrame,
    keys: list[str],
    descending: list[bool] | None = None,
    sums: dict[str, Column | str] | None = None,
    position: str = "position",
) -> DataFrame:
    """Global 1-based ``position`` in the order of ``keys`` plus running sums.

    The keys must form a total order (add a unique key last).  Ascending
    keys put nulls first, descending keys nulls last.  ``sums`` maps an
    output name to a column; each output holds the sum of that column over
    all rows at or before this one.
    """
    sums = sums or {}
    desc = descending or [False] * len(keys)
    staged = df.withColumns({"_v_" + k: (F.col(v) if isinstance(v, str) else v) for k, v in sums.items()})
    sort = [F.col(k).desc_nulls_last() if d else F.col(k).asc_nulls_first() for k, d in zip(keys, desc)]
    ensure_checkpoint_dir(df.sparkSession)
    sliced = staged.repartitionByRange(*sort).withColumn("_slice", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_slice").orderBy(*sort)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = sliced.withColumn("_pos", F.row_number().over(local))
    for k in sums:
        numbered = numbered.withColumn("_cum_" + k, F.sum("_v_" + k).over(upto))

    # Slice totals: one row per slice, so the offsets table is as small as the
    # number of slices and is safe to broadcast.
    totals = numbered.groupBy("_slice").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum("_v_" + k).alias("_t_" + k) for k in sums]
    )
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.sum("_t_" + k).over(before).alias("_off_" + k) for k in sums],
    )
    joined = numbered.join(F.broadcast(offsets), "_slice")
    out = joined.withColumn(position, (F.col("_off") + F.col("_pos")).cast("bigint"))
    for k in sums:
        out = out.withColumn(k, F.col("_cum_" + k) + F.coalesce(F.col("_off_" + k), F.lit(0)))
    drop = ["_slice", "_pos", "_off"]
    for k in sums:
        drop += ["_v_" + k, "_cum_" + k, "_off_" + k]
    return out.drop(*drop)


def value_ranks(df: DataFrame, value: str, descending: bool = False) -> DataFrame:
    """Tie-aware rank statistics of each distinct non-null value.

    Returns one row per distinct value with ``cnt`` (rows with that value),
    ``below`` (rows strictly before it in the order) and ``n`` (non-null
    rows).  Equal values are grouped first, so a value held by millions of
    rows is one row here.
    """
    distinct = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = ordered_prefix(distinct, [value], [descending], {"_upto": "cnt"})
    total = distinct.agg(F.sum("cnt").alias("n"))
    return with_scalars(
        ranked.select(value, "cnt", (F.col("_upto") - F.col("cnt")).alias("below")), total
    )
