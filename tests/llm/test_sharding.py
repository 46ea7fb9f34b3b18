from __future__ import annotations

from pyspark.sql import functions as F

from patronage.llm.sharding import shard_by_size


def test_cuts_follow_the_input_order(spark):
    sizes = [(i * 7919) % 97 for i in range(1000)] + [None, -5, 5000]
    rows = spark.createDataFrame([(i, s, 9) for i, s in enumerate(sizes)], "doc_id long, size long, slot int").coalesce(5)
    found = shard_by_size(rows, 7).orderBy("doc_id").collect()
    total, before, slots = sum(max(s or 0, 0) for s in sizes), 0, {}
    for row, size in zip(found, sizes):
        own = max(size or 0, 0)
        shard = min(6, int((before + own / 2) / total * 7))
        assert (row["shard"], row["slot"]) == (shard, slots.get(shard, 0))
        slots[shard] = slots.get(shard, 0) + 1
        before += own
    assert found[0].asDict().keys() == {"doc_id", "size", "shard", "slot"}


def test_sizes_are_near_equal(spark):
    rows = spark.range(0, 20_000, 1, 13).select("id", (F.pmod(F.xxhash64("id"), F.lit(1000)) + 8).alias("size"))
    totals = shard_by_size(rows, 24).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    mean = sum(r["n"] for r in totals) / 24
    assert len(totals) == 24 and all(abs(r["n"] - mean) <= 1008 for r in totals)


def test_rows_without_size_and_no_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, 0), (2, 0)], "id long, size long")
    assert sorted((r["shard"], r["slot"]) for r in shard_by_size(rows, 3).collect()) == [(0, 0), (0, 1), (0, 2)]
    assert shard_by_size(rows.where("false"), 3).count() == 0
