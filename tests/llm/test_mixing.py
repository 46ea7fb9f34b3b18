from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import mixing
from patronage.llm.mixing import mix_sources, round_pivotally, source_targets


def test_targets_stop_at_twice_the_source():
    # 150% of 1000 is 1500, shared 3 : 1 : 2.  a and c stop at 600 and 200.
    found = source_targets({"a": 300, "b": 600, "c": 100}, (3, 1, 2), 1.5, 2)
    assert found == {"a": 600, "c": 200, "b": 700}
    # Weights start again at the fourth source; null is last.
    assert source_targets({None: 600, "a": 600, "b": 600, "c": 600}, (3, 1, 2), 0.5, 2) == {
        "a": 400, "b": pytest.approx(1200 / 9), "c": pytest.approx(2400 / 9), None: 400
    }
    assert source_targets({"a": 0}, (3, 1, 2), 1.5, 2) == {"a": 0}


def test_rounding_keeps_the_weighted_sum_and_the_odds():
    rng = np.random.default_rng(0)
    part, size = np.array([0.3, 0.6, 0.45, 0.8]), np.array([5.0, 9, 2, 7])
    mean = np.zeros(4)
    for _ in range(20_000):
        rounded, held = round_pivotally(part, size, rng)
        assert (rounded * size).sum() == pytest.approx((part * size).sum())
        assert all(p in (0, 1) for i, p in enumerate(rounded) if i != held)
        mean += rounded / 20_000
    assert mean == pytest.approx(part, abs=0.02)


@pytest.fixture()
def rows(spark):
    table = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        # Half of all rows come from one source; one source has no name.
        F.when(F.col("id") % 2 == 0, "big").when(F.col("id") % 3 == 0, F.lit(None)).otherwise("small").alias("source"),
        F.pmod(F.xxhash64("id"), F.lit(300)).alias("size"),
        F.lit("old").alias("target"),
    )
    odd = spark.createDataFrame([(1, "big", None), (2, "big", -4), (None, "small", 7), (None, "small", 7)], "doc_id long, source string, size long")
    return table.unionByName(odd.withColumn("target", F.lit("old")))


@pytest.mark.parametrize("bucket", [20_000, 50])
def test_sources_meet_their_targets(rows, monkeypatch, bucket):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    found = mix_sources(rows).toPandas()
    assert len(found) == 6004 and found["copies"].between(0, 2).all()
    found["taken"] = found["copies"] * found["size"]
    for _, part in found.groupby("source", dropna=False):
        assert part["source_size"].iloc[0] == part["size"].sum()
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 300
    assert found.drop_duplicates("source")["target"].sum() == pytest.approx(1.5 * found["size"].sum())


def test_partitions_do_not_matter(rows):
    one, other = (
        sorted(map(tuple, mix_sources(table).select("doc_id", "source", "size", "copies").collect()), key=str)
        for table in (rows, rows.repartition(7, "size").orderBy(F.desc("doc_id")))
    )
    assert one == other


def test_empty_table(rows):
    assert mix_sources(rows.where("false")).count() == 0


def test_documents_are_taken_without_losing_any_column(spark):
    rows = spark.range(0, 6000, 1, 7).select(
        (F.col("id") + 2**60).alias("doc_id"),
        F.when(F.col("id") % 2 == 0, "big").when(F.col("id") % 3 == 0, F.lit(None)).otherwise("small").alias("source"),
        F.repeat(F.lit("x"), F.pmod(F.xxhash64("id"), F.lit(300)).cast("int")).alias("text"),
        F.lit(5).alias("part"),
    )
    odd = spark.createDataFrame([(None, "big", None, 1), (None, None, "", 2)], "doc_id long, source string, text string, part int")
    docs = rows.unionByName(odd)
    taken = mixing.take_documents(docs, F.length("text")).persist()
    assert taken.columns == docs.columns
    size = lambda table: {r[0]: r[1] or 0 for r in table.groupBy("source").agg(F.sum(F.length("text"))).collect()}
    for source, target in source_targets(size(docs), (3, 1, 2), 1.5, 2).items():
        assert abs(size(taken)[source] - target) < 300
    times = taken.join(docs.where("doc_id is not null"), ["doc_id", "text"], "left_semi").groupBy("doc_id").count()
    assert times.agg(F.max("count")).first()[0] == 2 and times.count() > 4000
    assert mixing.take_documents(docs.where("false"), F.length("text")).isEmpty()
