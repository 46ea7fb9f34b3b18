"""The first duplicate in input order survives, however many files an extract has."""

from __future__ import annotations

from pyspark.sql import functions as F

from patronage.operators import cleaning, monitoring
from patronage.sources import extracts


def test_several_files_keep_the_same_lines_as_one(spark, small_dir, tmp_path):
    archive = f"{small_dir}/invoice_lines_archive.parquet"
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet").coalesce(1)
    numbered = lines.withColumn("_n", F.monotonically_increasing_id())
    # Copies with another price in a later file must lose.
    later = numbered.withColumn("price", F.col("price") + 1)
    parts = [numbered.where("_n < 2000"), numbered.where("_n >= 2000"), later.where("_n < 3000")]
    split = tmp_path / "extract with spaces"
    for i, part in enumerate(parts):
        part.orderBy("_n").drop("_n").coalesce(1).write.parquet(str(split / f"day={i}"))
    single = tmp_path / "single"
    joined = parts[0].unionByName(parts[1]).unionByName(parts[2].withColumn("_n", F.col("_n") + 10**9))
    joined.coalesce(1).sortWithinPartitions("_n").drop("_n").write.parquet(str(single))
    one, many = (extracts.load_extracts(spark, archive, str(p), with_order=True) for p in (single, split))
    assert many.where("line_order is null or line_order.file is null or line_order.row is null").isEmpty()
    one, many = (cleaning.dedupe_lines(t).drop("line_order") for t in (one, many))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_prediction_without_baseline(spark):
    train = spark.createDataFrame([(1.0,), (3.0,)], "clv double")
    score = spark.createDataFrame([(9.0, 0.5), (9.0, 0.5)], "clv double, churn double")
    found = monitoring.prediction_shift(train, score, ["clv", "churn", "alive"]).collect()
    assert [(r["prediction"], r["status"]) for r in found] == [
        ("clv", "ALERT"), ("churn", "MISSING_BASELINE"), ("alive", "MISSING_BASELINE")
    ]
