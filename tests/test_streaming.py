"""The incremental cleaner equals batch cleaning, with copies arriving in later files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from patronage.operators import cleaning
from patronage.sources import extracts
from patronage.streaming import incremental
from tests.fixtures import lines


def test_stream_keeps_first_arrival_across_batches(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(folder, "lines")
    t = dt.datetime(2011, 1, 5, 10, 0)
    # Made-up lines: the same key arrives in two files with different prices.
    first = [("1001", "11111", "cup", 2, t, 1.5, 7, "UK"), ("1002", "POST", "postage", 1, t, 3.0, 7, "UK")]
    second = [("1001", "11111", "cup", 2, t, 9.9, 7, "UK"), ("1003", "22222", "mug", 1, t, 4.0, None, "UK")]
    third = [("1004", "33333", "jug", 1, None, 2.0, 8, "UK"), ("C1005", "11111", "cup", -1, t, 1.5, 7, "UK")]
    for i, rows in enumerate([first, second, third]):
        spark.createDataFrame(rows, extracts.CURRENT_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for i in range(3):
        part = [f for f in os.listdir(os.path.join(src, f"part{i}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, f"part{i}", part), os.path.join(flat, f"{i:03d}.parquet"))
    fees = os.path.join(folder, "fee_codes")
    spark.createDataFrame([("POST", "postage")], extracts.FEE_CODE_SCHEMA).write.parquet(fees)
    out = os.path.join(folder, "out")
    incremental.run_clean_stream(spark, flat, fees, out, with_rfm=True, files_per_batch=1)
    got = incremental.clean_table(spark, out).orderBy("invoice").collect()
    assert [r["invoice"] for r in got] == ["1001", "1004"]
    assert float(got[0]["price"]) == 1.5
    # A restart finds nothing new and writes nothing twice.
    incremental.run_clean_stream(spark, flat, fees, out, with_rfm=True)
    assert incremental.clean_table(spark, out).count() == 2
    rfm = {r["customer_id"]: r for r in incremental.current_rfm(spark, out).collect()}
    assert rfm[7]["frequency"] == 0 and 8 not in rfm
    batch = cleaning.clean_transactions(
        extracts.load_current(spark, flat, with_order=True), cleaning.CleaningRules(extracts.read_fee_codes(spark, fees))
    )
    assert sorted(r["invoice"] for r in batch.collect()) == ["1001", "1004"]


def test_stream_equals_batch_cleaning_of_the_current_extract(spark, small_dir):
    from patronage.plans.context import Run

    run = Run(spark, small_dir)
    out = tempfile.mkdtemp(prefix="stream-real-")
    incremental.run_clean_stream(spark, run.current_path, run.fee_codes_path, out)
    got = incremental.clean_table(spark, out)
    want = cleaning.clean_transactions(extracts.load_current(spark, run.current_path, with_order=True), run.rules())
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_batch_without_clean_lines_is_harmless(spark, tmp_path):
    days, customers = str(tmp_path / "days"), str(tmp_path / "customers")
    tx = lines(spark, [(1, "A", dt.datetime(2010, 3, 1), "11111", 1, 5), (1, "B", dt.datetime(2010, 3, 9), "11111", 1, 5)])
    incremental.update_rfm(tx.limit(0), 0, days, customers)
    incremental.update_rfm(tx, 1, days, customers)
    assert [(r["customer_id"], r["frequency"]) for r in spark.read.parquet(customers).collect()] == [(1, 1)]
