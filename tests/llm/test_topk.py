from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm.topk import top_inner_products, whole_numbers


def slow_top(rows, is_query, k):
    for own, q in rows:
        if is_query(own):
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != own and len(v) == len(q))
            yield from ((own, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k]))


@pytest.mark.parametrize("shard_rows", [1000, 90])
def test_equals_all_products(spark, shard_rows):
    rng = np.random.default_rng(1)
    # Small numbers make many ties; some vectors are copies.
    rows = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(380)] + [(400 + i, [1, 1, 1, 1, 1, 1]) for i in range(40)]
    table = spark.createDataFrame([*rows, (None, [9] * 6), (999, None)], "vec_id long, vector array<long>")
    found = top_inner_products(table, F.col("vec_id") % 10 == 0, k=7, shard_rows=shard_rows, block_rows=17).collect()
    assert sorted(map(tuple, found)) == sorted(slow_top(rows, lambda i: i % 10 == 0, 7))


def test_few_candidates_and_none(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (2, [5]), (10, [5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_inner_products(table, F.col("vec_id") % 10 == 0, k=5).collect()
    assert sorted(map(tuple, found)) == sorted(slow_top(rows, lambda i: i % 10 == 0, 5))
    assert top_inner_products(table.where("false"), F.lit(True)).count() == 0


def test_whole_numbers_need_finite_components(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.5001],), ([nan],), ([inf, 1.0],), ([None, 1.0],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(whole_numbers("v", 1024).alias("n")).collect()
    assert [r["n"] for r in found] == [[512, -513], None, None, None, None]
