"""Digests and proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from patronage.llm.merkle import build_manifest, fold, row_digest, siblings


def joint(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([joint(last[i : i + 16]) for i in range(0, len(last), 16)])
    return levels


def path_up(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        first = at // 16 * 16
        steps.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 16])))
        at //= 16
    return steps


def expected(rows: list[tuple]) -> list[tuple]:
    """(id, subroot, root, proof) for rows of (id, group, digest)."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups}
    trees = {g: levels_of([d for _, _, d in own[g]]) for g in groups}
    top = levels_of([trees[g][-1][0] for g in groups])
    return [
        (r[0], trees[g][-1][0], top[-1][0], path_up(trees[g], i) + path_up(top, k))
        for k, g in enumerate(groups) for i, r in enumerate(own[g])
    ]


def result(spark, rows):
    table = spark.createDataFrame(rows, "id long, group string, digest string")
    return build_manifest(table, "group", "id", "digest")


@pytest.mark.parametrize(
    "sizes", [{"a": 1}, {"a": 16}, {"a": 17, None: 1, "é": 2, "z": 300}, {f"g{i:02}": 1 + i % 3 for i in range(40)}]
)
def test_trees_of_any_shape(spark, sizes):
    rows = [(i, g, joint([str(g), str(i)])) for g, n in sizes.items() for i in range(n)]
    found = result(spark, rows)
    assert found.where(fold("digest", "proof") != F.col("root")).isEmpty()
    got = [(r["id"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found.collect()]
    assert sorted(got) == sorted(expected(rows))


def test_null_and_repeated_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "b"), (None, "a", "n"), (None, None, "m"), (2, "", "e")]
    found = [(r["id"], r["root"], r["text"]) for r in result(spark, rows).select("*", siblings("proof").alias("text")).collect()]
    wanted = [(i, root, "".join(a + b for a, b in proof)) for i, _, root, proof in expected(rows)]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_no_rows_and_clashing_columns(spark):
    assert result(spark, []).isEmpty()
    table = spark.createDataFrame([(1, "a", "d", 5, 6, 7)], "id long, group string, digest string, proof int, root int, at int")
    row = build_manifest(table, "group", "id", "digest").first()
    assert (row["at"], row["root"], row["subroot"], row["proof"]) == (7, "d", "d", [])


def test_a_changed_value_changes_the_digest(spark):
    rows = [(1, "é", None), (1, "é", ""), (None, "é", "-"), (11, ":é", "")]
    table = spark.createDataFrame(rows, "a long, b string, c string")
    found = [r[0] for r in table.select(row_digest(["a", "b", "c"])).collect()]
    assert found[0] == joint(["1:1", "2:é", "-"])
    assert len(set(found)) == 4
