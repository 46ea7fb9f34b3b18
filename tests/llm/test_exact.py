"""Exact deduplication of files that arrive one after the other."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from patronage.llm.exact import ExactDeduplicator, sha256
from tests.llm.conftest import as_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts) -> list[tuple]:
    """Id, id that stays, group size and whether the row stays."""
    groups = defaultdict(list)
    for i, t in texts:
        groups[(t or "").translate(LOWER)].append(i)
    out = []
    for ids in groups.values():
        last = max(ids, key=lambda i: (i is not None, i or 0))
        stays = ids.index(last)
        out += [(i, last, len(ids), k == stays) for k, i in enumerate(ids)]
    return sorted(out, key=str)


def found(rows) -> list[tuple]:
    return sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows.collect()), key=str)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(sha256(text), 1, 1)])
def test_odd_rows_and_shared_digests(spark, odd_texts, tmp_path, digest):
    """The second digest has one digit only, so most texts share theirs with others."""
    texts = odd_texts + [(20, "ONE"), (21, "WÖRT"), (22, "wÖrt"), (23, "wört")]
    as_documents(spark, texts).repartition(3).write.parquet(str(tmp_path / "docs"))
    dedup = ExactDeduplicator(spark, str(tmp_path / "docs"), str(tmp_path / "state"), digest)
    dedup.update()
    assert found(dedup.decisions()) == expected(texts)


def test_later_files_meet_what_came_before(spark, tmp_path):
    source, first = str(tmp_path / "docs"), [(5, "a b"), (6, "c"), (7, None)]
    later = [(1, "A B"), (9, "c"), (8, "new"), (3, "")]
    as_documents(spark, first).write.parquet(source)
    dedup = ExactDeduplicator(spark, source, str(tmp_path / "state"))
    dedup.update()
    assert found(dedup.decisions()) == expected(first)
    dedup.update()
    assert found(dedup.decisions()) == expected(first)
    as_documents(spark, later).write.mode("append").parquet(source)
    # A new session continues from the folder alone.
    again = ExactDeduplicator(spark, source, str(tmp_path / "state"))
    again.update()
    assert found(again.decisions()) == expected(first + later)


def test_empty_table(spark, tmp_path):
    as_documents(spark, []).write.parquet(str(tmp_path / "docs"))
    dedup = ExactDeduplicator(spark, str(tmp_path / "docs"), str(tmp_path / "state"))
    dedup.update()
    assert dedup.decisions().isEmpty()
