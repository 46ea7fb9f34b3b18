from __future__ import annotations

import re
from collections import Counter

from conftest import SCHEMA, as_documents, prose

from patronage.llm.outliers import judge_documents


def slow_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(covered),
    )


def test_statistics_and_base_rule(odd_texts, odd_documents):
    found = judge_documents(odd_documents.withColumnRenamed("n_chars", "distance")).collect()
    expected = []
    for doc, text in odd_texts:
        n = slow_statistics(text)
        expected.append((doc, *n, n[0] < 10 or 100 * n[4] > 20 * n[0]))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=str) == sorted(expected, key=str)
    assert not any(r["kept"] for r in found if r["base_failed"])


def test_rejects_what_differs_from_its_group(spark):
    clean = [(i, prose(i, 60 + i % 90), f"l{i % 2}", f"s{i % 3}", 0) for i in range(1500)]
    junk = [(2000 + i, re.sub(r"(\w) ", r"\1$$%% ", prose(i, 100)), f"l{i % 2}", f"s{i % 3}", 0) for i in range(60)]
    glued = [(3000 + i, re.sub(" (?=[a-m])", "", prose(i, 300)), None, None, 0) for i in range(5)]
    found = judge_documents(spark.createDataFrame([*clean, *junk, *glued], SCHEMA)).collect()
    kept = {r["doc_id"] for r in found if r["kept"]}
    assert len(found) == 1565
    assert not kept & set(range(2000, 3000))
    assert len(kept & set(range(1500))) >= 1495


def test_equal_rows_are_kept(spark):
    found = judge_documents(as_documents(spark, [(i, prose(1, 50)) for i in range(300)])).collect()
    assert len(found) == 300 and all(r["kept"] for r in found)


def test_empty_table(spark):
    assert judge_documents(as_documents(spark, [])).count() == 0


def test_small_sources_are_judged_by_their_own_rows(spark):
    marked = lambda i: re.sub(r"(\w) ", r"\1$$%% ", prose(i, 100))
    plain = [(i, prose(i, 60 + i % 90), "en", "prose", 0) for i in range(180)]
    tables = [(1000 + i, marked(i), "en", "tables", 0) for i in range(180)]
    # Ordinary among tables, but not where it stands.
    odd = [(2000 + i, marked(500 + i), "en", "prose", 0) for i in range(3)]
    found = judge_documents(spark.createDataFrame([*plain, *tables, *odd], SCHEMA)).collect()
    kept = {r["doc_id"] for r in found if r["kept"]}
    assert not kept & set(range(2000, 2003))
    assert len(kept) >= 355
