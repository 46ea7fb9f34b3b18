from __future__ import annotations

from collections import Counter

from conftest import as_documents, prose

from patronage.llm.repeats import remove_repeats

LENGTH = 400


def slow_removal(texts, length):
    """Every window of every text, counted in one dictionary."""
    data = [(t or "").encode() for _, t in texts]
    windows = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for (doc, _), d in zip(texts, data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if windows[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans, start = [], None
        for i, g in enumerate([*gone, 0]):
            if g and start is None:
                start = i
            if not g and start is not None:
                spans.append((start, i))
                start = None
        yield doc, len(d), tuple(spans), bytes(b for b, g in zip(d, gone) if not g)


def compare(spark, texts):
    found = [
        (r["doc_id"], r["n_bytes"], tuple(map(tuple, r["spans"])), bytes(r["kept"]))
        for r in remove_repeats(as_documents(spark, texts).withColumnRenamed("lang", "key"), LENGTH).collect()
    ]
    assert sorted(found, key=str) == sorted(slow_removal(texts, LENGTH), key=str)


def test_removal_equals_all_windows(spark, odd_texts):
    compare(spark, [(i, t[:6000] if t else t) for i, t in odd_texts])


def test_passages_at_the_limit(spark):
    shared = prose(1, 300)
    texts = [(1, prose(2, 40) + shared[:399] + prose(3, 40)), (2, prose(4, 30) + shared[:399])]
    texts += [(3, prose(5, 40) + shared[600:1000]), (4, shared[600:1000] + prose(6, 40)), (5, shared[600:1000])]
    compare(spark, texts)


def test_overlapping_and_periodic_strings(spark):
    passage = prose(8, 250)
    texts = [(1, "ab" * 300), (2, "z" * 400), (3, "z" * 401), (4, "y" * 400)]
    texts += [(i, prose(i, 60) + passage[50 * i : 50 * i + 700] + prose(-i, 60)) for i in range(5, 15)]
    compare(spark, texts)


def test_empty_table(spark):
    assert remove_repeats(as_documents(spark, []), LENGTH).count() == 0
