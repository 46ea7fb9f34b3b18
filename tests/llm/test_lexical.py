"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from patronage.llm.lexical import build_index, search
from patronage.llm.postings import PostingList, pack_numbers, search_shard, split_terms, unpack_numbers
from tests.llm.conftest import as_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(texts, queries, k) -> list[tuple]:
    docs = [(i, found) for i, t in texts if (found := terms(t))]
    n_docs, n_words = len(docs), sum(sum(c.values()) for _, c in docs)
    spread = Counter(t for _, c in docs for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in spread.items()}
    out = []
    for query, text in queries:
        scored = []
        for i, c in docs:
            norm = 75 + 25 * sum(c.values()) * n_docs // n_words
            score = sum(n * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t, n in terms(text).items() if t in c)
            if score:
                scored.append((-score, i is None, i))
        out += [(query, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k])]
    return out


@pytest.fixture(scope="module")
def crowd():
    """Made-up texts in which a few words are common, so that bounds rule many out."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeiknrst", k=4)) for _ in range(300)]
    odds = [1 / (i + 1) for i in range(300)]
    texts = [(i, " ".join(rng.choices(words, odds, k=rng.randint(1, 60)))) for i in range(6000)]
    return texts, [(q, " ".join(rng.choices(words, odds, k=6)) + " " + words[200 + q]) for q in range(12)]


def test_equals_full_scores(spark, crowd, odd_texts):
    texts, queries = crowd
    texts = texts + [(10_000 + i, t) for i, (_, t) in enumerate(odd_texts)] + [(None, texts[0][1]), (1, texts[1][1])]
    queries = queries + [(100, "ONE, one: ein wÖrt"), (101, None), (102, "..."), (103, "absent-from-all"), (104, texts[0][1])]
    docs = as_documents(spark, texts).repartition(3)
    index = build_index(docs, shard_postings=20_000)
    assert index.shards.count() > 3
    asked = spark.createDataFrame(queries, "query_id long, text string")
    for together in (5, 1000):
        assert sorted(map(tuple, search(index, asked, k=7, together=together).collect()), key=str) == sorted(
            expected(texts, queries, 7), key=str
        )


def test_empty_tables(spark):
    none, asked = as_documents(spark, []), spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert search(build_index(none), asked).isEmpty()
    assert search(build_index(as_documents(spark, [(1, "a b")])), asked.where("false")).isEmpty()


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**31, 5])
    data, ends = pack_numbers(values)
    assert unpack_numbers(data).tolist() == values.tolist()
    assert ends[-1] == len(data)


def test_terms_split_at_ascii_signs_only():
    assert split_terms("Don't STOP_now Ünder x–y 3.5\x7fz") == [t.encode() for t in ["don", "t", "stop", "now", "Ünder", "x–y", "3", "5", "z"]]


def test_blocks_out_of_reach_stay_packed():
    """One rare term decides the best document; most blocks of the common one are never opened."""
    docs = np.arange(20_000)
    norms = np.full(20_000, 100)

    def postings(found, times, weight):
        starts = range(0, len(found), 128)
        data = [pack_numbers(np.stack([np.diff(found[s : s + 128], prepend=0), times[s : s + 128]], 1).ravel())[0] for s in starts]
        last = np.array([found[s : s + 128][-1] for s in starts])
        most = np.array([times[s : s + 128].max() for s in starts])
        return PostingList(weight, norms, last, 10**9 * most // (1000 * most + 1200), data)

    common, rare = postings(docs, 1 + docs % 3, 10), postings(docs[::1000], np.ones(20, dtype=int), 5000)
    best, scores = search_shard([(common, 1), (rare, 1)], docs, k=3)
    full = 10 * (10**9 * (1 + docs % 3) // (1000 * (1 + docs % 3) + 1200)) + np.where(docs % 1000 == 0, 5000 * (10**9 // 2200), 0)
    wanted = np.lexsort((docs, -full))[:3]
    assert best.tolist() == wanted.tolist() and scores.tolist() == full[wanted].tolist()
    assert common.unpacked < 50
