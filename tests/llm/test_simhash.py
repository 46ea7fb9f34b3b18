from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from conftest import as_documents, prose

from patronage.llm.components import connected_components
from patronage.llm.simhash import link_fingerprints, near_duplicates
from patronage.llm.trie import near_pairs


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance):
    """Smallest id that can be reached, over all pairs of rows."""
    low = [i for i, _ in prints]
    changed = True
    while changed:
        changed = False
        for a, (_, p) in enumerate(prints):
            for b, (_, q) in enumerate(prints):
                if (p ^ q).bit_count() <= distance and low[b] is not None and (low[a] is None or low[b] < low[a]):
                    low[a], changed = low[b], True
    return low


def test_groups_equal_all_pairs(spark, odd_texts, odd_documents):
    prints = [(i, slow_fingerprint(t)) for i, t in odd_texts]
    expected = sorted(
        ((i, f"{p:016x}", c) for (i, p), c in zip(prints, slow_components(prints, 2))), key=str
    )
    found = near_duplicates(odd_documents.withColumnRenamed("source", "print")).collect()
    assert sorted(map(tuple, found), key=str) == expected


def test_chain_of_near_texts_is_one_group(spark):
    texts = [(i, f"{prose(1, 3000)} {prose(i, 1)}") for i in range(5, 25)]
    prints = [(i, slow_fingerprint(t)) for i, t in texts]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(as_documents(spark, texts)).collect()}
    assert found == {i: c for (i, _), c in zip(texts, slow_components(prints, 2))}
    assert len(set(found.values())) < len(texts)


def test_empty_table(spark):
    assert near_duplicates(as_documents(spark, [])).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_trie_walk_finds_each_near_pair_once(distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(0, 1 << 64, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 400), dtype=np.uint64)
    values = np.unique(rng.choice(base, 400) ^ flips[0] ^ flips[1] ^ flips[2])
    found = [tuple(sorted((int(a), int(b)))) for i, j in near_pairs(values, distance) for a, b in zip(i, j)]
    wanted = {
        (a, b) for a in range(len(values)) for b in range(a + 1, len(values))
        if int(values[a] ^ values[b]).bit_count() <= distance
    }
    assert len(found) == len(set(found)) and set(found) == wanted


def test_cut_trie_connects_what_the_whole_one_connects(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 64, 60, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << np.uint64(b)) for b in (63, 62, 5, 0))]))
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    roots = [
        {r["node"]: r["root"] for r in connected_components(link_fingerprints(prints, 2, subtree=size)).collect()}
        for size in (1 << 16, 8)
    ]
    # Each group of five has one root, which has no row of its own.
    assert roots[0] == roots[1] and len(roots[0]) == 240


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 200)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    links = spark.createDataFrame([*path, *star, (5, 5), (7, 6), (None, 3)], "u long, v long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {k: v for k, v in found.items() if k != v} == {
        **{i: 1 for i in range(2, 201)}, **{1000 + i: 1000 for i in range(1, 300)}
    }
    assert connected_components(links.where("u = 5 and v = 5")).count() == 0
