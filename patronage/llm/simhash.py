"""Near-duplicate groups from SimHash fingerprints and a trie self-join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import store
from patronage.llm.components import connected_components
from patronage.llm.trie import near_forest
from patronage.sources.storage import ship_package

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are lower-cased in A-Z only.  Shorter texts are one shingle; a text
    without words has fingerprint 0.
    """
    import xxhash

    # On bytes, lower() and split() know ASCII letters and white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 14):
        block = hashes[at : at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every row."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "print": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInPandas(
        compute, "doc_id long, print long"
    )


def link_fingerprints(prints: DataFrame, distance: int, subtree: int = 1 << 16) -> DataFrame:
    """Join the binary trie of distinct ``print`` values with itself.

    The trie is cut at the depth where a subtree holds about ``subtree``
    fingerprints.  Two subtrees can only hold a link if their prefixes differ
    in at most ``distance`` bits; every such pair of subtrees is one group,
    traversed in one task.  Returns links (``u``, ``v``) that connect exactly
    what the pairs within ``distance`` bits connect, at most one a fingerprint
    and group.
    """
    spark = prints.sparkSession
    ship_package(spark)
    depth = max(0, (prints.count() // subtree).bit_length())
    # All prefix differences of at most ``distance`` bits.
    flips = [0]
    for _ in range(distance):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(depth)} | set(flips))
    own = F.shiftrightunsigned("print", 64 - depth) if depth else F.lit(0).cast("long")
    other = F.explode(F.array(*[F.lit(f).cast("long") for f in flips]))
    pairs = (
        prints.select("print", own.alias("_own"), other.alias("_flip"))
        .withColumn("_other", F.col("_own").bitwiseXOR(F.col("_flip")))
        .select("print", F.least("_own", "_other").alias("a"), F.greatest("_own", "_other").alias("b"))
    )

    def traverse(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["print"].to_numpy().view(np.uint64))
        u, v = near_forest(values, distance, depth, crossing=key[0] != key[1])
        return pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    return pairs.groupBy("a", "b").applyInPandas(traverse, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain.

    Returns one row for each input row: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest doc_id that can be
    reached.  Equal texts share a fingerprint, so copies cost no links.  Null,
    empty and blank texts have fingerprint 0 and are linked like any other.
    Rows with a null doc_id are grouped too, but name no component unless all
    its rows have none.  Other columns are ignored.
    """
    prints = store(with_fingerprints(docs, shingle))
    distinct = store(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = connected_components(link_fingerprints(distinct.select("print"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    members = store(rooted)
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    components = store(members.join(smallest, "root").select("print", "component_id"))
    return prints.join(components, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
