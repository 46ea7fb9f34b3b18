"""Document quality from line labels of a conditional random field."""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import first_by_hash
from patronage.llm.crf import ChainModel, fit, marginals
from patronage.sources.storage import ship_package

SYMBOLS = "#*$%&|<>{}\\~^=!"
OWN = 10


def line_features(line: str, repeated: bool) -> tuple[float, ...]:
    """What a line shows by itself, each value between 0 and about 1."""
    words = line.split()
    n = len(words)
    if not n:
        return (1.0, *[0.0] * (OWN - 2), 1.0)
    return (
        1.0,
        min(1.0, sum(map(line.count, SYMBOLS)) / n),
        sum(map(str.isupper, words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - math.log1p(len(set(words))) / math.log1p(n),
        min(2.0, len(line) / n / 10),
        math.log1p(n) / 8,
        float(repeated),
        float(line.rstrip()[-1] in ".?!…。"),
        0.0,
    )


def chain_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of both neighbours; line lengths; lines a text."""
    rows, sizes, lengths = [], [], []
    for text in texts:
        lines = text.split("\n")
        seen: set[str] = set()
        for line in lines:
            rows.append(line_features(line, line in seen))
            seen.add(line)
        sizes += [len(line) + 1 for line in lines]
        lengths.append(len(lines))
    own = np.array(rows, dtype=float).reshape(-1, OWN)
    ends = np.cumsum(lengths, dtype=np.int64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[ends[:-1]] = 0
    after[ends - 1] = 0
    return np.hstack([own, before, after]), np.array(sizes), np.array(lengths, dtype=np.int64)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, documents: int = 3_000, longest: int = 400, seed: int = 7
) -> ChainModel:
    """Fit the field to labelled documents; every line takes its document's label.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).  The fit
    uses the ``documents`` labelled rows that come first by a seeded hash, without texts of
    more than ``longest`` lines, so its cost doesn't grow with the corpus.
    Without labelled rows every score will be one half.
    """
    ship_package(docs.sparkSession)
    known = labels.where("quality is not null").select("doc_id", "quality")
    sample = first_by_hash(known, "doc_id", documents, seed)
    # The sample has a fixed number of rows.
    chosen = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].str.count("\n") < longest]
            made = [chain_features([text])[0].tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "lines": made})

    rows = chosen.mapInPandas(describe, "doc_id long, quality int, lines binary").toPandas().sort_values("doc_id")
    chains = [np.frombuffer(lines).reshape(-1, 3 * OWN) for lines in rows["lines"]]
    lengths = np.array([len(chain) for chain in chains], dtype=np.int64)
    features = np.concatenate(chains) if chains else np.zeros((0, 3 * OWN))
    return fit(features, np.cumsum(lengths) - lengths, lengths, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add ``score``: the share of a text, by length, that lies in good lines.

    Each line's probability of being good comes from forward and backward
    messages over the whole document.  Null and empty texts are one empty
    line.  All columns and rows stay; an input column ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("score")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features, sizes, lengths = chain_features(batch["_text"].tolist())
            if len(lengths):
                starts = np.cumsum(lengths) - lengths
                good = marginals(features @ model.weights, starts, lengths, model)
                yield batch.drop(columns="_text").assign(
                    score=np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)
                )

    wanted = kept.schema.add("score", "double")
    return kept.withColumn("_text", F.coalesce("text", F.lit(""))).mapInPandas(score, wanted)
