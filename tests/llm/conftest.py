"""Documents that every text operator must cope with."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def as_documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    """Made-up words in lines of ten."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 10]) for i in range(0, words, 10))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, short, long, repeated and non-Latin texts; null and repeated ids."""
    return [
        (1, None), (2, ""), (3, " \t\n\x0b\r "), (4, "one"), (5, "One"), (6, "ein Wört, ж 漢字   🙂"),
        (7, prose(7, 400)), (8, prose(7, 400)), (9, prose(7, 399) + " other"), (10, prose(10, 20_000)),
        (11, "a b c d e f a b c d e f a b c d e f"), (12, "x\nx\nx\n\n\ny | $ # x"), (12, "x\nx\nx\n\n\ny | $ # x"),
        (12, "same id, other text"), (None, "no id"), (None, None), (13, "<|endoftext|> is text here"),
        (14, prose(7, 400)[:1500] + prose(14, 50) + prose(7, 400)[200:1200]),
    ]


@pytest.fixture()
def odd_documents(spark, odd_texts) -> DataFrame:
    return as_documents(spark, odd_texts)
