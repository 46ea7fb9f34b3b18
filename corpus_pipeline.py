"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept, as a table, and
returns documents with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import count_words, store
from patronage.llm.mixing import take_documents
from patronage.llm.packing import pack_documents
from patronage.llm.quality import score_quality
from patronage.llm.queries import GOOD_SCORE, quality_model, surrogate_key
from patronage.llm.simhash import near_duplicates
from patronage.llm.surrogates import replace_personal_data

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    It learns from the folder's ``labels``.  Null and empty texts are scored
    like any other; rows without an id are scored and kept or dropped too.
    """
    scored = score_quality(docs.select(*COLUMNS), quality_model(spark, sf_dir, docs))
    return scored.where(F.col("score") >= GOOD_SCORE).select(*COLUMNS)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group.

    Of rows that repeat an id and text one stays; other texts under a repeated
    id stay too.  Rows without an id have none to be chosen by, so all of them stay.
    """
    first = near_duplicates(docs, shingle=3, distance=2).where("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.select(*COLUMNS).join(first, "doc_id").dropDuplicates(["doc_id", "text"]).select(*COLUMNS)
    return chosen.unionByName(docs.where("doc_id is null").select(*COLUMNS))


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put made-up values in place of personal data and count the characters anew."""
    replaced = replace_personal_data(docs.select(*COLUMNS), surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or repeat documents so that sources meet their target sizes in words.

    Null and empty texts have no words: they are drawn singly and change no total.
    """
    return take_documents(docs.select(*COLUMNS), count_words("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, capacity=2048, end_id=1)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("personal_data", replace_private),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
