"""Jobs over the ``documents`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import posixpath
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import exact, lexical, merkle, mixing, outliers, packing, quality, repeats, sharding, simhash, surrogates, topk
from patronage.llm.common import count_words, fresh_folder, store
from patronage.llm.crf import ChainModel
from patronage.sources.storage import path_exists, shared_root

# Documents that score less are rejected.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), capacity=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes.

    A document takes the bytes of its text and 8 more for its id.  ``law``
    names what the shards balance; ``grown_shard`` is null, since byte cuts
    move when a shard is added.
    """
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    return sharding.shard_by_size(sized, 24).withColumn("grown_shard", F.lit(None).cast("int"))


def top_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest inner products of every hundredth embedding with all others.

    Components are compared as floor(1024 x).
    """
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", topk.whole_numbers("embedding", 1024).alias("vector")
    )
    return topk.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from ``labels`` outside the held-out fifth.

    A document is held out if the CRC-32 of its id, as text, is divisible by 5.
    """
    docs = _table(spark, folder, "documents")
    return quality.score_quality(docs.select("doc_id", "text"), quality_model(spark, folder, docs)).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> ChainModel:
    """The quality model fitted to the labelled documents that aren't held out."""
    labels = _table(spark, folder, "labels").where(~held_out("doc_id"))
    return quality.train_quality_model(docs, labels)


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return mixing.mix_sources(store(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def text_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return outliers.judge_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings.

    ``text`` is the rest as text; a character that a cut has split shows as U+FFFD.
    """
    cut = repeats.remove_repeats(_table(spark, folder, "documents"), length=400)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with made-up values in place of personal data.

    See :func:`surrogate_key` for the key.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The session's ``spark.patronage.surrogateKey``, or else a random key.

    The random key is drawn once and stays in the shared folder.
    """
    if key := spark.conf.get("spark.patronage.surrogateKey", None):
        return key
    path = posixpath.join(shared_root(spark), "patronage", "surrogate_key")
    if not path_exists(spark, posixpath.join(path, "_SUCCESS")):
        drawn = spark.createDataFrame([(secrets.token_hex(32),)], "key string")
        drawn.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["key"]


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, and what a changed text does to it.

    Documents whose id has a CRC-32 divisible by 5, as text, are checked with A-Z
    in lower case: ``folded_root`` then differs from ``root`` unless the text had none.
    """
    others = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.when(F.col("text").isNotNull(), exact.normalised("text"))
    leaves = _table(spark, folder, "documents").select(
        "doc_id", "source",
        merkle.row_digest([*others, "text"]).alias("leaf"),
        F.when(changed, merkle.row_digest([*others, lowered])).alias("changed_leaf"),
    )
    proven = merkle.build_manifest(leaves, group="source", order="doc_id", digest="leaf")
    return proven.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(merkle.siblings("proof").cast("binary"), 256).alias("proof_sha256"),
        merkle.fold(F.coalesce("changed_leaf", "leaf"), "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents; A-Z counts as a-z.

    Each call starts anew, as the folder's files may have been replaced.
    """
    found = exact.ExactDeduplicator(spark, f"{folder}/documents.parquet", fresh_folder(spark))
    found.update()
    return found.decisions().withColumnRenamed("digest", "text_sha256")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each ``benchmark`` item."""
    index = lexical.build_index(_table(spark, folder, "documents").select("doc_id", "text"))
    items = _table(spark, folder, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return lexical.search(index, items, k=20).withColumnRenamed("query_id", "item_id")
