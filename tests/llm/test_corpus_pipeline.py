from __future__ import annotations

import corpus_pipeline
from conftest import as_documents

from patronage.llm.common import store


def test_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, small_dir))
        kept[name] = docs
        assert docs.columns == list(corpus_pipeline.COLUMNS)
    good = labels.where("quality = 1 and toxic = 0")
    survivors = kept["quality"].join(good, "doc_id", "left_semi").count()
    assert survivors >= 0.95 * good.join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").count()


def test_whole_run_and_odd_documents(spark, small_dir, odd_documents):
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.count() > 0 and {"doc_id", "sequence_id", "offset", "ids"} <= set(pieces.columns)
    for table in (odd_documents, as_documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, small_dir).count()
