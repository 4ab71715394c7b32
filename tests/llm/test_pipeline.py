"""The stages of the corpus pipeline, one after another, on the small test tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("toxic = 1").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf0001), "test")
        assert docs.columns == columns, name
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0.7 * before < len(left) < before
    assert len(left & toxic) <= 0.4 * len(toxic)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left


def test_pieces_are_saved_before_they_are_packed(spark, monkeypatch):
    packed = []
    monkeypatch.setattr(corpus_pipeline.packing, "pack", packed.append)
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    corpus_pipeline.pack_sequences(spark, docs, "")
    assert packed[0].inputFiles()
    assert packed[0].count() == 2
    assert int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) == 8 << 20
