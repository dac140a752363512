"""The corpus pipeline from end to end, with rows that are easy to lose or to keep by mistake."""

from __future__ import annotations

import corpus_pipeline
from kforge.llm.quality import score_quality, without_low_quality
from kforge.llm.toxicity import score_toxicity, without_toxic


def test_filters_judge_each_row_by_its_own_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    for score, keep, rejected in ((score_toxicity, without_toxic, 1), (score_quality, without_low_quality, 0)):
        verdicts = {r.doc_id: r.predicted for r in score(docs, labels).collect()}
        bad = next(i for i, predicted in sorted(verdicts.items()) if predicted == rejected)
        good = next(i for i, predicted in sorted(verdicts.items()) if predicted != rejected)
        texts = docs.where(docs.doc_id.isin(bad, good))
        without_id = texts.selectExpr("cast(null as bigint) doc_id", *docs.columns[1:])
        kept = keep(docs.unionByName(without_id), labels)
        assert kept.schema == docs.schema
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        assert ids.count(None) == 1
        assert {i for i in ids if i is not None} == {i for i, p in verdicts.items() if p != rejected}


def test_pipeline_packs_what_every_stage_keeps(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = corpus_pipeline.stored(kept, "test-stage")
    pieces = corpus_pipeline.run(spark, folder).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(r["sum(length)"] == r["max(doc_tokens)"] for r in pieces)
