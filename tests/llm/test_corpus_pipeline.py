"""The whole corpus pipeline on small tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from batchflow.operators import cut_lineage


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(spark, stage(spark, docs, small), name)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_run_on_odd_rows(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
