"""The corpus pipeline on given, odd and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_stage_returns_documents(spark, data_dir, folder):
    root = str(data_dir / folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.select("doc_id").distinct()
        docs = stage(spark, docs, root).cache()
        assert docs.columns == columns, name
        assert docs.count() and not docs.join(before, "doc_id", "left_anti").count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r[0] for r in tokens.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").distinct().collect()}


def test_stages_on_an_empty_table(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
