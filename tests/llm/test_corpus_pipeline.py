"""The whole pipeline on the smallest tables: each stage's decisions hold in its output."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

from tramline.llm.decontaminate import benchmark_hits
from tramline.llm.similar_sets import shingle_components


def test_stages(spark, data_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, held = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(spark, stage(spark, docs, folder), "pipeline-test")
        held.append(docs.count())
        if name == "near duplicates":
            assert shingle_components(docs).filter("doc_id <> component_id").count() == 0
        if name == "benchmark decontamination":
            items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
            assert benchmark_hits(docs, items).count() == 0
        if name != "token files":
            assert docs.columns == columns
    assert held[0] > held[1] > held[2] >= held[3] > 0.5 * held[0]
    assert held[4] == held[5]
    ends = docs.selectExpr("max(start + n_tokens) as last", "sum(n_tokens) as total").first()
    assert ends.last == ends.total
