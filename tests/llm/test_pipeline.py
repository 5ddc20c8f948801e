"""The corpus pipeline on generated documents."""

from __future__ import annotations

import corpus_pipeline
from rentgrid.llm.secrets import pattern_spans


def test_stages(spark, small_dir):
    docs = before = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == before.columns and 0 < after.count() <= docs.count(), name
        docs = spark.createDataFrame(after.collect(), before.schema)
    assert not [row for row in docs.collect() if any(span[2] != "model" for span in pattern_spans(row.text))]
    packed = corpus_pipeline.run(spark, small_dir)
    assert {row.doc_id for row in packed.collect()} == {row.doc_id for row in docs.collect()}
