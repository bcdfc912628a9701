"""The whole pipeline over small tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_sound_documents_once(spark, tiny_dir):
    before = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    after = corpus_pipeline.run(spark, tiny_dir)
    texts = {r["doc_id"]: r["text"] for r in before.collect()}
    rows = after.collect()
    ids = [r["doc_id"] for r in rows]
    assert set(before.columns) <= set(after.columns)
    assert len(ids) == len(set(ids)) and all(r["text"] == texts[r["doc_id"]] for r in rows)
    assert len({r["text"] for r in rows}) == len(rows)
    assert len(rows) > len(texts) / 2
