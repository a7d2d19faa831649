"""The corpus pipeline as a whole, on odd rows and on an empty table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_odd_documents_come_out_encoded(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    found = corpus_pipeline.run(spark, odd)
    assert set(found.columns) == {*docs.columns, "token_ids", "n_tokens", "restored"} - {"text"}
    rows = found.select("doc_id", "restored").collect()
    assert 0 < len(rows) < docs.count() and all(r.restored for r in rows)
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, odd, name):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(0)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, odd).count() == 0
