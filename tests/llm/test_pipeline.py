"""All stages in sequence, on documents with odd rows."""

from __future__ import annotations

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("no tokenizer files", allow_module_level=True)


def test_stages_keep_columns_and_clean_documents(spark, documents, tmp_path):
    base = str(tmp_path)
    table = documents.select("doc_id", "text", "lang", "source", "n_chars")
    table.write.parquet(f"{base}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{base}/labels.parquet")
    docs = table
    counts = [table.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert docs.columns == table.columns, name
        counts.append(docs.count())
    judged, alone, cut = counts[1:4]
    assert counts[0] > judged > alone >= cut > 0
    encoded = corpus_pipeline.run(spark, base).collect()
    assert len(encoded) == counts[-1] and all(r.token_ids for r in encoded)
