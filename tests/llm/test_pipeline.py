"""The pipeline's stages one after the other, over documents with a column more."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from gazetteer.llm.common import stored


def test_each_stage_takes_effect_and_keeps_the_columns(spark, data_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("*", "doc_id AS mixed_id")
    left = [docs]
    for _, stage in corpus_pipeline.STAGES:
        left.append(stored(stage(spark, left[-1], root), "stage"))
    assert all(d.columns == docs.columns for d in left[:-1])
    ids = [Counter(r.doc_id for r in d.select("doc_id").collect()) for d in left]
    assert all(later.keys() <= earlier.keys() for earlier, later in zip(ids, ids[1:]))
    texts = [(r.text or "").lower() for r in left[2].select("text").collect()]
    assert len(texts) == len(set(texts)) < len(set(ids[0]))
    assert ids[4] == ids[5] and {"n_tokens", "ids_sha256", "decoded_sha256"} <= set(left[-1].columns)
