"""The stages of the corpus pipeline, each called on its own."""

from __future__ import annotations

import pytest

import corpus_pipeline

#: Ids that each stage keeps of the texts below.
KEPT = {"quality rules": set(), "exact duplicates": {2, 3}, "near duplicates": {1, 2, 3}, "source mix": {1, 2, 3},
        "token ids": {1, 2, 3}}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_missing_and_empty_texts(spark, name, stage):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "some words", "a")],
                                 "doc_id long, text string, source string")
    assert {row.doc_id for row in stage(spark, docs, "").collect()} == KEPT[name]
