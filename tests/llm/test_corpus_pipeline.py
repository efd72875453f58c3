"""The corpus pipeline over the smallest data folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["quality", "fingerprint", "component_id", "representative", "n_removed_lines", "row", "base", "place"]


def test_stages_keep_columns_and_pack_what_is_left(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf001)
        assert left.columns == docs.columns
        kept = left.count()
        assert 0 < kept <= docs.count()
        docs = left
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert pieces.where("start = 0").count() == kept


@pytest.mark.parametrize("rows", [200, 0])
def test_columns_named_like_results_stay_as_they_are(spark, sf001, rows):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(rows)
    docs = docs.select(*(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in CLASHING), "*")
    before, left = {r["doc_id"]: r for r in docs.collect()}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf001)
        assert left.schema == docs.schema
        for r in left.collect():
            assert all(r[c] == before[r["doc_id"]][c] for c in docs.columns if c != "text"), name
    assert (corpus_pipeline.STAGES[-1][1](spark, left, sf001).count() > 0) == (rows > 0)
