"""The pipeline's stages on documents whose own columns are named like the stages' columns."""

from __future__ import annotations

import corpus_pipeline

NAMES = ["toxic", "toxicity", "key", "own", "items", "hits", "n_words", "carried", "_id", "_places"]


def test_columns_of_any_name_keep_their_values(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name in NAMES:
        given = given.selectExpr("*", f"concat('{name} of ', doc_id) as `{name}`")
    docs = given
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == given.columns
    assert docs.count() > 0 and all(r[n] == f"{n} of {r.doc_id}" for r in docs.collect() for n in NAMES)
    empty = given.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf0001).count() == 0
