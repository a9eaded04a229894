"""The corpus pipeline on a small corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

# Names that the stages use for columns of their own.
CLASHING = ["language", "digest", "text_digest", "kept_digest", "keep_id", "first", "print", "component_id", "row", "size",
            "target", "copies", "key", "n_tokens", "token_ids"]


def test_columns_of_any_name_pass_through_every_stage(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    docs.write.parquet(f"{scratch}/plain/documents.parquet")
    docs.withColumns({name: F.lit("x") for name in CLASHING}).write.parquet(f"{scratch}/wide/documents.parquet")
    found = {}
    for kind in ("plain", "wide"):
        folder, docs = f"{scratch}/{kind}", spark.read.parquet(f"{scratch}/{kind}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES:
            columns = docs.columns
            stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
            assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
        found[kind] = sorted(map(tuple, docs.collect()))
    assert found["plain"] and found["plain"] == found["wide"]


def test_documents_without_any_label_stay(spark, scratch):
    rows = [(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "andere Worte " * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, scratch).collect()) == [1, 4]
