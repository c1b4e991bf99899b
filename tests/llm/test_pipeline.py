"""The whole pipeline: what each stage keeps, and columns from stage to stage."""

import re

from pyspark.sql import functions as F

import corpus_pipeline
from sitewright.llm.tables import materialise, read_table
from tests.conftest import sf_dir


def test_stages_in_order(spark):
    root = sf_dir("0.01")
    docs = read_table(spark, root, "documents")
    columns, before = docs.dtypes, docs.count()
    labels = read_table(spark, root, "labels")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, root), "stage")
        assert docs.dtypes == columns
        after = docs.count()
        assert 0 < after <= before and docs.select("doc_id").distinct().count() == after
        assert docs.where(F.length("text") != F.col("n_chars")).isEmpty()
        if name in ("repeated passages", "secrets"):
            assert after == before  # these change texts only
        before = after
    assert docs.join(labels, "doc_id").where("quality = 0").count() < 0.05 * before
    assert not any(re.search(r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}", r.text) for r in docs.collect())
    pieces = corpus_pipeline.pack_sequences(spark, docs, root)
    assert pieces.select("doc_id").distinct().count() == before
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()


def test_empty_documents(spark):
    root = sf_dir("0.001")
    docs = read_table(spark, root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, root), "stage")
        assert docs.count() == 0


def test_repeated_rows_count_once(spark):
    root = sf_dir("0.001")
    once = read_table(spark, root, "documents").limit(60)
    results = []
    for docs in (once, once.union(once)):
        for _, stage in corpus_pipeline.STAGES[1:3]:
            docs = materialise(stage(spark, docs, root), "stage")
        results.append(sorted((r.doc_id, r.text) for r in docs.collect()))
    assert results[0] == results[1] and any(text for _, text in results[0])
