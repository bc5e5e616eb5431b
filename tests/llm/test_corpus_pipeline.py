"""The stages of the corpus pipeline, one after the other, on a small corpus with odd rows."""

from __future__ import annotations

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("*", "1 as score", "'x' as token_ids")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("text is not null").first().text
    whole = docs.where("lang = 'en' and n_chars > 900").first()
    odd = [(10**6, None), (10**6 + 1, ""), (10**6 + 2, "12 34"), (10**6 + 3, whole.text), (10**6 + 4, whole.text + " more"), (10**6 + 5, f"{whole.text[:200]} {item}"), (None, None)]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    left = {}
    for name, stage in STAGES:
        columns, before = docs.columns, docs.count()
        docs = corpus_pipeline.staged(stage(spark, docs, small_dir), "stage")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.count() <= before and (name == "tokens" or docs.columns == columns)
    assert not left["language"] & {None, 10**6, 10**6 + 1, 10**6 + 2} and 10**6 + 3 in left["language"]
    assert 10**6 + 3 not in left["exact copies"] and 10**6 + 4 in left["exact copies"]
    assert 10**6 + 4 not in left["near copies"] and 10**6 + 5 in left["near copies"]
    assert 10**6 + 5 not in left["benchmark leaks"]
    assert left["tokens"] == left["benchmark leaks"] and len(left["tokens"]) > 100


def test_empty_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, small_dir), "stage")
        assert docs.count() == 0


def test_unlabelled_documents_stay(spark, small_dir):
    rows = [(1, "some words", None, "own"), (2, "12 34", None, "own"), (3, None, None, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, docs, small_dir).collect()] == rows[:1]
