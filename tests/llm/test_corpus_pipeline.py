"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def scored_by_text(monkeypatch):
    """Texts are their own toxicity scores."""
    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda docs, labels: ())
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda docs: docs.select(
        "doc_id", F.col("text").cast("double").alias("score")))


def test_toxicity_stage_uses_the_operators_limit(spark, small_root, monkeypatch):
    scored_by_text(monkeypatch)
    docs = spark.createDataFrame([(1, "0.29"), (2, "0.3"), (3, "0.45"), (4, "0.9")], "doc_id long, text string")
    left = corpus_pipeline.remove_toxic(spark, docs, small_root)
    assert [r["doc_id"] for r in left.collect()] == [1]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up text of twenty words.
WORDS = "the quiet harbour town had one old clock that struck nine times every evening while boats came home from sea"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], SCHEMA)


def test_rows_without_or_with_repeated_ids_are_judged_by_their_own_text(spark, small_root, monkeypatch):
    scored_by_text(monkeypatch)
    docs = table(spark, [(None, "0.9"), (None, "0.1"), (7, "0.8"), (7, "0.2"), (8, None)])
    left = corpus_pipeline.remove_toxic(spark, docs, small_root)
    assert left.columns == docs.columns
    assert sorted((r["text"] or "") for r in left.collect()) == ["", "0.1", "0.2"]


def test_one_document_of_each_group_stays(spark, small_root):
    other = " ".join(reversed(WORDS.split()))
    docs = table(spark, [(1, WORDS), (1, other), (2, WORDS), (None, WORDS.upper()), (3, None), (4, ""), (None, other)])
    left = [(r["text"] or "").lower() for r in corpus_pipeline.remove_near_duplicates(spark, docs, small_root).collect()]
    assert sorted(left) == sorted(["", WORDS, other])


def test_leaks_go_whatever_their_id(spark, small_root):
    item = max((r["text"] for r in spark.read.parquet(f"{small_root}/benchmark.parquet").collect() if r["text"]), key=len)
    docs = table(spark, [(None, f"{WORDS} {item} {WORDS}"), (5, WORDS), (5, item), (None, None)])
    left = corpus_pipeline.remove_benchmark_leaks(spark, docs, small_root)
    assert sorted((r["text"] or "") for r in left.collect()) == ["", WORDS]


def test_personal_data_stage_keeps_columns_and_counts(spark, small_root):
    docs = table(spark, [(1, "write to jo@made-up.org"), (None, None)])
    rows = corpus_pipeline.replace_personal_data(spark, docs, small_root).collect()
    assert rows[0].asDict().keys() == dict.fromkeys(docs.columns).keys()
    changed = next(r for r in rows if r["doc_id"] == 1)
    assert "jo@" not in changed["text"] and changed["n_chars"] == len(changed["text"])


def test_whole_run(spark, small_root):
    packed = corpus_pipeline.run(spark, small_root)
    documents = spark.read.parquet(f"{small_root}/documents.parquet")
    kept = packed.select("doc_id").distinct()
    assert 0 < kept.count() < documents.count() and kept.join(documents, "doc_id", "left_anti").isEmpty()
