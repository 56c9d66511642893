"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a table that is written
before the next stage reads it.  All but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.decontamination import benchmark_matches
from granary.llm.packing import pack_documents
from granary.llm.pii import pseudonymise, surrogate_key
from granary.llm.simhash_dedup import simhash_components
from granary.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity
from granary.session import fresh_path, shared_root


def _text_key(docs: DataFrame) -> Column:
    return F.md5(F.coalesce(docs["text"], F.lit("")))


def _by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the text as id, since ids may be missing or repeated."""
    return docs.withColumn("doc_id", _text_key(docs))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the texts whose hashes are the ids of ``rejected``."""
    texts = rejected.select("doc_id").distinct()
    return docs.join(texts, _text_key(docs) == texts["doc_id"], "left_anti")


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    shared_root(spark)
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return _without(docs, score_toxicity(_by_text(docs), *model).filter(F.col("score") >= TOXIC_SCORE))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group; missing and empty texts form one group."""
    kept = _without(docs, simhash_components(_by_text(docs)).filter("doc_id <> component_id"))
    # Only copies of one text are left; few texts have any.
    keyed = kept.withColumn("text_key", _text_key(kept))
    repeated = keyed.groupBy("text_key").count().filter("count > 1").select("text_key")
    once = keyed.join(repeated, "text_key", "left_semi").dropDuplicates(["text_key"])
    return keyed.join(repeated, "text_key", "left_anti").unionByName(once).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, benchmark_matches(_by_text(docs), spark.read.parquet(f"{root}/benchmark.parquet")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return pseudonymise(docs, surrogate_key(spark)).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "pipeline", name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
