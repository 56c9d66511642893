"""Text quality learned from trusted good documents and unlabelled ones.

The classifier minimises the non-negative unbiased risk: the share of good
documents among the unlabelled ones is estimated, and their expected part of
the loss is taken out, never below zero.
"""

from __future__ import annotations

from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.batches import map_texts
from granary.llm.logistic import descend, sigmoid


def text_features(text: str | None) -> list[float]:
    """Shape, repetition and character-class measures of a whole text."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n, size = max(len(words), 1), max(len(text), 1)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    ascii_counts = np.bincount(codes[codes < 128], minlength=128)
    upper, digits = ascii_counts[65:91].sum(), ascii_counts[48:58].sum()
    symbols = sum(ascii_counts[ord(c)] for c in "#*$%&|<>{}=_\\^~@")
    pairs = set(zip(words, words[1:], words[2:]))
    return [log1p(len(words)), log1p(len(lines)), sum(map(len, words)) / n / 10,
            upper / size, digits / size, symbols / size,
            ascii_counts[33] / n, ascii_counts[46] / n, ascii_counts[44] / n, ascii_counts[124] / n,
            len(set(words)) / n, 1 - len(pairs) / max(len(words) - 2, 1),
            1 - len(set(lines)) / max(len(lines), 1), float(len(words) < 10), float(len(words) < 30)]


def _expanded(features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.sqrt(np.abs(features)), np.ones((len(features), 1))])


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good documents among the unlabelled.

    A classifier separates trusted from unlabelled documents; the least dense
    place of trusted documents, relative to the unlabelled ones, bounds the share.
    """
    def gradient(w):
        return (good.T @ (sigmoid(good @ w) - 1) / len(good)
                + unlabelled.T @ sigmoid(unlabelled @ w) / len(unlabelled)) / 2
    w = descend(gradient, good.shape[1], steps=500)
    ours, theirs = good @ w, unlabelled @ w
    ratios = [np.mean(theirs >= cut) / np.mean(ours >= cut)
              for cut in np.quantile(ours, np.linspace(0.0, 0.8, 17))]
    return float(np.clip(min(ratios), 0.05, 0.95))


def fit_weights(good: np.ndarray, unlabelled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights of a logistic model minimising the non-negative risk."""
    both = np.vstack([_expanded(good), _expanded(unlabelled)])
    centre, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    centre[-1], scale[-1] = 0.0, 1.0
    p, u = (_expanded(good) - centre) / scale, (_expanded(unlabelled) - centre) / scale
    prior = estimate_prior(p, u)

    def gradient(w):
        at_p, at_u = sigmoid(p @ w), sigmoid(u @ w)
        negative = np.mean(np.logaddexp(0, u @ w)) - prior * np.mean(np.logaddexp(0, p @ w))
        pull = prior * p.T @ (at_p - 1) / len(p)
        push = u.T @ at_u / len(u) - prior * p.T @ at_p / len(p)
        return pull + push if negative >= 0 else -push
    return centre, scale, descend(gradient, p.shape[1])


def fit_quality(docs: DataFrame, trusted: DataFrame, sample_rows: int = 10_000):
    """Fit on at most ``sample_rows`` trusted and as many other documents, chosen by id hash.

    Returns a function from a text to its score, or a constant 0.5 when either set is empty.
    """
    def sample(ids: DataFrame) -> DataFrame:
        return ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chosen = (sample(trusted).withColumn("good", F.lit(True)).unionByName(
        sample(docs.select("doc_id").join(trusted, "doc_id", "left_anti")
               .unionByName(trusted.select("doc_id"))).withColumn("good", F.lit(False))))
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    rows = map_texts(picked, lambda: lambda text: (text_features(text),),
                     [("features", pa.list_(pa.float64()), "array<double>")])
    sides: dict[bool, list] = {True: [], False: []}
    for row in rows.join(F.broadcast(chosen), "doc_id").select("good", "features").collect():
        sides[row["good"]].append(row["features"])
    if not sides[True] or not sides[False]:
        return lambda text: 0.5
    centre, scale, weights = fit_weights(np.array(sides[True]), np.array(sides[False]))

    def score(text: str | None) -> float:
        return float(sigmoid((_expanded(np.array([text_features(text)])) - centre) / scale @ weights)[0])
    return score


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out of learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    trusted = spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1").filter(~held_out)
    score = fit_quality(docs.filter(~held_out & F.col("doc_id").isNotNull()), trusted.select("doc_id"))
    scored = map_texts(docs, lambda: lambda text: (score(text),), [("score", pa.float64(), "double")])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
