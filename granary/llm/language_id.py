"""Language identification by rank-ordered n-gram profiles.

Each language is described by its most frequent character n-grams in order.
A text gets the language whose order its own n-grams deviate from least.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.batches import map_texts

UNKNOWN = "und"
# Numbers that are no decimal digits, such as fractions and Roman numerals, count as word characters in patterns.
_NUMBERS = "".join(c for c in map(chr, range(0x20000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
_LETTERS = re.compile(rf"[^\W\d_{_NUMBERS}]+")
_LETTERS_AND_NUMBERS = re.compile(r"[^\W\d_]+")
# An n-gram's code points side by side in one integer, which sorts like the text.
_BITS = 21
_SPACE = 32
# N-grams of one language that a task holds before it adds them up.
_HELD_GRAMS = 1_000_000


def letter_words(text: str) -> list[str]:
    """The runs of letters in a text; the slower pattern is used only where such numbers occur."""
    words = _LETTERS_AND_NUMBERS.findall(text)
    return words if not words or "".join(words).isalpha() else _LETTERS.findall(text)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-letter n-grams of all words, with word edges as spaces."""
    words = letter_words((text or "").lower())
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    chars = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), dtype="<u4").astype(np.int64)
    letter = chars != _SPACE
    pairs = chars[:-1] << 2 * _BITS | chars[1:] << _BITS
    # A space in the middle would join two words.
    triples = (pairs[:-1] | chars[2:])[letter[1:-1]]
    return np.unique(np.concatenate([chars[letter] << 2 * _BITS, pairs, triples]), return_counts=True)


def fit_profiles(docs: DataFrame, size: int = 300) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams in order, over all rows with a ``lang``."""
    def totals(lang: str, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        sums = np.zeros(len(grams), np.int64)
        np.add.at(sums, place, np.concatenate([n for _, n in parts]))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(sums)], ["lang", "gram", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = {}
        held: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.setdefault(lang, []).append(ngram_counts(text.as_py()))
                held[lang] += len(waiting[lang][-1][0])
                if held[lang] > _HELD_GRAMS:
                    yield totals(lang, waiting.pop(lang))
                    held[lang] = 0
        for lang, parts in waiting.items():
            yield totals(lang, parts)

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (docs.filter("lang is not null").select("lang", "text")
           .mapInArrow(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size))
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class LanguageProfiles:
    """Finds the language whose n-gram order a text deviates from least."""

    def __init__(self, profiles: dict[str, list[int]], size: int = 300):
        self._size, self._langs = size, sorted(profiles)
        self._grams = np.unique(np.array([g for grams in profiles.values() for g in grams], np.int64))
        # Rank of every known n-gram in every language, -1 where it has none; the last column is for unknown ones.
        self._ranks = np.full((len(self._langs), len(self._grams) + 1), -1, np.int64)
        for at, lang in enumerate(self._langs):
            self._ranks[at, np.searchsorted(self._grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language at the least out-of-place distance, and 1 minus that distance's share of the largest.

        N-grams missing from a profile are ``size`` places out.  Texts without
        letters are ``und`` with score 0; ties go to the first language by name.
        """
        grams, counts = ngram_counts(text)
        if not len(grams) or not self._langs:
            return UNKNOWN, 0.0
        ranked = grams[np.argsort(-counts, kind="stable")[: self._size]]
        place = np.searchsorted(self._grams, ranked)
        known = self._grams[np.minimum(place, len(self._grams) - 1)] == ranked
        ranks = self._ranks[:, np.where(known, place, len(self._grams))]
        out = np.where(ranks < 0, self._size, np.abs(ranks - np.arange(len(ranked)))).sum(axis=1)
        best = int(np.argmin(out))
        return self._langs[best], float(1 - out[best] / (self._size * len(ranked)))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text."""
    return map_texts(docs, lambda: LanguageProfiles(profiles).closest,
                     [("lang_pred", pa.string(), "string"), ("score", pa.float64(), "double")])


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    predicted = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
