"""Toxicity scores from a learned lexicon that also matches misspelled terms.

A trie of the lexicon is searched with a Levenshtein automaton.  The states of
both are combined once and kept, so most words are ruled out after a few letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.batches import map_texts
from granary.llm.logistic import fit_logistic
from granary.session import shared_root

_TOKENS = re.compile(r"[\"“”«»]|[^\W\d_]+")
# Words joined by single digits or signs, which may stand for letters.
_JOINED = re.compile(r"[\"“”«»]|[^\W\d_]+(?:[^\s\"“”«»][^\W\d_]+)*")
_QUOTES = frozenset("\"“”«»")
STEM_LENGTHS = range(5, 9)
# Shorter terms must be spelled exactly.
FUZZY_LENGTH = 5
# Documents are toxic from this score.
TOXIC_SCORE = 0.3
EXACT, STEM, MISSPELLED = range(3)


class FuzzyLexicon:
    """Weights of words that equal a term, are one edit away, or extend a stem (``term*``)."""

    def __init__(self, terms: dict[str, float]):
        self._children: list[dict[str, int]] = [{}]
        self._words: dict[int, tuple[float, int]] = {}
        self._stems: dict[int, float] = {}
        for term, weight in terms.items():
            node = 0
            for char in term.rstrip("*"):
                if char not in self._children[node]:
                    self._children[node][char] = len(self._children)
                    self._children.append({})
                node = self._children[node][char]
            if term.endswith("*"):
                self._stems[node] = weight
            else:
                self._words[node] = (weight, len(term))
        self._ids: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._found: list[tuple[float, int]] = []
        self._dead = self._state({}, 0.0)
        self._start = self._state({0: 0}, 0.0)

    def _state(self, spent: dict[int, int], stem: float) -> int:
        for node in [n for n, edits in spent.items() if edits == 0]:
            for child in self._children[node].values():
                spent.setdefault(child, 1)
        key = frozenset([*spent.items(), ("stem", stem)])
        if key not in self._ids:
            self._ids[key] = len(self._states)
            self._states.append(key)
            self._moves.append({})
            found = [(stem, STEM)]
            for node, edits in spent.items():
                weight, length = self._words.get(node, (0.0, 0))
                if edits == 0:
                    found.append((weight, EXACT))
                elif length >= FUZZY_LENGTH:
                    found.append((weight, MISSPELLED))
            self._found.append(min(found, key=lambda f: (not f[0], f[1], -f[0])))
        return self._ids[key]

    def _move(self, state: int, char: str) -> int:
        spent: dict[int, int] = {}
        stem = 0.0
        for node, edits in self._states[state]:
            if node == "stem":
                stem = max(stem, edits)
                continue
            if edits == 0:
                stem = max(stem, self._stems.get(node, 0.0))
                for child in (node, *self._children[node].values()):
                    spent.setdefault(child, 1)
            if char in self._children[node]:
                child = self._children[node][char]
                spent[child] = min(edits, spent.get(child, edits))
        return self._state(spent, stem)

    def match(self, word: str) -> tuple[float, int]:
        """The weight (0 without a match) and kind of the most literal match."""
        state, moves = self._start, self._moves
        for char in word:
            following = moves[state].get(char)
            if following is None:
                following = moves[state][char] = self._move(state, char)
            state = following
            if state == self._dead:
                break
        return self._found[state]


def find_terms(text: str, lexicon: FuzzyLexicon) -> tuple[list[str], list[tuple[int, float, int]]]:
    """The tokens of a lower-case text, and place, weight and kind of each match.

    Two words around one digit or sign are also tried as a single misspelled
    word ("id1ot", "st*pid") when neither matches alone; its place is that of
    the second.
    """
    tokens, hits = [], []
    for joined in _JOINED.findall(text):
        first = len(tokens)
        words = [joined] if joined.isalpha() else _TOKENS.findall(joined)
        tokens += words
        found = [lexicon.match(word) for word in words]
        end = 0
        for i, word in enumerate(words):
            if i and not found[i - 1][0] and not found[i][0]:
                whole = lexicon.match(joined[end - len(words[i - 1]): end + 1 + len(word)])
                if whole[0] and whole[1] == MISSPELLED:
                    found[i] = whole
            end += len(word) + (i > 0)
        hits += [(first + i, *match) for i, match in enumerate(found) if match[0]]
    return tokens, hits


def text_evidence(text: str | None, lexicon: FuzzyLexicon, context: int = 12,
                  quoted: float = 0.5, company: float = 1.5) -> list[float]:
    """Evidence of abuse in a whole text by kind of match, its density, and the text's length.

    A term between quotation marks within ``context`` tokens counts less, one
    close to another term more.
    """
    tokens, hits = find_terms((text or "").lower(), lexicon)
    evidence = [0.0, 0.0, 0.0]
    for i, (at, weight, kind) in enumerate(hits):
        before, after = tokens[max(0, at - context): at], tokens[at + 1: at + 1 + context]
        if not _QUOTES.isdisjoint(before) and not _QUOTES.isdisjoint(after):
            weight *= quoted
        if any(0 <= j < len(hits) and abs(hits[j][0] - at) <= context for j in (i - 1, i + 1)):
            weight *= company
        evidence[kind] += weight
    density = [100 * e / (len(tokens) + 20) for e in evidence]
    return [*map(log1p, evidence), *map(log1p, density), log1p(len(tokens))]


def labelled_sample(labels: DataFrame, sample_rows: int = 30_000) -> DataFrame:
    """At most ``sample_rows`` labelled documents (``doc_id, toxic``), chosen by a hash of their id."""
    return (labels.filter("toxic is not null and doc_id is not null")
            .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))


def fit_lexicon(docs: DataFrame, sample: DataFrame, min_precision: float = 0.85,
                min_evidence: float = 12.0) -> dict[str, float]:
    """Terms and stems that mark toxic documents, with their weights.

    A term's log-likelihood ratio against chance must reach ``min_evidence``,
    so rare words do not enter by luck.  All such terms are taken: the sample
    bounds their number.
    """
    seen = sample.agg(F.avg("toxic")).first()[0]
    if not seen or seen == 1:
        return {}
    chance = float(seen)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for toxic, text in zip(batch.column(0), batch.column(1)):
                words = set(_TOKENS.findall((text.as_py() or "").lower())) - _QUOTES
                stems = {word[:n] + "*" for word in words for n in STEM_LENGTHS if len(word) > n}
                totals[toxic.as_py()].update(words | stems)
            terms = list(totals[0].keys() | totals[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([totals[c][t] for t in terms], pa.int64())
                                                 for c in (0, 1))], ["term", "clean", "toxic"])

    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("toxic", "text")
             .mapInArrow(count, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .withColumn("share", F.col("toxic") / (F.col("toxic") + F.col("clean")))
             .filter(F.col("share") >= min_precision)
             .filter(F.col("toxic") * F.log(F.col("share") / chance) + F.when(F.col("clean") > 0,
                     F.col("clean") * F.log((1 - F.col("share")) / (1 - chance))).otherwise(0.0)
                     >= min_evidence))
    return {row["term"]: log((row["toxic"] + row["clean"] + 1) / (row["clean"] + 0.5)) / 2
            for row in found.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000) -> tuple[dict, np.ndarray]:
    """Lexicon and evidence weights learned from a bounded sample of labelled documents.

    Without labels of both classes the lexicon is empty and every score is 0.
    """
    sample = labelled_sample(labels, sample_rows).checkpoint()
    terms = fit_lexicon(docs, sample)
    if not terms:
        return {}, np.array([])
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text")
    rows = _evidence(chosen, terms).join(F.broadcast(sample), "doc_id").select("toxic", "evidence").collect()
    return terms, fit_logistic(np.array([r["evidence"] for r in rows]), np.array([r["toxic"] for r in rows]))


def _evidence(docs: DataFrame, terms: dict[str, float]) -> DataFrame:
    def make():
        lexicon = FuzzyLexicon(terms)
        return lambda text: (text_evidence(text, lexicon),)
    return map_texts(docs, make, [("evidence", pa.list_(pa.float64()), "array<double>")])


def score_toxicity(docs: DataFrame, terms: dict[str, float], weights: np.ndarray) -> DataFrame:
    """``doc_id`` and the toxicity ``score``, 0 to 1, of every whole text."""
    def make():
        lexicon = FuzzyLexicon(terms)

        def score(text):
            if not terms:
                return (0.0,)
            z = float(np.dot(weights[:-1], text_evidence(text, lexicon)) + weights[-1])
            return (float(1 / (1 + np.exp(-np.clip(z, -30, 30)))),)
        return score
    return map_texts(docs, make, [("score", pa.float64(), "double")])


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out of learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    shared_root(spark)
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet").filter(~held_out))
    return score_toxicity(docs, *model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
