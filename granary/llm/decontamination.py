"""Finds benchmark items inside documents, also when slightly edited.

Windows as long as an item are fingerprinted with SimHash.  Blocks of the
fingerprint find every item within the radius, and the exact similarity of
the weighted word shingles decides.  Windows that share no shingle with an
item cannot be similar to it and are not fingerprinted.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.batches import map_texts
from granary.session import fresh_path, shared_root

SHINGLE = 5
_WORDS = re.compile(r"\w+")
# Benchmark characters that one pass over the documents looks for.
PASS_CHARS = 20_000_000


def _words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def _shingles(words: list[str], size: int = SHINGLE) -> list[tuple[str, ...]]:
    return list(zip(*(words[i:] for i in range(size))))


def _bits(shingle: tuple[str, ...]) -> np.ndarray:
    value = np.array([xxhash.xxh64_intdigest(" ".join(shingle))], dtype="<u8")
    return np.unpackbits(value.view(np.uint8), bitorder="little").astype(np.int32)


def _similarity(a: Counter, b: Counter) -> float:
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


class BenchmarkIndex:
    """Looks up benchmark items that a text contains."""

    def __init__(self, items: list[tuple], radius: int = 24, similarity: float = 0.8):
        self._radius, self._similarity = radius, similarity
        self._items, prints = [], []
        # For each shingle, its place in the items that have it, their sizes and numbers.
        self._places: dict[tuple, set[tuple[int, int, int]]] = defaultdict(set)
        self._blocks: list[dict[int, set[int]]] = [defaultdict(set) for _ in range(radius + 1)]
        # Items too short for a shingle, by their words.
        self._short: dict[int, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
        self._edges = np.linspace(0, 64, radius + 2).astype(int).tolist()
        for item_id, text in items:
            words = _words(text)
            if len(words) < SHINGLE:
                if words:
                    self._short[len(words)][tuple(words)].append(item_id)
                continue
            shingles = _shingles(words)
            number = len(self._items)
            self._items.append((item_id, Counter(shingles)))
            for at, shingle in enumerate(shingles):
                self._places[shingle].add((at, len(shingles), number))
            prints.append(self._fingerprint(shingles, {}))
            for block, value in zip(self._blocks, self._block_values(prints[-1])):
                block[value].add(number)
        self._prints = prints

    @staticmethod
    def _fingerprint(shingles: list[tuple], known: dict) -> int:
        ones = np.zeros(64, dtype=np.int32)
        for shingle in shingles:
            if shingle not in known:
                known[shingle] = _bits(shingle)
            ones += known[shingle]
        return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])

    def _block_values(self, fingerprint: int) -> list[int]:
        return [(fingerprint >> a) & ((1 << (b - a)) - 1) for a, b in zip(self._edges, self._edges[1:])]

    def find(self, text: str | None) -> list[dict]:
        """The best matching window of every item found: item, first word and similarity."""
        words = _words(text)
        shingles = _shingles(words)
        windows: dict[tuple[int, int], set[int]] = defaultdict(set)
        for at, shingle in enumerate(shingles):
            for offset, size, number in self._places.get(shingle, ()):
                windows[min(max(at - offset, 0), max(len(shingles) - size, 0)), size].add(number)
        best: dict[int, tuple[float, int]] = {}
        known: dict[tuple, np.ndarray] = {}
        for (start, size), sharing in sorted(windows.items()):
            inside = shingles[start: start + size]
            fingerprint = self._fingerprint(inside, known)
            # Only items that share a shingle with the window can be similar to it.
            near = {n for block, value in zip(self._blocks, self._block_values(fingerprint))
                    for n in sharing & block.get(value, set())
                    if (self._prints[n] ^ fingerprint).bit_count() <= self._radius}
            counts = Counter(inside)
            for number in near:
                score = _similarity(counts, self._items[number][1])
                if score >= self._similarity and score > best.get(number, (0.0, 0))[0]:
                    best[number] = (score, start)
        short = {item: start for size, items in self._short.items()
                 for start, shingle in reversed(list(enumerate(_shingles(words, size)))) for item in items.get(shingle, ())}
        return [{"item_id": self._items[n][0], "start_word": start, "similarity": score}
                for n, (score, start) in sorted(best.items())] + [
                    {"item_id": item, "start_word": start, "similarity": 1.0} for item, start in short.items()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``doc_id, item_id, start_word, similarity``: each item at its best place in each document.

    The benchmark is sent to the tasks in parts of about ``pass_chars``
    characters, with one pass over the documents for each part; its matches are
    stored before the next part is read, so the driver holds one part at a time.
    Items under five words match where their words follow each other.  NULL and
    empty items and texts match nothing.
    """
    spark = docs.sparkSession
    shared_root(spark)
    path = fresh_path(spark, "benchmark-matches")
    items = benchmark.filter("text is not null").select("item_id", "text").distinct()
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_chars
    id_type = benchmark.schema["item_id"].dataType
    arrow_id = pa.string() if id_type.simpleString() == "string" else pa.int64()
    kind = pa.list_(pa.struct([("item_id", arrow_id), ("start_word", pa.int64()), ("similarity", pa.float64())]))
    sql = f"array<struct<item_id: {'string' if arrow_id == pa.string() else 'bigint'}, start_word: bigint, similarity: double>>"
    for part in range(passes):
        rows = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()]

        def make(rows=rows):
            index = BenchmarkIndex(rows)
            return lambda text: (index.find(text),)
        (map_texts(docs, make, [("found", kind, sql)]).select("doc_id", F.inline("found"))
         .write.parquet(f"{path}/part={part}"))
    return spark.read.parquet(path).drop("part")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in the documents table."""
    return benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"),
                             spark.read.parquet(f"{root}/benchmark.parquet"))
