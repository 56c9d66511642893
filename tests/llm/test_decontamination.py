"""Benchmark items in documents against a comparison with every window; texts are made up."""

from __future__ import annotations

import random
import time
from collections import Counter

from granary.llm.decontamination import BenchmarkIndex, _shingles, _similarity, _words, benchmark_matches


def made_up(pick, count, vocabulary=4000):
    return [f"w{pick.randrange(vocabulary)}" for _ in range(count)]


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = "changed"
    return words


def every_window(text, items):
    """Items with a window of their own size that is similar enough."""
    shingles, found = _shingles(_words(text)), set()
    for item_id, item in items:
        own = Counter(_shingles(_words(item)))
        for at in range(max(1, len(shingles) - own.total() + 1)):
            if _similarity(Counter(shingles[at: at + own.total()]), own) >= 0.8:
                found.add(item_id)
    return found


def test_recall_against_all_windows():
    pick = random.Random(1)
    items = [(i, " ".join(made_up(pick, pick.randrange(30, 90)))) for i in range(60)]
    index = BenchmarkIndex(items)
    expected = caught = 0
    for _ in range(150):
        item = pick.choice(items)[1].split()
        text = " ".join(made_up(pick, 40) + edited(pick, item, pick.randrange(3)) + made_up(pick, 40))
        right, got = every_window(text, items), {f["item_id"] for f in index.find(text)}
        assert got <= right
        expected, caught = expected + len(right), caught + len(got)
    assert expected > 80 and caught >= 0.98 * expected


def test_cost_does_not_grow_with_the_items():
    pick = random.Random(2)
    items = [(i, " ".join(made_up(pick, 40, 10 ** 6))) for i in range(10_000)]
    texts = [f"{' '.join(made_up(pick, 200, 10 ** 6))} {text}" for _, text in items[:300]]

    def seconds(index):
        start = time.process_time()
        assert all(index.find(text) for text in texts)
        return time.process_time() - start
    assert seconds(BenchmarkIndex(items)) < 3 * seconds(BenchmarkIndex(items[:1000])) + 0.2


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "so the answer is forty two then", 0), (1, None, 0), (None, "", 0), (2, "the answer is", 0)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([("a", "The answer is forty-two."), ("b", "answer is"), ("c", None), ("d", " "), ("b", "answer is")],
                                  "item_id string, text string")
    found = benchmark_matches(docs, items, pass_chars=20)
    assert sorted((r["doc_id"], r["item_id"], r["start_word"]) for r in found.collect()) == [(1, "a", 1), (1, "b", 2), (2, "b", 1)]
    assert benchmark_matches(docs, items.limit(0)).count() == benchmark_matches(docs.limit(0), items).count() == 0
