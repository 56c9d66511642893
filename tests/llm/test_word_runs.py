"""Repeated passages against a search over all periods; texts are made up."""

from __future__ import annotations

import hashlib
import random

from granary.llm.word_runs import RunFinder, repeated_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, smallest period first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at - start >= max(6, 4 * period):
                found.setdefault((start, at), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def random_words(pick: random.Random) -> list[bytes]:
    words = []
    while len(words) < pick.choice([10, 40, 150]):
        words += [b"%d" % pick.randrange(4) for _ in range(pick.randrange(1, 6))]
        period = pick.randrange(1, min(len(words), 30) + 1)
        words += (words[-period:] * 6)[:pick.randrange(6 * period)]
    return words


def test_runs_equal_a_search_over_all_periods():
    pick = random.Random(9)
    for _ in range(3000):
        words = random_words(pick)
        finder = RunFinder()
        cut = pick.randrange(len(words) + 1)
        finder.extend(words[:cut])
        finder.extend(words[cut:])
        assert finder.finish() == all_runs(words), words


def test_long_repetitive_texts_stay_fast():
    finder = RunFinder()
    finder.extend([b"a"] * 20_000 + [b"b"] + [b"a"] * 20_000)
    assert finder.finish() == [(0, 20_000, 1), (20_001, 20_000, 1)]


def test_table_rows(spark):
    texts = ["go\tgo go go go go now", "x y x y x y x y", "a a a a a", None, " \n", "x y x y x y x y"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    rows = {r["doc_id"]: r for r in repeated_runs(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[0])[1:] == (1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("go now"))
    assert tuple(rows[1])[1:] == tuple(rows[5])[1:] == (1, 0, 8, 2, 4000, sha("0,8,2\n"), sha("x y"))
    assert tuple(rows[2])[1:] == (0, None, None, None, None, sha(""), sha("a a a a a"))
    assert tuple(rows[3])[1:] == tuple(rows[4])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert repeated_runs(docs.limit(0)).count() == 0
