"""Renumbered clusters and ingredient pairs against plain Python; small tables are made up."""

from __future__ import annotations

import datetime
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from granary.plans import product_refresh as R
from granary.plans import products as P
from granary.session import work_path
from granary.sinks.models import load_model


def test_best_renumbering_equals_all_permutations():
    pick = random.Random(5)
    for _ in range(30):
        shared = {(a, b): pick.randrange(50) for a in range(5) for b in range(5) if pick.random() < 0.6}
        kept = lambda numbers: sum(shared.get((old, new), 0) for new, old in enumerate(numbers))
        numbers = R.best_renumbering(shared, 5)
        assert sorted(numbers) == list(range(5))
        assert kept(numbers) == max(map(kept, itertools.permutations(range(5))))


def test_clustering_refresh(spark, small_root):
    rows = R.clustering_refresh(spark, small_root)
    table = P.products(spark, small_root)
    assert rows.count() == table.count()
    before = datetime.datetime(2026, 1, 1)
    assert all((r["previous"] is None) == (r["last_modified_t"] >= before) for r in rows.collect())
    model = load_model(work_path(spark, "models", "refreshed-clustering"), reuse=False)
    pairs = lambda df: Counter((r["code"], int(r["prediction"])) for r in df.select("code", "prediction").collect())
    assert pairs(model.transform(table)) == pairs(rows)
    moved = R.movements(rows).collect()
    assert sum(r["stayed"] + r["joined"] + r["new"] for r in moved) == rows.count()


def expected_pairs(rows):
    """Pairs by a plain count over all products."""
    baskets = defaultdict(set)
    for code, text in rows:
        pieces = (re.sub(r"[ \t\r\n]+", " ", p).strip(" ") for p in re.split(r"[,;()]", (text or "").lower()))
        baskets[code] |= {p for p in pieces if p}
    baskets = [b for b in baskets.values() if b]
    single = Counter(i for b in baskets for i in b)
    pairs = Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    return {(a, b): (n, n * len(baskets) / (single[a] * single[b])) for (a, b), n in pairs.items() if 100 * n >= len(baskets)}
