"""Vector codes against plain integer arithmetic; vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from granary.llm.vector_codes import assign_parts, compress_vectors


def plain_codes(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry, in whole numbers."""
    kept = [(key, [math.floor(256 * x) for x in vector], label) for key, vector, label in rows
            if vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    order = sorted(range(len(kept)), key=lambda i: kept[i][0])[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (gap(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for vector in cut:
                members.setdefault(nearest(vector[p], book), []).append(vector[p])
            for e, inside in members.items():
                book[e] = [sum(column) // len(inside) for column in zip(*inside)]
    codes = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(gap(v[p], books[p][c]) for p, c in enumerate(code)) for v, code in zip(cut, codes)]
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((key, "".join(f"{c:02x}" for c in code), error, by_label[label], digest)
                  for (key, _, label), code, error in zip(kept, codes, errors))


def test_codes_equal_plain_arithmetic(spark):
    pick = random.Random(4)
    rows = [(i, [round(pick.gauss(i % 5, 0.4), 2) for _ in range(8)], i % 3 or None) for i in range(400)]
    rows[7] = (7, rows[6][1], 1)
    rows += [(900, None, 1), (901, [None] + [0.5] * 7, 1), (902, [float("nan")] * 8, 2), (903, [float("inf")] * 8, 2),
             (904, [3000.0, -90000.5] * 4, 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    got = sorted(map(tuple, compress_vectors(vectors, parts=4, entries=16).collect()))
    assert got == plain_codes(rows, 4, 16, 2)


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label string, codes string"
    assert compress_vectors(spark.createDataFrame([], schema)).count() == 0
    few = spark.createDataFrame([(1, [0.5], "a", "x"), (1, [0.5], "a", "x"), (None, [], None, None)], schema)
    got = sorted(map(tuple, compress_vectors(few).collect()), key=repr)
    assert [(key, error, total) for key, _, error, total, _ in got] == [(1, 0, 0), (1, 0, 0), (None, 0, 0)]


def test_bounds_spare_searches_without_changing_codes():
    pick = np.random.default_rng(3)
    centres = pick.integers(-5000, 5000, (1, 8, 2))
    vectors = (centres[:, pick.integers(0, 8, 500)] + pick.integers(-50, 50, (1, 500, 2))).transpose(1, 0, 2)
    history = [centres, centres + pick.integers(-20, 20, centres.shape)]
    codes, rounds, bounds = (np.zeros((500, 1), kind) for kind in (np.uint8, np.uint8, float))
    assert assign_parts(vectors, history[:1], codes, rounds, bounds)[1] == 500
    _, searched = assign_parts(vectors, history, codes, rounds, bounds)
    assert searched < 50
    fresh = ((vectors[:, 0, None] - history[1][0]) ** 2).sum(2).argmin(1)
    assert (codes[:, 0] == fresh).all()
