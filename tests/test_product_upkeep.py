"""Merging, gap estimates and file clusters; small tables and broken text are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.operators.gaps import estimate_columns
from granary.plans import kernel_evaluation as E
from granary.plans import kernels as K
from granary.plans import product_upkeep as U
from granary.plans import products as P
from granary.sinks.files import read_csv_text
from granary.sinks.models import load_model
from granary.sinks.tables import TableStore

MEASURES = P.NINE_MEASURES


def _load(spark, rows):
    """Rows of code, version and one number that stands for all measures."""
    return spark.createDataFrame(rows, "code string, version int, x float").select(
        "code", "version", F.lit("made-up").alias("source"), *[F.col("x").alias(c) for c in MEASURES])


def test_merge_equals_a_dictionary(spark, tmp_path):
    pick = random.Random(3)
    codes = ["1", "01", " 1", "a", "A", "b", "", None]
    values = [None, float("nan"), 0.5, 2.0]
    rank = lambda x: (0, 0) if x is None else (2, 0) if x != x else (1, x)
    store, expected, rejected = TableStore(spark, str(tmp_path)), {}, 0
    for _ in range(3):
        rows = [(pick.choice(codes), pick.randrange(3), pick.choice(values)) for _ in range(9)]
        latest = {}
        for code, version, x in rows:
            if code and (code not in latest or (version, rank(x)) > latest[code]):
                latest[code] = (version, rank(x))
        new = {code: r for code, (_, r) in latest.items()}
        rejected += sum(not code for code, *_ in rows)
        counts = {"added": len(new.keys() - expected.keys()),
                  "replaced": sum(expected[c] != new[c] for c in new.keys() & expected.keys())}
        expected |= new
        counts["unchanged"] = len(expected) - sum(counts.values())
        pick.shuffle(rows)
        assert U.merge_load(store, _load(spark, rows), ["version"]) == counts
        stored = store.read(U.MERGED).collect()
        assert len(stored) == len(expected)
        assert {r["code"]: rank(r["salt_100g"]) for r in stored} == expected
        assert U.merge_load(store, _load(spark, rows), ["version"])["unchanged"] == len(expected)
        rejected += sum(not code for code, *_ in rows)
        assert store.read(U.REJECTED).count() == rejected


def test_export_merge(spark, small_root):
    merged = U.export_merge(spark, small_root)
    codes = [r["code"] for r in merged.collect()]
    assert len(codes) == len(set(codes)) and all(codes)
    known = {r["code"] for r in P.products(spark, small_root).select("code").collect() if r["code"]}
    assert known <= set(codes)
    assert {r["source"] for r in merged.collect()} == {"products", "export"}
    assert merged.columns == ["code", "source", *MEASURES]


def test_estimates_follow_the_other_columns(spark):
    draw = np.random.default_rng(1)
    a, b = draw.gamma(2.0, 5.0, 2000), draw.gamma(2.0, 5.0, 2000)
    table = np.column_stack([a, b, 3 * a + 2 * b])
    wrong, gap = draw.random(table.shape) < 0.02, draw.random(table.shape) < 0.15
    seen = np.where(gap, np.nan, np.where(wrong, 1000 * table, table))
    df = spark.createDataFrame([(str(i), *map(float, row)) for i, row in enumerate(seen)], "k string, a double, b double, c double")
    rows = {int(r["k"]): r["estimates"] for r in estimate_columns(df, ["a", "b", "c"], "k").collect()}
    whole = ~(gap | wrong).any(axis=1)
    errors = np.abs(np.array([rows[i] for i in range(2000)]) - table)[whole]
    assert (np.median(errors, axis=0) < 0.05 * np.median(table, axis=0)).all()


def test_estimates_without_support(spark):
    columns = ["a", "b"]
    rows = [("x", 1.0, 5.0), ("x", 2.0, None), ("y", float("nan"), None), (None, None, None), ("z", float("inf"), None)]
    df = spark.createDataFrame(rows, "k string, a double, b double")
    found = [(r["k"], r["estimates"]) for r in estimate_columns(df, columns, "k").collect()]
    for key, (a, b) in found:
        assert (a is None) == (key == "x") and (b is None) == (key == "x")
        assert a is None or np.isfinite([a, b]).all()
    assert estimate_columns(df.limit(0), columns, "k").collect() == []


def test_estimates_ignore_rows_of_the_same_code(spark):
    rows = [(str(i), float(i % 7), float(i % 5)) for i in range(60)]
    of = lambda own: [r["estimates"] for r in estimate_columns(
        spark.createDataFrame([*rows, ("own", own, 2.0)], "k string, a double, b double"), ["a", "b"], "k").filter("k = 'own'").collect()][0]
    assert of(3.0)[0] == pytest.approx(of(900.0)[0])


def test_nutrient_gap_estimates(spark, mid_root):
    table = P.products(spark, mid_root)
    estimates = U.nutrient_gap_estimates(spark, mid_root)
    assert estimates.count() == 9 * table.count()
    assert estimates.filter("estimate is null or isnan(estimate)").count() == 0
    for row in U.estimate_errors(estimates).collect():
        assert row["estimate_error"] <= 0.5 * row["mean_error"], row


def test_export_nutrient_clustering(spark, small_root, tmp_path):
    lines = U.export_lines(spark, small_root)
    result = U.cluster_export(lines, str(tmp_path / "csv"), str(tmp_path / "model"))
    rows = result.collect()
    assert len(rows) == lines.filter("line_no > 1").count() == read_csv_text(spark, str(tmp_path / "csv")).count()
    assert {r["prediction"] for r in rows} <= set(range(11))
    kept = P.mart_of(load_model(str(tmp_path / "model"), reuse=False)).kept()
    assert {"fat_100g", "salt_100g"} <= set(kept)
    assert all((r[c] is not None) == (c in kept) for r in rows for c in U.EXPORT_NUTRIENTS)


def test_classifier_settings_search(spark, small_root, tmp_path):
    split = K.materialize_split(spark, K.kernels(spark, small_root))
    side = lambda name: split.filter(F.col("split") == name).drop("split")
    rows = E.search_settings(side("train"), side("test"), str(tmp_path / "model"), depths=(3, 5), rates=(0.1,), rounds=2).collect()
    best = min(rows, key=lambda r: (-r["validation_accuracy"], r["depth"], r["learning_rate"]))
    assert [r for r in rows if r["chosen"]] == [best] and len(rows) == 2
    assert [r["test_accuracy"] is None for r in rows] == [not r["chosen"] for r in rows]
    assert load_model(str(tmp_path / "model"), reuse=False).transform(side("test")).count() == side("test").count()
