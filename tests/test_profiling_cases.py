"""Hand-made profiling, imputation and scaling cases, including the error paths."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from granary.operators import profiling
from granary.operators.datamart import ProductDataMart

NAN = float("nan")


def test_missing_and_unique_count_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (NAN,), (None,), (4.0,), (4.0,)], "x double")
    prof = profiling.column_profile(df, ["x"]).first()
    assert prof["nulls"] + prof["nans"] == 2
    assert prof["distinct_with_null"] == 4
    assert prof["distinct_non_null"] == 3
    assert profiling.missing_ratio(df).first()["missing_ratio"] == pytest.approx(0.4)


def test_threshold_edges(spark):
    # 10 rows: x has exactly 3 missing (dropped at 0.3), y has 3 distinct values (kept at 0.3).
    rows = [(str(i), None if i < 3 else float(i), float(i % 3)) for i in range(10)]
    df = spark.createDataFrame(rows, "code string, x double, y double")
    verdicts = {v.column: v for v in profiling.quality_filter(df, 0.3, 0.3, ("code",))}
    assert not verdicts["x"].passed and verdicts["x"].reasons.startswith("missing_ratio 0.30 >= 0.30")
    assert verdicts["y"].passed
    report = {r["column"]: r for r in profiling.verdict_report(df.drop("code"), 0.3, 0.3).collect()}
    assert report["x"]["reasons"] == "missing_ratio 0.30 >= 0.30" or \
        report["x"]["reasons"].startswith("missing_ratio 0.30 >= 0.30")
    assert report["y"]["passed"] and report["y"]["reasons"] == ""


def test_empty_and_degenerate_inputs_fail(spark):
    empty = spark.createDataFrame([], "code string, x double")
    with pytest.raises(ValueError):
        ProductDataMart(keyCols=["code"]).fit(empty)
    with pytest.raises(ValueError):
        profiling.missing_ratio(empty)
    text_only = spark.createDataFrame([("a", "b")], "code string, t string")
    with pytest.raises(ValueError):
        ProductDataMart(keyCols=["code"]).fit(text_only)
    flat = spark.createDataFrame([(str(i), 1.0) for i in range(10)], "code string, x double")
    with pytest.raises(ValueError):
        ProductDataMart(keyCols=["code"], minUnique=0.5).fit(flat)


def test_large_integers_do_not_merge(spark):
    big = 2 ** 60
    df = spark.createDataFrame([(big,), (big + 1,), (None,)], "x bigint")
    assert profiling.column_profile(df, ["x"]).first()["distinct_with_null"] == 3


def test_profile_job_count_does_not_grow_with_columns(spark):
    narrow = spark.range(100).select(F.col("id").cast("double").alias("a"))
    wide = spark.range(100).select(*[(F.col("id") * i).cast("double").alias(f"c{i}") for i in range(20)])
    plan_a = profiling.column_profile(narrow)._jdf.queryExecution().executedPlan().toString()
    plan_b = profiling.column_profile(wide)._jdf.queryExecution().executedPlan().toString()
    assert plan_a.count("Exchange") == plan_b.count("Exchange")
    assert "Window" not in plan_b


def test_long_texts_are_counted_apart(spark):
    texts = ["x" * 5000 + end for end in ("a", "b", "b")] + ["short", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    row = profiling.column_profile(df).first()
    assert (row["rows"], row["nulls"], row["distinct_non_null"]) == (5, 1, 3)


def test_missing_ratio_shuffles_no_values(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), None), (None, 3), (2.0, 4)], "a double, b int")
    found = profiling.missing_ratio(df)
    assert {r["column"]: (r["missing"], r["rows"], r["missing_ratio"]) for r in found.collect()} == {
        "a": (2, 4, 0.5), "b": (1, 4, 0.25)}
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
