"""Physical-plan checks: built-in expressions only, no single-partition stage over rows."""

from __future__ import annotations

import pytest

from granary.plans import export, kernels, products, requests, text

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF")

ROW_QUERIES = {
    "missing_ratio": products.missing_ratio,
    "column_stats": products.column_stats,
    "impute_global_mean": products.impute_global_mean,
    "impute_mean_typed": products.impute_mean_typed,
    "standard_scale": products.standard_scale,
    "product_data_mart": products.product_data_mart,
    "latest_product_versions": products.latest_product_versions,
    "kmeans_assign": products.kmeans_assign,
    "export_load_by_name": export.export_load_by_name,
    "to_double_or_null": export.to_double_or_null,
    "validate_requests": requests.validate_requests,
    "word_count": text.word_count,
    "tokenize_on_space": text.tokenize_on_space,
    "attach_by_key": kernels.attach_by_key_query,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows_in_one_task(plan: str) -> list[str]:
    """Single-partition exchanges, but for those that gather one partial aggregate from each task."""
    lines = plan.splitlines()
    return [line for line, below in zip(lines, lines[1:] + [""])
            if "Exchange SinglePartition" in line and not ("Aggregate(keys=[]" in below and "partial_" in below)]


def test_single_partition_exchanges_over_rows_are_found(spark):
    from pyspark.sql import functions as F
    rows = spark.range(100)
    assert _rows_in_one_task(_plan(rows.repartition(4).selectExpr("row_number() over (order by id) as n")))
    assert not _rows_in_one_task(_plan(rows.agg(F.sum("id"))))


@pytest.mark.parametrize("name", sorted(ROW_QUERIES))
def test_row_queries_stay_in_the_jvm_and_partitioned(spark, small_root, name):
    plan = _plan(ROW_QUERIES[name](spark, small_root))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan
    assert not _rows_in_one_task(plan), plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(products.missing_rows(spark, small_root))
    assert "ReadSchema: struct<code:string,salt_100g:float>" in plan
    assert "ingredients_text" not in plan


def test_scoring_uses_no_python(spark, small_root):
    from granary.operators.classifier import BoostingSettings, fit_classifier
    model = fit_classifier(kernels.kernels(spark, small_root), settings=BoostingSettings(1, 2, 0.1, 42))
    plan = _plan(requests.answer(model, requests.requests_table(spark, small_root)))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_spread_only_small_scans(spark, small_root):
    from granary.sources.tables import spread
    small = spark.read.parquet(f"{small_root}/food_products.parquet")
    assert "RoundRobinPartitioning" in _plan(spread(small))
    assert "RoundRobinPartitioning" not in _plan(spread(small, max_bytes=0))
