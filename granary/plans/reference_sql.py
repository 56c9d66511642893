"""Reference SQL (DuckDB dialect) that states what some queries return.

The ``.sql`` files in ``sql/`` read the input tables registered as views
under their own names.  Tests run them beside the Spark queries and compare
the results.
"""

from __future__ import annotations

from importlib import resources

# Which statement states each query's result.
_STATEMENTS = {
    "numeric_columns": "numeric_columns",
    "missing_rows": "missing_rows",
    "missing_ratio": "missing_ratio",
    "unique_ratio": "unique_ratio",
    "column_means": "column_means",
    "column_stats": "column_stats",
    "select_configured_columns": "select_configured_columns",
    "impute_global_mean": "impute_global_mean",
    "impute_mean_typed": "impute_mean_typed",
    "impute_mean": "impute_mean_typed",
    "standard_scale": "standard_scale",
    "kmeans_assign": "kmeans_assign",
    "product_data_mart": "clean_products",
    "data_mart": "clean_products",
    "processed_view": "clean_products",
    "quality_column_filter": "quality_column_filter",
    "row_counts": "row_counts",
    "normalize_column_names": "kernel_table_names",
    "attach_by_key": "kernel_table_names",
    "feature_label_split": "feature_label_split",
    "stratified_split": "stratified_split_sizes",
    "tokenize_on_space": "tokenize_on_space",
    "word_count": "word_count",
    "word_count_job": "word_count",
    "top_words": "top_words",
    "validate_requests": "validate_requests",
    "latest_product_versions": "latest_product_versions",
}


def statement(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files("granary.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def reference_queries() -> dict[str, str]:
    """Query name to the SQL that states its result."""
    return {query: statement(stmt) for query, stmt in _STATEMENTS.items()}
