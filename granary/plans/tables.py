"""Queries over all input tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.tables import read_table

# The six tables the jobs read, in the order they are reported.
JOB_TABLES = ["food_products", "product_export_lines", "seed_kernels", "scoring_requests",
              "prediction_messages", "text_lines"]


def row_counts(spark: SparkSession, root: str, tables: list[str] = JOB_TABLES) -> DataFrame:
    """Rows of each table, repeats included.  Parquet answers counts from
    file footers, so this reads no column data."""
    parts = [read_table(spark, root, t, parallel=False).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
