"""CSV folder outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Options that make text round-trip through CSV unchanged: RFC 4180 quote
# doubling, no trimming of white space, and carriage returns kept in values.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at ``path``: one header line per part file."""
    df.write.mode("overwrite").options(**CSV_TEXT_OPTIONS).csv(path)


def read_csv_text(spark, path: str):
    """Read a CSV folder written by :func:`write_csv` with all-text columns."""
    return spark.read.options(**CSV_TEXT_OPTIONS).option("inferSchema", "false").csv(path)
