"""Delimited and plain text file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Comma-separated text with a header; types from ``schema`` or inferred.

    An explicit schema saves the extra inference pass over the files.
    Empty fields are NULL; CRLF and LF line ends are both accepted.
    """
    reader = spark.read.option("header", "true").option("nullValue", "")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_tsv_inferred(spark: SparkSession, path: str, text_columns: tuple[str, ...] = ("code",),
                      sampling_ratio: float = 1.0) -> DataFrame:
    """Tab-separated text with a header, inferred types, empty fields as NULL.

    Columns in ``text_columns`` stay text whatever inference says, so a
    digits-only key keeps its leading zeros.  Inference is one pass (over
    ``sampling_ratio`` of the rows); the data is then read with that schema.
    """
    options = {"sep": "\t", "header": "true", "nullValue": "", "quote": '"', "escape": '"'}
    inferred = (spark.read.options(**options).option("inferSchema", "true")
                .option("samplingRatio", str(sampling_ratio)).csv(path).schema)
    fields = [T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType)
              for f in inferred.fields]
    return spark.read.options(**options).schema(T.StructType(fields)).csv(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), split on line feeds only."""
    return spark.read.option("lineSep", "\n").text(path)
