"""Jobs over the raw product export lines: field parsing and table loads."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions import numbers
from granary.functions.text import repair_utf8 as repair
from granary.operators.profiling import column_profile
from granary.session import work_path
from granary.sinks.tables import TableStore
from granary.sources import export
from granary.sources.tables import read_table

EXPORT_LINES = "product_export_lines"
# The nine measures a configured load takes by default, as the header names them.
DEFAULT_MEASURES = [
    "energy-kcal_100g", "energy_100g", "fat_100g", "saturated-fat_100g", "carbohydrates_100g",
    "sugars_100g", "proteins_100g", "salt_100g", "sodium_100g",
]
FAT_FIELD = 93
BRANDS_FIELD = 19


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw export lines table."""
    return read_table(spark, root, EXPORT_LINES)


def to_double_or_null(spark: SparkSession, root: str) -> DataFrame:
    """Strict parse of the fat field: the number when the whole text is one, else NULL."""
    raw = export.field_text(export_lines(spark, root), FAT_FIELD, strip_cr=True, min_fields=FAT_FIELD)
    return raw.select("line_id", "raw", numbers.to_double_or_null(F.col("raw")).alias("value"))


def to_float_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Lenient parse of the fat field: leading number, 0 when none, NULL when empty."""
    raw = export.field_text(export_lines(spark, root), FAT_FIELD, strip_cr=True, min_fields=FAT_FIELD)
    return raw.select("line_id", "raw", numbers.to_float_prefix(F.col("raw")).alias("value"))


def empty_to_null(spark: SparkSession, root: str) -> DataFrame:
    """The brands field of each data line, NULL when empty or absent."""
    raw = export.field_text(export_lines(spark, root), BRANDS_FIELD, strip_cr=False)
    return raw.select("line_id", numbers.empty_to_null(F.coalesce("raw", F.lit(""))).alias("brands"))


def repair_utf8(spark: SparkSession, root: str) -> DataFrame:
    """Field 1 bytes of every data line decoded with invalid runs replaced."""
    lines = export.data_lines(export_lines(spark, root))
    first = F.substring_index(F.col("line").cast("string"), "\t", 1)
    return lines.select("line_id", repair(first).alias("code"))


def _products_schema(loaded: DataFrame) -> tuple[T.StructType, T.StructType]:
    products = loaded.schema
    predicts = T.StructType(products.fields + [T.StructField("prediction", T.FloatType())])
    return products, predicts


def load_into_tables(loaded: DataFrame, store: TableStore) -> DataFrame:
    """Create ``products`` and ``predicts`` if absent, append the loaded rows."""
    products, predicts = _products_schema(loaded)
    store.create_if_absent("products", products)
    store.create_if_absent("predicts", predicts)
    store.append("products", loaded)
    return store.read("products")


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, work_path(spark, "export-db", str(time.time_ns())))


def export_load_by_name(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Load header-named export columns into new products and predicts tables."""
    loaded = export.load_by_name(export_lines(spark, root), names, DEFAULT_MEASURES)
    return load_into_tables(loaded, _store(spark))


def export_load_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Load the ten fixed field positions into fresh products and predicts tables."""
    loaded = export.load_by_position(export_lines(spark, root))
    return load_into_tables(loaded, _store(spark))


def load_report(table: DataFrame) -> DataFrame:
    """Every column with its type, distinct non-NULL values and non-NULL rows."""
    prof = column_profile(table, table.columns)
    return prof.orderBy("position").select(
        "column", "type", F.col("distinct_non_null").alias("distinct"),
        (F.col("rows") - F.col("nulls")).alias("non_null"))


def export_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Report of the products table after a default by-name load (measures as double)."""
    loaded = export.load_by_name(export_lines(spark, root), None, DEFAULT_MEASURES)
    stored = load_into_tables(loaded.select(*[
        F.col(c) if c == "code" else F.col(c).cast("double").alias(c) for c in loaded.columns]),
        _store(spark))
    return load_report(stored)


def tsv_ingest_error_budget(spark: SparkSession, root: str, names: list[str] | None = None,
                            max_errors: int = 1000, max_ratio: float = 0.01) -> DataFrame:
    """Strict load of ``code`` and the measures: malformed rows skipped within a budget.

    A line whose field count differs from its header is malformed; the load
    fails when malformed rows exceed both 1000 rows and 1% of the lines.
    Numbers that are not wholly numbers are NULL; ``code`` is repaired UTF-8.
    """
    chosen = ["code"] + (names if names is not None else DEFAULT_MEASURES)
    loaded = export.load_strict(export_lines(spark, root), chosen)
    return export.enforce_error_budget(loaded, max_errors, max_ratio)


def product_table_schemas(names: list[str]) -> tuple[T.StructType, T.StructType]:
    """``products``: code text and the other names as floats; ``predicts`` adds ``prediction``."""
    from granary.functions.names import database_name
    cols = [database_name(n) for n in names if database_name(n) != "code"]
    products = T.StructType([T.StructField("code", T.StringType())]
                            + [T.StructField(c, T.FloatType()) for c in cols])
    predicts = T.StructType(products.fields + [T.StructField("prediction", T.FloatType())])
    return products, predicts


def table_create_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Create the products and predicts tables from the configured columns, load, create again.

    The second creation finds the tables and leaves their rows alone.
    Returns every column of both tables with its type and the table's rows.
    """
    store = _store(spark)
    products, predicts = product_table_schemas(DEFAULT_MEASURES)
    store.create_if_absent("products", products)
    store.create_if_absent("predicts", predicts)
    loaded = export.load_by_name(export_lines(spark, root), None, DEFAULT_MEASURES)
    store.append("products", loaded)
    store.create_if_absent("products", products)
    store.create_if_absent("predicts", predicts)
    out = []
    for name in ("products", "predicts"):
        table = store.read(name)
        rows = table.count()
        out += [(name, i + 1, f.name, f.dataType.simpleString(), rows)
                for i, f in enumerate(table.schema.fields)]
    return spark.createDataFrame(out, "table_name string, position int, column string, type string, rows bigint")
