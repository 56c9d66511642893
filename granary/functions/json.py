"""JSON type tests on Spark ``VARIANT`` values.

Parsing into a variant keeps each JSON value's own type, so the jobs can
tell a number from a numeric string or a JSON null from an absent key
without a Python parser.  Paths use bracket keys, so names holding dots
(``Kernel.Length``) are single keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


def key_path(*keys: str) -> str:
    """A variant path of object keys, e.g. ``$["metadata"]["producer"]``."""
    return "$" + "".join('["' + k.replace('"', '\\"') + '"]' for k in keys)


def member(v: Column, *keys: str) -> Column:
    """The value under ``keys`` as a variant; SQL NULL when absent."""
    return F.try_variant_get(v, key_path(*keys), "variant")


def json_type(v: Column) -> Column:
    """Type name of a variant value (``OBJECT<...>``, ``ARRAY<...>``, ``VOID`` for null)."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    """True when the variant is a JSON number (integer, decimal or floating)."""
    return F.coalesce(json_type(v).rlike(_NUMBER_TYPES), F.lit(False))


def is_integer(v: Column) -> Column:
    """True when the variant is a JSON integer."""
    return F.coalesce(json_type(v).rlike(_INTEGER_TYPES), F.lit(False))


def is_string(v: Column) -> Column:
    """True when the variant is a JSON string."""
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    """True when the variant is a JSON array."""
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def is_null_or_absent(v: Column) -> Column:
    """True for an absent key (SQL NULL) or a JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def as_array(v: Column) -> Column:
    """Elements of a JSON array as variants; NULL when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def number_or_null(v: Column, *keys: str) -> Column:
    """The member as double when it is a JSON number, else NULL."""
    x = member(v, *keys)
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def allow_repeated_keys(spark) -> None:
    """Let this session parse objects that repeat a key: valid JSON, of which the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_column_once(df, name: str, value: Column):
    """Add ``name`` computed once per row, however often later steps use it.

    Catalyst substitutes a projected expression into every filter and
    projection that references it, and pushes filters below exchanges, so an
    expensive value such as a parsed document would be recomputed for each
    use, in the scan task.  Emitting the value from a one-element ``explode``
    (a generator) keeps it a single evaluation, placed where it is written.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


# Key that follows the wrapped text, so text after the document is noticed.
_END_KEY = "end-of-document-5d1c7e"


def with_document(df, name: str, text: Column):
    """Add ``name``, the one JSON value that ``text`` holds, parsed once per row.

    The parser stops after a first complete value.  Wrapping the text makes
    anything after it either invalid or a second element, so ``{} x`` and
    ``{}{}`` give NULL.  Objects may repeat a key.
    """
    allow_repeated_keys(df.sparkSession)
    wrapped = F.concat(F.lit('{"v":['), text, F.lit(f'],"{_END_KEY}":0}}'))
    outer = with_column_once(df, "__outer", F.try_parse_json(wrapped))
    fields = F.try_variant_get("__outer", "$", "map<string,variant>")
    single = (F.size(fields) == 2) & member(F.col("__outer"), _END_KEY).isNotNull() & (
        F.size(as_array(member(F.col("__outer"), "v"))) == 1)
    value = F.when(single, F.try_variant_get("__outer", "$.v[0]", "variant"))
    return with_column_once(outer, name, value).drop("__outer")
