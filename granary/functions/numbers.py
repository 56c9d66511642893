"""Number parsing for raw export text, in the two modes the loaders use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole optionally signed decimal number with an optional exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# The longest such number at the start of the text, after leading spaces.
PREFIX_PATTERN = r"^ *(" + NUMBER_PATTERN + ")"


def to_double_or_null(text: Column) -> Column:
    """Double of text that is entirely a number; ``nan`` is NaN; else NULL.

    The regular expression decides what is a number before the cast, so
    the result does not depend on the cast's own leniency (``1d``, spaces).
    """
    whole = text.rlike("^" + NUMBER_PATTERN + r"\z")
    return (F.when(whole, text.try_cast("double"))
            .when(F.lower(text) == "nan", F.lit(float("nan")))
            .otherwise(F.lit(None).cast("double")))


def to_float_prefix(text: Column) -> Column:
    """Lenient load into a float column: the leading number, 0 if none, NULL if empty.

    ``12abc`` is 12, ``3,5`` is 3, `` 3.2`` is 3.2, ``abc`` and ``nan`` are 0.
    """
    prefix = F.regexp_extract(text, PREFIX_PATTERN, 1)
    value = F.when(prefix == "", F.lit(0.0).cast("float")).otherwise(prefix.try_cast("float"))
    return F.when(text.isNull() | (text == ""), F.lit(None).cast("float")).otherwise(value)


def empty_to_null(text: Column) -> Column:
    """The empty string becomes NULL; anything else (spaces too) is kept."""
    return F.nullif(text, F.lit(""))


def prediction_to_float(prediction: Column) -> Column:
    """The cluster id as ``float``, the type the stored result tables use."""
    return prediction.cast("float")
