"""Word-count jobs over the ``text_lines`` table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import text as ops
from granary.session import fresh_path
from granary.sinks.files import read_csv_text, write_csv
from granary.sources.tables import read_table

log = logging.getLogger(__name__)

TEXT_LINES = "text_lines"


def lines(spark: SparkSession, root: str) -> DataFrame:
    """The text lines table."""
    return read_table(spark, root, TEXT_LINES)


def tokenize_on_space(spark: SparkSession, root: str) -> DataFrame:
    """Every word of every line split at single spaces, with its position."""
    return ops.tokenize_on_space(lines(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    return ops.word_count(lines(spark, root))


def top_words(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ranked by count then word."""
    return ops.top_words(ops.word_count(lines(spark, root)), n)


def run_word_count(line_df: DataFrame, output: str, show: int = 20) -> DataFrame:
    """Count words, log the ``show`` most frequent, overwrite ``output`` as CSV.

    The counts are computed once: written to the CSV folder, then the top
    list and the returned rows read the written folder instead of counting
    again.
    """
    counts = ops.word_count(line_df)
    write_csv(counts.select("word", F.col("count").cast("string").alias("count")), output)
    stored = read_csv_text(line_df.sparkSession, output)
    typed = stored.select(F.coalesce("word", F.lit("")).alias("word"),
                          F.col("count").cast("long").alias("count"))
    for r in ops.top_words(typed, show).collect():
        log.info("%3d %s %d", r["rank"], r["word"], r["count"])
    return typed


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """All word counts, the 20 largest logged, written as a CSV folder with a header."""
    return run_word_count(lines(spark, root), fresh_path(spark, "word-counts"))
