"""Word tokens and counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_on_space(value):
    """Pieces of a line split at every U+0020; empty pieces are kept."""
    return F.split(value, " ", -1)


def tokenize_on_space(lines: DataFrame, key: str = "line_id", value: str = "value") -> DataFrame:
    """One row per piece: key, 1-based position, word.

    Consecutive, leading or trailing spaces give empty words and an empty
    line gives one empty word; tabs and case are left alone.
    """
    return lines.select(key, F.posexplode(split_on_space(F.col(value))).alias("pos", "word")) \
        .select(key, (F.col("pos") + 1).cast("int").alias("position"), "word")


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of each distinct word over all lines (exact code points).

    Counting is partial per task before the shuffle, so a few very frequent
    words collapse map-side instead of loading one reducer.
    """
    words = lines.select(F.explode(split_on_space(F.col(value))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words: count descending, then word ascending.

    ``orderBy(...).limit(n)`` plans as a top-k (each task keeps n rows), and
    the rank is numbered over those n rows only.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")
