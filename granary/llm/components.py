"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a``, or ``a`` itself."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_nearest(both), "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _nearest(down)
    return down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        low.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the smallest node reachable.

    Alternates large-star and small-star steps, which need few passes even for
    long chains.  Both use minimum aggregations that combine before the
    shuffle, so no task gathers a node's neighbours.  Each pass is checkpointed.
    """
    def settle(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = df.filter("a <> b").distinct().checkpoint()
        return df, tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    current, mark = settle(edges.select("a", "b"))
    while True:
        following, next_mark = settle(_small_star(_large_star(current)))
        if next_mark == mark:
            break
        current, mark = following, next_mark
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
