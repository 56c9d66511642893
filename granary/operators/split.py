"""Exact, seeded, stratified train/test split.

The test side holds ``ceil(test_size * rows)`` rows, shared among labels by
largest remainder of ``label_rows * test_size`` (ties to the smaller
label).  Within a label, rows are ranked by ``md5("<seed>:<key>")`` then by
key (then by a hash of the whole row), and the first rows of that order go to test, so the choice depends
only on the seed and the keys, never on partitioning.

Ranking a whole label in one window would put a third of the table in one
task when labels are few.  Instead the hash prefix splits every label into
65,536 buckets: bucket counts are aggregated (map-side combined), the bucket
holding each label's cut is found on that small table, and only the rows of
that one bucket per label are ranked.  Every other row is decided by
comparing its bucket with the cut.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.sources.tables import broadcast_if_small

_BUCKET_HEX_DIGITS = 4


def split_quotas(label_counts: dict, test_size: float) -> dict:
    """Test rows per label: floors of exact shares, leftovers by largest remainder."""
    total = sum(label_counts.values())
    size = Decimal(repr(test_size))
    want = math.ceil(size * total)
    shares = {lab: size * n for lab, n in label_counts.items()}
    quotas = {lab: int(s // 1) for lab, s in shares.items()}
    left = want - sum(quotas.values())
    order = sorted(label_counts, key=lambda lab: (-(shares[lab] - quotas[lab]), lab))
    for lab in order[:left]:
        quotas[lab] += 1
    return quotas


def _quota_table(buckets: DataFrame, label_col: str, test_size: float) -> DataFrame:
    """Per label: test quota, computed lazily on the per-label counts (tiny)."""
    size = F.lit(Decimal(repr(test_size)))
    labels = buckets.groupBy(label_col).agg(F.sum("__n").alias("__rows"))
    everything = Window.partitionBy()
    share = F.col("__rows") * size
    floor = F.floor(share)
    want = F.ceil(F.sum("__rows").over(everything) * size)
    left = want - F.sum(floor).over(everything)
    order = F.row_number().over(Window.orderBy((share - floor).desc(), F.col(label_col)))
    return labels.select(label_col, (floor + F.when(order <= left, 1).otherwise(0))
                         .cast("long").alias("__q"))


def _join_on_label(left: DataFrame, right: DataFrame, label_col: str, how: str = "inner"):
    """Join on the label with NULL matching NULL, keeping one label column."""
    other = right.withColumnRenamed(label_col, "__lab")
    return left.join(other, left[label_col].eqNullSafe(other["__lab"]), how).drop("__lab")


def stratified_split(df: DataFrame, label_col: str, key_col: str, test_size: float = 0.2,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Add ``split`` = ``'train'`` or ``'test'`` to every row (see module doc)."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1")
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key_col).cast("string"), F.lit(""))))
    hashed = df.withColumn("__h", h).withColumn(
        "__b", F.conv(F.substring("__h", 1, _BUCKET_HEX_DIGITS), 16, 10).cast("int"))
    buckets = hashed.groupBy(label_col, "__b").agg(F.count(F.lit(1)).alias("__n"))
    quotas = _quota_table(buckets, label_col, test_size)
    upto = Window.partitionBy(label_col).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    cum = (_join_on_label(buckets, quotas, label_col)
           .withColumn("__cum", F.sum("__n").over(upto)))
    # The cut bucket of a label: the first bucket whose running count reaches
    # the quota.  Rows before it are test, rows after it train; a quota of 0
    # puts the cut before every bucket.
    cut = (cum.filter(F.col("__cum") >= F.col("__q"))
           .groupBy(label_col).agg(F.min(F.struct("__b", "__cum", "__n", "__q")).alias("c"))
           .select(label_col,
                   F.when(F.col("c.__q") > 0, F.col("c.__b")).otherwise(F.lit(-1)).alias("__cut"),
                   (F.col("c.__cum") - F.col("c.__n")).alias("__before"),
                   F.col("c.__q").alias("__q")))
    # One row per label: broadcast unless the labels are unexpectedly many.
    placed = _join_on_label(hashed, broadcast_if_small(cut), label_col, "left")
    decided = placed.filter(F.col("__b") != F.col("__cut")).withColumn(
        split_col, F.when(F.col("__b") < F.col("__cut"), F.lit("test")).otherwise(F.lit("train")))
    at_cut = placed.filter(F.col("__b") == F.col("__cut"))
    # Rows sharing a key (if any) are ordered by a hash of the whole row.
    whole_row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy("__h", key_col, whole_row))
    ranked = at_cut.withColumn(split_col, F.when(
        rank <= F.col("__q") - F.col("__before"), F.lit("test")).otherwise(F.lit("train")))
    helper = ["__h", "__b", "__cut", "__before", "__q"]
    return decided.drop(*helper).unionByName(ranked.drop(*helper))


def split_sizes(split: DataFrame, label_col: str, split_col: str = "split") -> DataFrame:
    """Per label: train and test row counts."""
    return (split.groupBy(label_col).agg(
        F.count_if(F.col(split_col) == "train").alias("train_rows"),
        F.count_if(F.col(split_col) == "test").alias("test_rows"))
        .orderBy(label_col))
