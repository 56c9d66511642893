"""Cross-validation folds that keep equal rows together and labels in proportion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.sources.tables import broadcast_if_small

_BUCKETS = 4096


def _row_key(measures: list[str], seed: int) -> Column:
    """Equal for rows with equal measures; NULL equals NULL and 0 equals -0."""
    texts = [F.coalesce((F.col(f"`{m}`") + F.lit(0.0)).cast("string"), F.lit("null")) for m in measures]
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *texts))


def grouped_folds(df: DataFrame, label: str, measures: list[str], folds: int = 5, seed: int = 42,
                  out_col: str = "fold") -> DataFrame:
    """Add a fold from 1 to ``folds``; rows with equal ``measures`` share one.

    Each group of equal rows counts under its most frequent label.  The groups
    of a label are dealt in turn, in an order that depends on the seed and the
    measures only.  Their places come from counts per hash bucket and from ranks
    within a bucket, so no task orders a whole label.
    """
    keyed = df.withColumn("__key", _row_key(measures, seed))
    groups = (keyed.groupBy("__key").agg(F.mode(label, True).alias("__label"))
              .withColumn("__bucket", F.conv(F.substring("__key", 1, 4), 16, 10).cast("int") % _BUCKETS))
    counts = groups.groupBy("__label", "__bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("__label").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("__label").alias("l"), F.col("__bucket").alias("b"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("__label", "__bucket").orderBy("__key"))
    placed = groups.withColumn("__rank", rank).join(
        broadcast_if_small(starts), F.col("__label").eqNullSafe(F.col("l")) & (F.col("__bucket") == F.col("b")))
    fold = ((F.col("start") + F.col("__rank")) % folds + 1).cast("int")
    return keyed.join(placed.select("__key", fold.alias(out_col)), "__key").drop("__key")
