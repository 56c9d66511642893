"""How far measured values have moved from a baseline: exact quantile bins and stability indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.session import fresh_path

BINS = 10
# Shares below this count as this much, so that an empty bin has a finite weight.
LEAST_SHARE = 0.0001
_SPLITS = 200


def long_measures(df: DataFrame, measures: list[str], keys: list[str] | None = None) -> DataFrame:
    """One row per usable value: keys, ``measure`` and ``value``; NULL and NaN are left out."""
    pairs = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").cast("double").alias("value")) for m in measures]))
    return df.select(*(keys or []), pairs).filter("value is not null and not isnan(value)")


def quantile_edges(values: DataFrame, bins: int = BINS) -> DataFrame:
    """Per measure, ``edges``: edge ``i`` is the smallest value that at least ``i / bins`` of all values do not exceed.

    Values are counted, and approximate quantiles deal the counts into
    buckets.  Running totals over the buckets, then within each bucket, give
    every value's exact rank; no task sorts a whole measure.
    """
    spark = values.sparkSession
    path = fresh_path(spark, "value-counts")
    values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    splits = counts.groupBy("measure").agg(F.percentile_approx(
        "value", [i / _SPLITS for i in range(1, _SPLITS)], 10_000).alias("splits"))
    dealt = counts.join(F.broadcast(splits), "measure").select(
        "measure", "value", "n", F.size(F.filter("splits", lambda s: s < F.col("value"))).alias("bucket"))
    sizes = dealt.groupBy("measure", "bucket").agg(F.sum("n").alias("size"))
    earlier = Window.partitionBy("measure").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("measure", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"),
                          F.sum("size").over(Window.partitionBy("measure")).alias("total"))
    within = Window.partitionBy("measure", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = dealt.join(F.broadcast(starts), ["measure", "bucket"]).withColumn(
        "upto", F.col("start") + F.sum("n").over(within))
    return ranked.groupBy("measure").agg(F.array(*[
        F.min(F.when(F.col("upto") * bins >= F.col("total") * i, F.col("value"))) for i in range(1, bins)]).alias("edges"))


def _shares(bins: int = BINS) -> Column:
    """The share of each bin among the values of a group."""
    total = F.count(F.lit(1))
    return F.array(*[F.greatest(F.count_if(F.col("bin") == i) / total, F.lit(LEAST_SHARE)) for i in range(bins)])


def drift(baseline: DataFrame, current: DataFrame, by: str, bins: int = BINS) -> DataFrame:
    """``by, measure, records, mean_shift, psi`` for the long tables ``baseline`` and ``current``.

    ``mean_shift`` is in sample deviations of the baseline (NULL if that is 0).
    ``psi`` sums ``(q - p) * ln(q / p)`` over the baseline's quantile bins.
    """
    edges = F.broadcast(quantile_edges(baseline, bins))
    binned = lambda df: df.join(edges, "measure").withColumn(
        "bin", F.size(F.filter("edges", lambda e: F.col("value") > e)))
    base = binned(baseline).groupBy("measure").agg(
        F.avg("value").alias("base_mean"), F.stddev_samp("value").alias("sd"), _shares(bins).alias("q"))
    now = binned(current).groupBy(by, "measure").agg(
        F.count(F.lit(1)).alias("records"), F.avg("value").alias("mean"), _shares(bins).alias("p"))
    index = F.aggregate(F.arrays_zip("q", "p"), F.lit(0.0), lambda total, s: total + (s["q"] - s["p"]) * F.log(s["q"] / s["p"]))
    return now.join(F.broadcast(base), "measure").select(
        by, "measure", "records", F.when(F.col("sd") != 0, (F.col("mean") - F.col("base_mean")) / F.col("sd")).alias("mean_shift"),
        index.alias("psi"))
