"""Items that occur together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.session import fresh_path
from granary.sources.tables import broadcast_if_small


def frequent_pairs(baskets: DataFrame, basket: str, items: str, least_share: int = 100) -> DataFrame:
    """``first, second, products, lift`` of every pair that at least one in ``least_share`` baskets hold.

    ``items`` is an array column; rows of one basket count together and every
    item once.  A frequent pair consists of frequent items, so rare ones are
    dropped before pairs are formed, and a basket's pairs stay few.  ``lift``
    compares the pair's baskets with those expected if items were independent.
    """
    spark = baskets.sparkSession
    path = fresh_path(spark, "basket-items")
    (baskets.select(F.col(basket).alias("basket"), F.explode(items).alias("item"))
     .groupBy("basket", "item").agg(F.lit(1).alias("one")).drop("one").write.parquet(path))
    held = spark.read.parquet(path)
    total = held.select("basket").distinct().count()
    frequent = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * least_share >= total)
    path = fresh_path(spark, "frequent-items")
    frequent.write.parquet(path)
    frequent = broadcast_if_small(spark.read.parquet(path))
    lists = held.join(frequent, "item").groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("a"))
    pairs = F.flatten(F.transform("a", lambda x, i: F.transform(
        F.slice("a", i + 2, F.size("a")), lambda y: F.struct(x.alias("first"), y.alias("second")))))
    together = (lists.select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("products"))
                .filter(F.col("products") * least_share >= total))
    of = lambda side: frequent.select(F.col("item").alias(side), F.col("n").alias(f"n_{side}"))
    return together.join(of("first"), "first").join(of("second"), "second").select(
        "first", "second", "products",
        (F.col("products").cast("double") * total / (F.col("n_first").cast("double") * F.col("n_second"))).alias("lift"))
