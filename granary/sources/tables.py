"""Reading the stored Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Largest input (by the plan's size estimate) that is worth spreading.
SPREAD_MAX_BYTES = 1 << 30


def spread(df: DataFrame, max_bytes: int = SPREAD_MAX_BYTES) -> DataFrame:
    """Round-robin a small scan that has fewer partitions than the session has cores.

    Small files scan as one task per row group, which leaves CPU-heavy row
    work (JSON parsing, regular expressions, unpivoting) on one core.  Only
    inputs up to ``max_bytes`` are spread, where the shuffle is cheap; a
    large table already scans as many split-sized tasks and is left alone.
    Projections and filters are still pushed into the scan below the
    exchange, so only the needed columns move.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size <= max_bytes and df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, root: str, name: str, parallel: bool = True) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet keeps the scan columnar: later projections and filters are pushed
    into the reader by Catalyst, so a job only reads the columns it uses.
    With ``parallel`` a scan with fewer partitions than cores is spread.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread(df) if parallel else df


# Rows a side table may hold and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Spark's static size estimate of a filtered or aggregated side is often
    the size of the whole input, so a small side would otherwise be joined
    by shuffling the large one.  Counting the side first (one cheap job over
    a small result) proves the bound; past it the join stays a shuffle join,
    where adaptive execution splits skewed keys.
    """
    from pyspark.sql import functions as F
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
