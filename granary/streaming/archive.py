"""An archive of scoring runs: one row per run, in a table partitioned by the day it was sent.

A run's summary may be delivered several times, in any order and days late.
Each micro-batch is reduced to one row per distinct message, merged with the
stored rows of the days it touches, and only those days are written again.

The merged days are staged before they replace the stored ones.  A batch that
is repeated after a failure finds its own staged result and publishes it
again, so no delivery is counted twice and no stored row can get lost.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.functions.timefmt import epoch_to_date
from granary.plans import messages as M
from granary.session import path_exists, shared_root

RUN_SCHEMA = ("digest string, partition int, offset bigint, event_time string, num_predictions bigint, "
              "producer string, deliveries bigint, event_date date")


def _merged(runs: DataFrame) -> DataFrame:
    """One row per message content: its first delivery and the sum of deliveries."""
    first = F.min(F.struct("partition", "offset")).alias("first")
    fields = ("event_time", "num_predictions", "producer", "event_date")
    return (runs.groupBy("digest").agg(first, *[F.any_value(c).alias(c) for c in fields],
                                       F.sum("deliveries").alias("deliveries"))
            .select("digest", "first.partition", "first.offset", *fields[:3], "deliveries", "event_date"))


def runs_of(classified: DataFrame) -> DataFrame:
    """The distinct runs among classified messages, with how often each was delivered."""
    seconds = F.try_variant_get(J.member(F.col("__v"), "timestamp"), "$", "double")
    ok = classified.filter(F.col("status") == "ok")
    return _merged(ok.select(F.sha2("value", 256).alias("digest"), *M.MESSAGE_KEYS,
                             *[x.alias(n) for n, x in M.decoded_columns().items()],
                             F.lit(1).cast("long").alias("deliveries"), epoch_to_date(seconds).alias("event_date")))


def read_archive(spark: SparkSession, out: str, days: list[datetime.date | None] | None = None) -> DataFrame:
    """The archived runs, or those of some days only (``None``: runs without a time)."""
    path = f"{out}/runs"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RUN_SCHEMA)
    runs = spark.read.schema(RUN_SCHEMA).parquet(path)
    if days is None:
        return runs
    dated = [d for d in days if d is not None]
    return runs.filter(F.col("event_date").isin(dated) | (F.lit(None in days) & F.col("event_date").isNull()))


def merge_batch(batch: DataFrame, number: int, out: str, staging: str) -> None:
    """Merge one micro-batch into the archive; repeating it changes nothing."""
    spark = batch.sparkSession
    staged = f"{staging}/batch={number}"
    classified = M.classify(batch).persist()
    try:
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            arrived = runs_of(classified).persist()
            days = [row["event_date"] for row in arrived.select("event_date").distinct().collect()]
            _merged(arrived.unionByName(read_archive(spark, out, days))).write.mode("overwrite").parquet(staged)
            arrived.unpersist()
        # Rebalancing writes small days as one file and splits large ones.
        (spark.read.schema(RUN_SCHEMA).parquet(staged).hint("rebalance", "event_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
         .parquet(f"{out}/runs"))
        M.malformed(classified, classified=True).write.mode("overwrite").parquet(f"{out}/rejects/batch={number}")
    finally:
        classified.unpersist()


def run_archive(source: DataFrame, out: str, checkpoint: str, *, available_now: bool = True,
                trigger: str = "10 minutes") -> None:
    """Archive the streaming messages of ``source`` under ``out``.

    ``runs`` holds the archive and ``rejects`` the malformed messages.  After a
    stop the stream goes on from ``checkpoint``, which also keeps the batches'
    staged results; those before the last batch may be deleted.
    """
    shared_root(source.sparkSession)
    J.allow_repeated_keys(source.sparkSession)
    writer = (source.writeStream.foreachBatch(lambda batch, number: merge_batch(batch, number, out, f"{checkpoint}/staged"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    writer.start().awaitTermination()
