"""Prediction-log topics: publishing summaries and subscribing to them.

With a Kafka connector on the classpath the jobs use Spark's ``kafka``
source and sink.  Without one, a topic is a shared folder of Parquet files
holding the same columns as a Kafka record (``topic``, ``partition``,
``offset``, ``timestamp``, ``key``, ``value``), read by Spark's streaming
file source; each batch of new files is one micro-batch, and the
checkpoint's offset log makes a restart resume after the last batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Subscribe to a Kafka topic from its earliest offset (connector required)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load())


def folder_stream(spark: SparkSession, folder: str, schema: T.StructType = MESSAGE_SCHEMA,
                  files_per_batch: int | None = None) -> DataFrame:
    """Subscribe to a folder topic: every file present or added later, once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def publish_to_folder(messages: DataFrame, folder: str, topic: str) -> None:
    """Append messages (``value`` text, no key) to a folder topic.

    The write returns only after Spark's job commit, which is the delivery
    confirmation; a failure raises.  Offsets continue after the folder's
    current end: they increase and never repeat, but may leave gaps.
    """
    spark = messages.sparkSession
    existing = spark.read.schema(MESSAGE_SCHEMA).parquet(folder) if _has_files(spark, folder) else None
    last = existing.agg(F.max("offset")).first()[0] if existing is not None else None
    start = 0 if last is None else int(last) + 1
    rows = messages.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
        (F.lit(start) + F.monotonically_increasing_id()).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"))
    rows.write.mode("append").parquet(folder)
    log.info("published to %s", folder)


def _has_files(spark: SparkSession, folder: str) -> bool:
    from granary.session import list_dir
    return any(not n.startswith(("_", ".")) for n in list_dir(spark, folder))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send each ``value`` as UTF-8 without a key; returns after the producer flush."""
    (messages.select(F.encode(F.col("value"), "UTF-8").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
