"""Answering scoring requests as they arrive, with the batch service's answers.

The classifier is loaded once, before the query starts.  Each micro-batch
is answered with :func:`granary.plans.requests.answer` and written to its
own ``batch=n`` folder with overwrite, so a replayed batch replaces its
earlier attempt and every request is answered exactly once across
restarts.  A bad body is just a 400 or 500 answer.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from granary.plans.requests import answer


def run_scoring_stream(model: PipelineModel, requests: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True, trigger: str = "10 seconds") -> None:
    """Answer the streaming ``requests`` into ``out`` (one folder per micro-batch)."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        answer(model, batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = requests.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    writer.start().awaitTermination()


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    """The answers stored by :func:`run_scoring_stream`."""
    return spark.read.parquet(out).drop("batch")
