"""The prediction-log consumer as a Structured Streaming query.

Every micro-batch is classified once and written to four outputs under one
folder: decoded rows, sample rows, rejects and the batch's message count.
Each output of batch ``n`` goes to its own ``batch=n`` folder written with
overwrite, so a batch replayed after a failure replaces its own earlier
attempt: across restarts every message is stored exactly once.  The
checkpoint records which input was consumed, so a restart resumes after
the last committed batch.  A bad message only becomes a reject row.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from granary.plans import messages as M
from granary.session import list_dir, path_exists, read_text_file, write_text_file

log = logging.getLogger(__name__)

OUTPUTS = ("rows", "samples", "rejects", "stats")


def _write_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Parse the batch once (persisted), then write its four outputs."""
    classified = M.classify(batch).persist()
    try:
        M.consumer_rows(classified, classified=True).write.mode("overwrite").parquet(
            f"{out}/rows/batch={batch_id}")
        M.explode_samples(classified, classified=True).write.mode("overwrite").parquet(
            f"{out}/samples/batch={batch_id}")
        M.malformed(classified, classified=True).write.mode("overwrite").parquet(
            f"{out}/rejects/batch={batch_id}")
        n = classified.count()
        stats = batch.sparkSession.createDataFrame(
            [(batch_id, n, time.time())], "batch_id bigint, messages bigint, written_at double")
        stats.write.mode("overwrite").parquet(f"{out}/stats/batch={batch_id}")
    finally:
        classified.unpersist()


def running_stats(spark: SparkSession, out: str, now: float | None = None) -> DataFrame:
    """One row: messages consumed so far, seconds since the first start, rate."""
    start = float(read_text_file(spark, f"{out}/started_at"))
    elapsed = max((now if now is not None else time.time()) - start, 1e-9)
    counted = _read_output(spark, out, "stats")
    total = counted.agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("m")).first()["m"] \
        if counted is not None else 0
    return spark.createDataFrame([(int(total), elapsed, int(total) / elapsed)],
                                 "messages bigint, elapsed_seconds double, per_second double")


def _read_output(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    folder = f"{out}/{name}"
    if not any(n.startswith("batch=") for n in list_dir(spark, folder)):
        return None
    return spark.read.parquet(folder).drop("batch")


def read_output(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """The stored rows of one output (``rows``, ``samples``, ``rejects``, ``stats``)."""
    return _read_output(spark, out, name)


class ProgressReporter(StreamingQueryListener):
    """Logs the running message count and rate every ``interval`` seconds.

    Spark sends progress events after every trigger and, while the stream is
    idle, at a fixed pace, so reports keep coming when no message arrives.
    ``base`` carries the count stored before a restart; ``started`` is the
    first start's wall-clock time.
    """

    def __init__(self, base: int, started: float, interval: float = 60.0):
        self.base, self.started, self.interval = base, started, interval
        self.seen = 0
        self.last_report = time.time()
        self.query_id = None

    def running(self) -> tuple[int, float]:
        total = self.base + self.seen
        return total, total / max(time.time() - self.started, 1e-9)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if self.query_id is not None and str(progress.id) != self.query_id:
            return
        self.seen += int(progress.numInputRows or 0)
        if time.time() - self.last_report >= self.interval:
            self.last_report = time.time()
            total, rate = self.running()
            log.info("consumed %d messages, %.2f per second", total, rate)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def run_consumer(source: DataFrame, out: str, checkpoint: str, *, available_now: bool = False,
                 report_seconds: int = 60, timeout: float | None = None) -> None:
    """Consume ``source`` (a streaming message DataFrame) into ``out``.

    With ``available_now`` the query drains what is there and stops (a
    catch-up run); otherwise it triggers every ``report_seconds``.  A
    :class:`ProgressReporter` logs the running count and rate every
    ``report_seconds`` from Spark's progress events, idle or not; count and
    elapsed time are logged again at shutdown.
    """
    spark = source.sparkSession
    if not path_exists(spark, f"{out}/started_at"):
        write_text_file(spark, f"{out}/started_at", repr(time.time()))
    before = running_stats(spark, out).first()
    started = float(read_text_file(spark, f"{out}/started_at"))
    reporter = ProgressReporter(int(before["messages"]), started, float(report_seconds))
    spark.streams.addListener(reporter)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, out)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{int(report_seconds)} seconds")
    query = writer.start()
    reporter.query_id = str(query.id)
    try:
        if timeout:
            query.awaitTermination(timeout)
        else:
            query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
        spark.streams.removeListener(reporter)
        stats = running_stats(spark, out).first()
        log.info("shutdown: %d messages in %.1f seconds", stats["messages"], stats["elapsed_seconds"])


def run_subscriber(source: DataFrame, out: str, checkpoint: str) -> None:
    """Store every message of ``source`` as it arrives (exactly once, file sink)."""
    query = (source.select("partition", "offset", "timestamp", "value")
             .writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
