"""Streaming jobs: restart from a checkpoint adds no duplicates; same answers as batch."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from granary.operators.classifier import BoostingSettings, fit_classifier
from granary.plans import kernels as K
from granary.plans import requests as R
from granary.streaming import consumer, scoring
from granary.streaming.topics import folder_stream, publish_to_folder


def test_request_stream_matches_batch_service(spark, small_root, tmp_path):
    model = fit_classifier(K.kernels(spark, small_root), settings=BoostingSettings(2, 3, 0.1, 42))
    requests = R.requests_table(spark, small_root)
    topic, out, ckpt = (str(tmp_path / n) for n in ("topic", "out", "ckpt"))
    requests.filter(F.col("request_id") < 20).write.parquet(topic)
    scoring.run_scoring_stream(model, folder_stream(spark, topic, requests.schema, 1), out, ckpt)
    requests.filter(F.col("request_id") >= 20).write.mode("append").parquet(topic)
    scoring.run_scoring_stream(model, folder_stream(spark, topic, requests.schema, 1), out, ckpt)
    streamed = sorted(map(tuple, scoring.read_answers(spark, out).select(
        "request_id", "status", "predictions", "error").collect()))
    batch = sorted(map(tuple, R.answer(model, requests).collect()))
    assert streamed == batch


def test_publish_then_read_back(spark, tmp_path):
    topic = str(tmp_path / "topic")
    msgs = spark.createDataFrame([(json.dumps({"num_predictions": i}),) for i in range(3)], "value string")
    publish_to_folder(msgs, topic, "prediction-logs")
    publish_to_folder(msgs.limit(1), topic, "prediction-logs")
    back = spark.read.parquet(topic)
    assert back.count() == 4 and back.select("offset").distinct().count() == 4
    assert back.filter(F.col("key").isNotNull()).count() == 0


def test_reporter_counts_progress_across_restarts(caplog):
    import logging
    from types import SimpleNamespace

    from granary.streaming.consumer import ProgressReporter

    reporter = ProgressReporter(base=10, started=0.0, interval=0.0)
    reporter.query_id = "q1"
    with caplog.at_level(logging.INFO, logger="granary.streaming.consumer"):
        for n in (5, 0, 7):
            reporter.onQueryProgress(SimpleNamespace(progress=SimpleNamespace(id="q1", numInputRows=n)))
        reporter.onQueryProgress(SimpleNamespace(progress=SimpleNamespace(id="other", numInputRows=99)))
    assert reporter.running()[0] == 22
    assert sum("consumed" in m for m in caplog.messages) == 3
