"""Folds, drift and retraining against plain Python; requests and small tables are made up."""

from __future__ import annotations

import datetime
import json
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from granary.operators.classifier import MEASURES
from granary.operators.drift import quantile_edges
from granary.operators.folds import grouped_folds
from granary.plans import kernel_evaluation as E
from granary.plans.requests import RECORD_KEYS
from granary.session import fresh_path
from granary.sinks.models import serve_model, served_path


def test_cross_validated_predictions(spark, odd_root):
    rows = E.cross_validated_predictions(spark, odd_root).toPandas()
    table = spark.read.parquet(f"{odd_root}/seed_kernels.parquet").toPandas()
    assert len(rows) == len(table) and set(rows["fold"]) == {1, 2, 3, 4, 5}
    assert (rows["variety"] == rows["prediction"]).mean() >= 0.85
    overall = table["variety"].value_counts(normalize=True)
    for _, fold in rows.groupby("fold"):
        assert (fold["variety"].value_counts(normalize=True) - overall).abs().max() <= 0.05


def test_equal_rows_share_a_fold(spark):
    pick = random.Random(3)
    rows = [(i, pick.choice([None, 0.0, -0.0, 1.5, float(i % 40)]), pick.choice([None, 2.0]), i % 3) for i in range(600)]
    folded = grouped_folds(spark.createDataFrame(rows, "id long, a double, b double, y int"), "y", ["a", "b"]).collect()
    folds = defaultdict(set)
    for row in folded:
        folds[row["a"] and row["a"] + 0.0 or (0.0 if row["a"] is not None else None), row["b"]].add(row["fold"])
    assert len(folded) == 600 and all(len(f) == 1 for f in folds.values())


def test_reports(spark):
    rows = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (2, 2, 2), (2, 2, 2), (2, 1, 1)], "fold int, variety int, prediction int")
    assert [tuple(r) for r in E.fold_accuracy(rows).collect()] == [(1, 2, 0.5), (2, 3, 1.0)]
    assert [tuple(r) for r in E.confusion(rows).collect()] == [(1, 2, 1), (2, 0, 2)]
    assert [tuple(r) for r in E.precision_and_recall(rows).collect()] == [(1, 1.0, pytest.approx(2 / 3)), (2, pytest.approx(2 / 3), 1.0)]


def test_edges_are_exact(spark):
    pick = random.Random(6)
    values = {"a": [round(pick.gauss(0, 1), 1) for _ in range(997)], "b": [1.0] * 50 + [2.0] * 7, "c": [4.0]}
    table = spark.createDataFrame([(m, v) for m, vs in values.items() for v in vs], "measure string, value double")
    for row in quantile_edges(table).collect():
        own = sorted(values[row["measure"]])
        assert row["edges"] == [own[math.ceil(i * len(own) / 10) - 1] for i in range(1, 10)]


def body(records, labels=None, **more):
    return json.dumps({"features": [dict(zip(RECORD_KEYS, r)) for r in records]} | ({"Type": labels} if labels is not None else {}) | more)


REQUESTS = "request_id long, received_at timestamp, content_type string, body string"


def test_drift(spark):
    pick = random.Random(7)
    kernels = [[pick.gauss(10, 2) for _ in MEASURES] for _ in range(300)]
    sent = {"2024-05": [[pick.gauss(11, 2) for _ in MEASURES] for _ in range(80)], "2024-06": kernels[:40]}
    utc = datetime.timezone.utc
    requests = [(1, datetime.datetime(2024, 5, 1, tzinfo=utc), "application/json", body(sent["2024-05"])),
                (2, datetime.datetime(2024, 6, 30, 23, 59, 59, tzinfo=utc), "application/json", body(sent["2024-06"])),
                (3, datetime.datetime(2024, 7, 1, tzinfo=utc), "text/plain", body(kernels))]
    got = {(r["month"], r["measure"]): r for r in E.request_drift(
        spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(kernels + [[None] * 7], [f"{m}" for m in MEASURES])).collect()}
    assert got.keys() == {(month, m) for month in sent for m in MEASURES}
    for (month, measure), row in got.items():
        at = MEASURES.index(measure)
        base, now = sorted(k[at] for k in kernels), [r[at] for r in sent[month]]
        edges = [base[math.ceil(i * len(base) / 10) - 1] for i in range(1, 10)]
        share = lambda values: [max(Counter(sum(v > e for e in edges) for v in values)[b] / len(values), 0.0001) for b in range(10)]
        assert row["records"] == len(now)
        assert row["psi"] == pytest.approx(sum((q - p) * math.log(q / p) for q, p in zip(share(base), share(now))))
        assert row["mean_shift"] == pytest.approx((statistics.mean(now) - statistics.mean(base)) / statistics.stdev(base))


def test_only_complete_labels_count(spark):
    one, two = [1.0] * 7, [2.0] * 7
    bodies = [("application/json", body([one, two], [[1], [3]])), ("application/json", body([one, two], [[1], [3]])),
              ("text/plain", body([one], [[2]])), ("application/json", body([one], [[2]])), ("application/json", body([one], [[4]])),
              ("application/json", body([one, two], [[1]])), ("application/json", body([one], [["1"]])),
              ("application/json", body([one], [1])), ("application/json", body([one])), ("application/json", None)]
    table = spark.createDataFrame([(i, None, kind, text) for i, (kind, text) in enumerate(bodies)], REQUESTS)
    assert sorted((r["area"], r["variety"]) for r in E.labelled_records(table).collect()) == [(1.0, 1), (1.0, 2), (2.0, 3)]


def test_retraining(spark, mid_root):
    rows = {r["model"]: r for r in E.retrain_with_request_labels(spark, mid_root).collect()}
    champion, challenger = rows["champion"], rows["challenger"]
    assert champion["serving"] != challenger["serving"]
    assert challenger["serving"] == (challenger["accuracy"] > champion["accuracy"])
    assert min(champion["accuracy"], challenger["accuracy"]) >= 0.85
    assert challenger["train_rows"] > champion["train_rows"] and champion["test_rows"] == challenger["test_rows"]


def test_service_names_its_model(spark):
    service = fresh_path(spark, "service")
    serve_model(spark, service, "first")
    serve_model(spark, service, "second")
    assert served_path(spark, service) == "second"
