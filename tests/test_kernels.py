"""Split exactness, classifier laws and the prediction log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.operators.classifier import MEASURES, BoostingSettings, fit_classifier, predict
from granary.operators.split import split_sizes, stratified_split, split_quotas
from granary.plans import kernels as K
from granary.sinks.models import load_model, save_model
from granary.sinks.tables import TableStore


def test_quotas_largest_remainder():
    assert split_quotas({1: 66, 2: 68, 3: 65}, 0.2) == {1: 13, 2: 14, 3: 13}
    assert sum(split_quotas({1: 5, 2: 5, 3: 5}, 0.25).values()) == 4


def test_split_sizes_and_repeatability(spark, tmp_path):
    rows = [(i, 1) for i in range(66)] + [(100 + i, 2) for i in range(68)] + [(200 + i, 3) for i in range(65)]
    df = spark.createDataFrame(rows, "sample_id bigint, variety int")
    sizes = {r["variety"]: (r["train_rows"], r["test_rows"])
             for r in split_sizes(stratified_split(df, "variety", "sample_id"), "variety").collect()}
    assert sizes == {1: (53, 13), 2: (54, 14), 3: (52, 13)}
    a = {r["sample_id"]: r["split"] for r in stratified_split(df.repartition(1), "variety", "sample_id").collect()}
    b = {r["sample_id"]: r["split"] for r in stratified_split(df.repartition(7), "variety", "sample_id").collect()}
    assert a == b and len(a) == len(rows)


def test_split_on_table_matches_brute_force(spark, mid_root):
    import hashlib
    df = K.kernels(spark, mid_root)
    got = {r["sample_id"]: r["split"] for r in K.split_kernels(df).collect()}
    rows = [(r["sample_id"], r["variety"]) for r in df.select("sample_id", "variety").collect()]
    counts = {}
    for _, v in rows:
        counts[v] = counts.get(v, 0) + 1
    quotas = split_quotas(counts, 0.2)
    want = {}
    for v in counts:
        ids = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i, lab in rows if lab == v)
        for n, (_, i) in enumerate(ids):
            want[i] = "test" if n < quotas[v] else "train"
    assert got == want


@pytest.fixture(scope="module")
def small_model(spark, mid_root):
    df = K.kernels(spark, mid_root)
    split = K.split_kernels(df)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    return fit_classifier(train, settings=BoostingSettings(5, 5, 0.01, 42)), train, test


def test_classifier_laws(spark, small_model, tmp_path):
    model, train, test = small_model
    scored = predict(model, test).select("variety", "prediction").collect()
    labels = {r["variety"] for r in train.select("variety").distinct().collect()}
    assert {r["prediction"] for r in scored} <= labels
    acc = sum(r["variety"] == r["prediction"] for r in scored) / len(scored)
    largest = max(sum(r["variety"] == lab for r in scored) for lab in labels) / len(scored)
    assert acc >= 0.85 and acc > largest
    path = str(tmp_path / "clf")
    save_model(model, path)
    save_model(model, path)
    again = predict(load_model(path), test).select("sample_id", "prediction").collect()
    first = predict(model, test).select("sample_id", "prediction").collect()
    assert sorted(again) == sorted(first)


def test_null_measures_are_scored(spark, small_model):
    model, _, _ = small_model
    row = {c: None for c in MEASURES}
    df = spark.createDataFrame([dict(sample_id=1, **row)],
                               "sample_id bigint, " + ", ".join(f"{c} double" for c in MEASURES))
    assert predict(model, df).first()["prediction"] in (1, 2, 3)


def test_prediction_log_append_and_reload(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "db"))
    df = spark.createDataFrame([(1, *[1.0] * 7, 2), (2, *[2.0] * 7, 3)],
                               "sample_id bigint, " + ", ".join(f"{c} double" for c in MEASURES)
                               + ", variety int")
    K.log_predictions(store, df.withColumn("prediction", F.col("variety")))
    K.log_predictions(store, df.withColumn("prediction", F.col("variety")))
    logged = store.read("model_predictions").collect()
    assert len(logged) == 4 and len({r["id"] for r in logged}) == 4
    K.reload_table(store, "train_data", df)
    K.reload_table(store, "train_data", df.limit(1))
    assert store.read("train_data").count() == 1
