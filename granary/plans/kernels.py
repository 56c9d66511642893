"""Wheat-kernel classification jobs over the ``seed_kernels`` table."""

from __future__ import annotations

import logging
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.names import normalize_column_names as rename_columns
from granary.operators.classifier import (MEASURES, QUICK_SETTINGS, BoostingSettings,
                                          accuracy, fit_classifier, predict)
from granary.operators.split import split_sizes, stratified_split
from granary.session import fresh_path, modified_at, path_exists
from granary.sinks.files import read_csv_text, write_csv
from granary.sinks.models import load_model, save_model
from granary.sinks.tables import TableStore, with_serial_id
from granary.sources.tables import read_table

log = logging.getLogger(__name__)

SEED_KERNELS = "seed_kernels"
KEY = "sample_id"
LABEL = "variety"
TEST_SIZE = 0.2
SEED = 42


def kernels(spark: SparkSession, root: str) -> DataFrame:
    """The labelled kernel measurements table."""
    return read_table(spark, root, SEED_KERNELS)


# ---------------------------------------------------------------- columns

def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Database names: lower case, dots and hyphens to underscores, label to target."""
    return rename_columns(kernels(spark, root), {LABEL: "target"})


def feature_label_split(spark: SparkSession, root: str) -> DataFrame:
    """The feature and label tables sharing the key, stacked with a side marker."""
    df = kernels(spark, root)
    features, labels = split_features_labels(df)
    return (features.select(F.lit("features").alias("side"), KEY,
                            F.array(*[F.col(c) for c in MEASURES]).alias("measures"),
                            F.lit(None).cast("int").alias("label"))
            .unionByName(labels.select(F.lit("label").alias("side"), KEY,
                                       F.lit(None).cast("array<double>").alias("measures"),
                                       F.col(LABEL).alias("label"))))


def split_features_labels(df: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """The last column is the label, the others (but the key) are features."""
    label = df.columns[-1]
    features = [c for c in df.columns[:-1] if c != key]
    return df.select(key, *features), df.select(key, label)


def attach_by_key(features: DataFrame, labels: DataFrame, key: str = KEY,
                  label: str = LABEL, name: str = "target") -> DataFrame:
    """Each feature row with the label of the same key (NULL when none)."""
    return features.join(labels.select(key, F.col(label).alias(name)), key, "left")


def attach_by_key_query(spark: SparkSession, root: str) -> DataFrame:
    """Kernel features split from their labels, then joined back by key as target."""
    features, labels = split_features_labels(kernels(spark, root))
    return attach_by_key(features, labels)


# ------------------------------------------------------------------ split

def split_kernels(df: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """The kernels with ``split`` ('train' or 'test'): exact per-label test counts, seeded."""
    return stratified_split(df, LABEL, KEY, test_size, seed)


def stratified_split_query(spark: SparkSession, root: str) -> DataFrame:
    """Train and test rows per label of the seeded, exact split."""
    return split_sizes(split_kernels(kernels(spark, root)), LABEL)


SPLIT_OUTPUTS = ("X_train", "y_train", "X_test", "y_test")


def write_split(split: DataFrame, folder: str) -> dict[str, str]:
    """Write train and test features and labels as four CSV folders, keyed by id."""
    paths = {}
    for side in ("train", "test"):
        part = split.filter(F.col("split") == side)
        paths[f"X_{side}"] = f"{folder}/X_{side}"
        paths[f"y_{side}"] = f"{folder}/y_{side}"
        write_csv(part.select(KEY, *MEASURES), paths[f"X_{side}"])
        write_csv(part.select(KEY, LABEL), paths[f"y_{side}"])
    return paths


def table_schema() -> T.StructType:
    """``train_data`` / ``test_data``: serial id, measures, target."""
    return T.StructType([T.StructField("id", T.LongType())]
                        + [T.StructField(c, T.DoubleType()) for c in MEASURES]
                        + [T.StructField("target", T.IntegerType())])


def prediction_log_schema() -> T.StructType:
    """``model_predictions``: serial id, measures, predicted class as result."""
    return T.StructType([T.StructField("id", T.LongType())]
                        + [T.StructField(c, T.DoubleType()) for c in MEASURES]
                        + [T.StructField("result", T.IntegerType())])


def reload_table(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Replace a split table's contents in one commit (created if absent)."""
    store.create_if_absent(name, table_schema())
    rows = rows.select(*MEASURES, F.col(LABEL).alias("target"))
    store.replace(name, with_serial_id(rows, 0))
    return store.read(name)


def materialize_split(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute the split once and keep it as a written table.

    Later steps (four CSV outputs, two table reloads, training) read the
    written table, so the hashing and bucket counts run once and a lost
    executor only costs a re-read, not a re-split.
    """
    path = fresh_path(spark, "split-table")
    split_kernels(df).write.parquet(path)
    return spark.read.parquet(path)


def seed_split_store(spark: SparkSession, root: str) -> DataFrame:
    """Split, write the four CSV outputs, and reload ``train_data`` and ``test_data``."""
    split = materialize_split(spark, kernels(spark, root))
    write_split(split, fresh_path(spark, "split"))
    store = TableStore(spark, fresh_path(spark, "kernels-db"))
    reload_table(store, "train_data", split.filter(F.col("split") == "train"))
    reload_table(store, "test_data", split.filter(F.col("split") == "test"))
    return split.select(KEY, LABEL, "split")


def split_sink(spark: SparkSession, root: str) -> DataFrame:
    """The four split outputs read back: which ids each holds."""
    split = materialize_split(spark, kernels(spark, root))
    paths = write_split(split, fresh_path(spark, "split"))
    parts = [read_csv_text(spark, paths[name]).select(
        F.lit(name).alias("output"), F.col(KEY).cast("long").alias(KEY)) for name in SPLIT_OUTPUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_reload(spark: SparkSession, root: str) -> DataFrame:
    """``train_data`` after reloading it with the train rows over older contents."""
    split = materialize_split(spark, kernels(spark, root))
    store = TableStore(spark, fresh_path(spark, "kernels-db"))
    reload_table(store, "train_data", split.filter(F.col("split") == "test"))
    return reload_table(store, "train_data", split.filter(F.col("split") == "train"))


# --------------------------------------------------------------- training

_MODEL_CACHE: dict[tuple, str] = {}


def _cache_key(spark: SparkSession, root: str) -> tuple:
    table = f"{root.rstrip('/')}/{SEED_KERNELS}.parquet"
    return id(spark), table, modified_at(spark, table)


def train_and_store(spark: SparkSession, train: DataFrame, path: str,
                    settings: BoostingSettings = QUICK_SETTINGS) -> PipelineModel:
    """Fit the classifier on ``train`` and save it over any model at ``path``."""
    t0 = time.time()
    model = fit_classifier(train, LABEL, MEASURES, settings)
    save_model(model, path)
    log.info("classifier trained in %.2fs and saved to %s", time.time() - t0, path)
    return model


def stored_classifier(spark: SparkSession, root: str) -> str:
    """Path of the classifier trained on the train split of ``root``'s kernels.

    Training happens once per session and version of the table; later calls
    load the stored model.
    """
    key = _cache_key(spark, root)
    path = _MODEL_CACHE.get(key)
    if path and path_exists(spark, path):
        return path
    path = fresh_path(spark, "models", "classifier")
    split = materialize_split(spark, kernels(spark, root))
    train_and_store(spark, split.filter(F.col("split") == "train").drop("split"), path)
    _MODEL_CACHE[key] = path
    return path


def boosted_classifier_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit on every labelled row and score the training rows."""
    df = kernels(spark, root).filter(F.col(LABEL).isNotNull())
    model = fit_classifier(df, LABEL, MEASURES)
    return predict(model, df).select(KEY, "prediction")


def seed_classifier_train(spark: SparkSession, root: str) -> DataFrame:
    """Train on the split's train side, store the model, report held-out accuracy."""
    split = materialize_split(spark, kernels(spark, root))
    path = fresh_path(spark, "models", "classifier")
    model = train_and_store(spark, split.filter(F.col("split") == "train").drop("split"), path)
    _MODEL_CACHE[_cache_key(spark, root)] = path
    scored = accuracy(predict(model, split.filter(F.col("split") == "test"))).first()
    train_rows = split.filter(F.col("split") == "train").count()
    log.info("held-out accuracy %.4f on %d rows", scored["accuracy"], scored["rows"])
    return spark.createDataFrame(
        [(train_rows, scored["rows"], float(scored["accuracy"]))],
        "train_rows bigint, test_rows bigint, accuracy double")


def batch_predict(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored classifier and add the predicted variety to every row."""
    model = load_model(stored_classifier(spark, root))
    df = kernels(spark, root)
    return predict(model, df.drop(LABEL)).select(KEY, *MEASURES, "prediction")


def log_predictions(store: TableStore, scored: DataFrame, result_col: str = "prediction") -> None:
    """Append features and predicted class to ``model_predictions`` in one commit."""
    store.create_if_absent("model_predictions", prediction_log_schema())
    rows = scored.select(*MEASURES, F.col(result_col).cast("int").alias("result"))
    store.append_with_ids("model_predictions", rows)


def seed_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the test split with the stored model and log the predictions."""
    model = load_model(stored_classifier(spark, root))
    test = split_kernels(kernels(spark, root)).filter(F.col("split") == "test")
    scored = predict(model, test.drop(LABEL, "split")).select(
        KEY, *MEASURES, F.col("prediction").alias("result"))
    store = TableStore(spark, fresh_path(spark, "kernels-db"))
    log_predictions(store, scored, "result")
    return scored


def classifier_round_trip(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Classifier predictions before saving (over an older model) and after reloading.

    The model is the session's stored classifier (trained on the train split
    once); it is saved at ``path`` over an older, different model and loaded
    back from disk.
    """
    model = load_model(stored_classifier(spark, root))
    # An older, different model (the fill stage alone) sits at the path first.
    save_model(PipelineModel(stages=[model.stages[0]]), path)
    save_model(model, path)
    reloaded = load_model(path, reuse=False)
    rows = kernels(spark, root).drop(LABEL)
    first = predict(model, rows).withColumnRenamed("prediction", "__before")
    second = predict(reloaded, first)
    return second.select(F.lit("classifier").alias("model"),
                         F.col(KEY).cast("string").alias("row_key"),
                         F.col("__before").cast("double").alias("before"),
                         F.col("prediction").cast("double").alias("after"))
