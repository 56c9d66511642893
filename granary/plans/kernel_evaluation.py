"""Judging the kernel classifier: honest predictions, drift of requests, retraining and choice of settings."""

from __future__ import annotations

import logging
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.operators.classifier import MEASURES, QUICK_SETTINGS, BoostingSettings, accuracy, fit_classifier, predict
from granary.operators.drift import drift, long_measures
from granary.operators.folds import grouped_folds
from granary.plans import kernels as K
from granary.plans import requests as R
from granary.session import fresh_path, work_path
from granary.sinks.models import load_model, save_model, serve_model, served_path

log = logging.getLogger(__name__)


# ----------------------------------------------------------- cross-validation

def predict_across_folds(folded: DataFrame, settings: BoostingSettings = QUICK_SETTINGS, parallel: int = 3) -> DataFrame:
    """Each row of a table with ``fold`` predicted by a classifier that learnt from the other folds."""
    numbers = [row["fold"] for row in folded.select("fold").distinct().orderBy("fold").collect()]

    def held_out(fold: int) -> DataFrame:
        model = fit_classifier(folded.filter(F.col("fold") != fold).drop("fold"), K.LABEL, MEASURES, settings)
        return predict(model, folded.filter(F.col("fold") == fold))

    with ThreadPool(parallel) as pool:
        parts = pool.map(inheritable_thread_target(folded.sparkSession)(held_out), numbers)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fold_accuracy(predicted: DataFrame) -> DataFrame:
    """Rows and share of right predictions per fold."""
    return predicted.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), F.avg(
        (F.col(K.LABEL) == F.col("prediction")).cast("double")).alias("accuracy")).orderBy("fold")


def confusion(predicted: DataFrame) -> DataFrame:
    """Rows per variety (down) and prediction (across)."""
    return predicted.groupBy(K.LABEL).pivot("prediction").count().na.fill(0).orderBy(K.LABEL)


def precision_and_recall(predicted: DataFrame) -> DataFrame:
    """Per variety: the share of its predictions that are right, and of its rows that are found."""
    right = (F.col(K.LABEL) == F.col("prediction")).cast("int").alias("right")
    sides = F.inline(F.array(
        F.struct(F.col(K.LABEL).alias("label"), F.lit(1).alias("is"), F.lit(0).alias("said"), right),
        F.struct(F.col("prediction").alias("label"), F.lit(0).alias("is"), F.lit(1).alias("said"), right)))
    share = lambda side: F.try_divide(F.sum(F.col("right") * F.col(side)), F.sum(side))
    return predicted.select(sides).groupBy(F.col("label").alias(K.LABEL)).agg(
        share("said").alias("precision"), share("is").alias("recall")).orderBy(K.LABEL)


def cross_validated_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled kernel with the variety that a classifier predicts without having seen it."""
    path = fresh_path(spark, "folds")
    grouped_folds(K.kernels(spark, root), K.LABEL, MEASURES).write.parquet(f"{path}/rows")
    (predict_across_folds(spark.read.parquet(f"{path}/rows"))
     .select(K.KEY, "fold", K.LABEL, F.col("prediction").cast("int").alias("prediction")).write.parquet(f"{path}/predicted"))
    predicted = spark.read.parquet(f"{path}/predicted")
    for report in (fold_accuracy, confusion, precision_and_recall):
        log.info("%s: %s", report.__name__, [row.asDict() for row in report(predicted).collect()])
    return predicted


# ---------------------------------------------------------------------- drift

def request_drift(requests: DataFrame, kernels: DataFrame) -> DataFrame:
    """Drift of the measures in valid requests from ``kernels``, by month of receipt (UTC)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    valid = R.validate(requests).withColumn("month", F.date_format(day, "yyyy-MM"))
    path = fresh_path(requests.sparkSession, "request-records")
    R.explode_records(valid, "month").write.parquet(path)
    records = requests.sparkSession.read.parquet(path)
    return drift(long_measures(kernels, MEASURES), long_measures(records, MEASURES, ["month"]), "month")


def request_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month and measure, how far the kernels sent for scoring are from the training data."""
    return request_drift(R.requests_table(spark, root), K.kernels(spark, root))


# ------------------------------------------------------------------ retraining

def labelled_records(requests: DataFrame) -> DataFrame:
    """The measures and variety of all records that valid requests label in full; equal bodies count once."""
    labels = J.as_array(J.member(F.col("__v"), "Type"))
    single = lambda e: F.get(J.as_array(e), 0)
    known = lambda e: (F.size(J.as_array(e)) == 1) & J.is_number(single(e)) & F.try_variant_get(single(e), "$", "double").isin(1.0, 2.0, 3.0)
    complete = (F.size(labels) == F.col("records")) & F.forall(labels, lambda e: F.coalesce(known(e), F.lit(False)))
    valid = (R.validate(requests).filter((F.col("status") == 200) & F.coalesce(complete, F.lit(False)))
             .select(F.sha2("body", 256).alias("digest"), "status", "__features",
                     F.transform(labels, lambda e: F.try_variant_get(single(e), "$", "int")).alias("labels")))
    # Variants cannot be compared, so equal bodies are reduced to one record by record.
    numbered = valid.select("digest", "labels", F.posexplode("__features").alias("__pos", "__rec"))
    rows = numbered.select("digest", "__pos", F.get("labels", F.col("__pos")).alias(K.LABEL), *R.record_measures())
    return rows.dropDuplicates(["digest", "__pos"]).select(*MEASURES, K.LABEL)


def challenge(spark: SparkSession, champion_path: str, train: DataFrame, more: DataFrame, test: DataFrame,
              service: str) -> DataFrame:
    """Train a challenger on ``train`` and ``more``; it takes over the service if it beats the champion on ``test``.

    The champion stays in service until a better model is stored completely.
    """
    serve_model(spark, service, champion_path)
    learnt = {"champion": train.count(), "challenger": train.count() + more.count()}
    challenger = fit_classifier(train.select(*MEASURES, K.LABEL).unionByName(more), K.LABEL, MEASURES)
    scores = {name: accuracy(predict(model, test)).first()
              for name, model in (("champion", load_model(champion_path)), ("challenger", challenger))}
    winner = "challenger" if scores["challenger"]["accuracy"] > scores["champion"]["accuracy"] else "champion"
    if winner == "challenger":
        path = fresh_path(spark, "models", "classifier")
        save_model(challenger, path)
        serve_model(spark, service, path)
    log.info("%s serves from %s", winner, served_path(spark, service))
    return spark.createDataFrame(
        [(name, learnt[name], s["rows"], float(s["accuracy"]), name == winner) for name, s in scores.items()],
        "model string, train_rows bigint, test_rows bigint, accuracy double, serving boolean")


def retrain_with_request_labels(spark: SparkSession, root: str) -> DataFrame:
    """The stored classifier against one that also learnt from the labels clients sent."""
    champion = K.stored_classifier(spark, root)
    split = K.materialize_split(spark, K.kernels(spark, root))
    path = fresh_path(spark, "request-labels")
    labelled_records(R.requests_table(spark, root)).write.parquet(path)
    side = lambda name: split.filter(F.col("split") == name).drop("split")
    return challenge(spark, champion, side("train"), spark.read.parquet(path), side("test"),
                     fresh_path(spark, "service", "classifier"))


# ------------------------------------------------------------ choice of settings

DEPTHS = (3, 5, 7)
RATES = (0.01, 0.1, 0.3)
SEARCH_ROUNDS = 8


def search_settings(train: DataFrame, test: DataFrame, model_path: str, depths=DEPTHS, rates=RATES,
                    rounds: int = SEARCH_ROUNDS, parallel: int = 3) -> DataFrame:
    """Compare tree depths and learning rates on a fifth of ``train``, and store the best classifier.

    The best one, with the smaller depth and then rate of equals, learns again
    from all of ``train`` and is judged on ``test``, which plays no part in the choice.
    """
    spark = train.sparkSession
    split = K.materialize_split(spark, train)
    learn, validate = (split.filter(F.col("split") == side).drop("split") for side in ("train", "test"))
    tried = [BoostingSettings(rounds, depth, rate, K.SEED) for depth in depths for rate in rates]

    def judge(settings: BoostingSettings) -> float:
        return float(accuracy(predict(fit_classifier(learn, K.LABEL, MEASURES, settings), validate)).first()["accuracy"])

    with ThreadPool(parallel) as pool:
        scores = dict(zip(tried, pool.map(inheritable_thread_target(spark)(judge), tried)))
    best = min(tried, key=lambda s: (-scores[s], s.max_depth, s.step_size))
    final = K.train_and_store(spark, train, model_path, best)
    tested = float(accuracy(predict(final, test)).first()["accuracy"])
    for s in tried:
        if s == best or (s.max_depth, s.step_size) == (QUICK_SETTINGS.max_depth, QUICK_SETTINGS.step_size):
            log.info("%s settings %s: validation accuracy %.4f", "chosen" if s == best else "configured", s, scores[s])
    return spark.createDataFrame(
        [(s.max_depth, s.step_size, rounds, scores[s], s == best, tested if s == best else None) for s in tried],
        "depth int, learning_rate double, rounds int, validation_accuracy double, chosen boolean, test_accuracy double")


def classifier_settings_search(spark: SparkSession, root: str) -> DataFrame:
    """Which tree depth and learning rate predict the kernel variety best."""
    split = K.materialize_split(spark, K.kernels(spark, root))
    side = lambda name: split.filter(F.col("split") == name).drop("split")
    return search_settings(side("train"), side("test"), work_path(spark, "models", "tuned-classifier"))
