"""The whole supervised job and model persistence checks.

``train_score_log`` runs split, split outputs, table reloads, training,
evaluation, test scoring, the prediction log and the run's summary
message, in that order.  The summary is published only after the log
commit; a publish failure is reported and never removes logged rows.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.classifier import MEASURES, accuracy, predict
from granary.plans import kernels as K
from granary.plans import messages as M
from granary.plans import products as P
from granary.session import fresh_path
from granary.sinks.tables import TableStore
from granary.streaming.topics import publish_to_folder

log = logging.getLogger(__name__)


def run_train_score_log(spark: SparkSession, kernels_df: DataFrame, work: str, topic: str,
                        publish=publish_to_folder) -> tuple[DataFrame, DataFrame, bool]:
    """Returns ``(logged rows with run_id, published envelope, published?)``."""
    run_id = uuid.uuid4().hex
    split = K.materialize_split(spark, kernels_df)
    K.write_split(split, f"{work}/split")
    store = TableStore(spark, f"{work}/db")
    K.reload_table(store, "train_data", split.filter(F.col("split") == "train"))
    K.reload_table(store, "test_data", split.filter(F.col("split") == "test"))
    model = K.train_and_store(spark, split.filter(F.col("split") == "train").drop("split"),
                              f"{work}/model")
    test = split.filter(F.col("split") == "test").drop("split")
    scored_path = f"{work}/scored"
    predict(model, test).select(K.KEY, *MEASURES, K.LABEL, "prediction").write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    acc = accuracy(scored).first()
    log.info("run %s: held-out accuracy %.4f", run_id, acc["accuracy"])
    K.log_predictions(store, scored, "prediction")
    logged = scored.select(F.lit(run_id).alias("run_id"), K.KEY, *MEASURES,
                           F.col("prediction").cast("int").alias("result"))
    env = M.envelopes(scored.withColumn("run", F.lit(0)).withColumnRenamed("prediction", "target"),
                      run="run", order=K.KEY, target="target")
    published = True
    try:
        publish(M.envelope_json(env).select("value"), topic, M.TOPIC)
    except Exception as exc:
        published = False
        log.error("publishing the summary of run %s failed: %s", run_id, exc)
    return logged, env, published


def train_score_log(spark: SparkSession, root: str) -> DataFrame:
    """The whole supervised job over the kernels; returns the logged predictions."""
    work = fresh_path(spark, "train-score-log")
    logged, _, _ = run_train_score_log(spark, K.kernels(spark, root), work, f"{work}/topic")
    return logged


def model_save_load(spark: SparkSession, root: str) -> DataFrame:
    """Both models saved over older ones, reloaded, and scored before and after."""
    clustering = P.clustering_model_round_trip(P.products(spark, root),
                                               fresh_path(spark, "models", "clustering"),
                                               P.clustering_model(spark, root))
    classifier = K.classifier_round_trip(spark, root, fresh_path(spark, "models", "classifier"))
    return clustering.unionByName(classifier)
