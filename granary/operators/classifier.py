"""Multiclass boosted-tree classifier of kernel variety, as one MLlib pipeline.

``GBTClassifier`` is binary, so classes are learnt one-vs-rest.  The fitted
``PipelineModel`` holds everything needed to score raw rows: mean fills for
NULL measures, the vector assembly, the label index, the per-class boosted
trees and the mapping back to the original label values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import Imputer, IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The seven kernel measures under their table names, in table order.
MEASURES = ["area", "perimeter", "compactness", "kernel_length", "kernel_width",
            "asymmetry_coeff", "kernel_groove"]


@dataclass(frozen=True)
class BoostingSettings:
    max_iter: int
    max_depth: int
    step_size: float
    seed: int


# The full training settings of the classification job: 1000 rounds, depth 5,
# learning rate 0.01, seed 42.
FULL_SETTINGS = BoostingSettings(max_iter=1000, max_depth=5, step_size=0.01, seed=42)
# The same trees with fewer rounds, for interactive jobs.  Spark weighs the
# first tree fully and later ones by the learning rate, so a handful of
# rounds already gives the depth-5 trees' accuracy.
QUICK_SETTINGS = BoostingSettings(max_iter=8, max_depth=5, step_size=0.01, seed=42)


def fit_classifier(train: DataFrame, label_col: str = "variety", features=MEASURES,
                   settings: BoostingSettings = QUICK_SETTINGS,
                   prediction_col: str = "prediction") -> PipelineModel:
    """Fit fills, assembly, label index and one-vs-rest boosted trees.

    The narrow training input (measures and label) is persisted for the
    boosting rounds and released afterwards.
    """
    filled = [f"__fill_{c}" for c in features]
    imputer = Imputer(inputCols=list(features), outputCols=filled, strategy="mean").fit(train)
    assembler = VectorAssembler(inputCols=filled, outputCol="__features")
    indexer = StringIndexer(inputCol=label_col, outputCol="__label",
                            stringOrderType="alphabetAsc").fit(train)
    prepared = assembler.transform(indexer.transform(imputer.transform(train))) \
        .select("__features", "__label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gbt = GBTClassifier(maxIter=settings.max_iter, maxDepth=settings.max_depth,
                            stepSize=settings.step_size, seed=settings.seed,
                            checkpointInterval=10)
        ovr = OneVsRest(classifier=gbt, featuresCol="__features", labelCol="__label",
                        predictionCol="__index",
                        parallelism=min(4, len(indexer.labelsArray[0]))).fit(prepared)
    finally:
        prepared.unpersist()
    back = IndexToString(inputCol="__index", outputCol="__label_text",
                         labels=list(indexer.labelsArray[0]))
    label_type = train.schema[label_col].dataType.simpleString()
    drop_helpers = ", ".join(f"`{c}`" for c in filled)
    tidy = SQLTransformer(statement=(
        f"SELECT * EXCEPT ({drop_helpers}, __features, rawPrediction, __index, __label_text), "
        f"CAST(__label_text AS {label_type}) AS `{prediction_col}` FROM __THIS__"))
    return PipelineModel(stages=[imputer, assembler, ovr, back, tidy])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the predicted label, in the original label values, to every row."""
    return model.transform(rows)


def accuracy(scored: DataFrame, label_col: str = "variety",
             prediction_col: str = "prediction") -> DataFrame:
    """One row: rows, correct predictions, and their share."""
    correct = F.count_if(F.col(prediction_col) == F.col(label_col))
    return scored.agg(F.count(F.lit(1)).alias("rows"), correct.alias("correct")) \
        .withColumn("accuracy", F.col("correct") / F.col("rows"))
