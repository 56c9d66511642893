"""K-means fitting helpers and nearest-centre assignment for given centres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Clustering settings of the product jobs: 11 clusters, seed 42, at most 20
# rounds, stop when centres move less than 1e-4.
DEFAULT_K = 11
DEFAULT_SEED = 42
DEFAULT_MAX_ITER = 20
DEFAULT_TOL = 1e-4


def kmeans_estimator(features_col: str = "features", prediction_col: str = "prediction",
                     k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                     max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL) -> KMeans:
    """Euclidean k-means with parallel k-means++ initialisation."""
    return KMeans(featuresCol=features_col, predictionCol=prediction_col, k=k, seed=seed,
                  maxIter=max_iter, tol=tol, distanceMeasure="euclidean")


def assign_nearest(df: DataFrame, columns: list[str], centres: list[tuple[int, list[float]]],
                   out_col: str = "cluster") -> DataFrame:
    """Add the id of the nearest given centre (squared Euclidean distance).

    The centres are literals, so the choice is one JVM expression per row:
    the minimum of ``(distance, id)`` structs, which sends ties to the
    smaller id.  Nothing is shuffled or broadcast.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    width = len(columns)
    options = []
    for cid, centre in centres:
        if len(centre) != width:
            raise ValueError(f"centre {cid} has {len(centre)} values for {width} columns")
        dist = None
        for c, v in zip(columns, centre):
            term = F.pow(F.col(f"`{c}`").cast("double") - F.lit(float(v)), 2)
            dist = term if dist is None else dist + term
        options.append(F.struct(dist.alias("d"), F.lit(int(cid)).alias("id")))
    best = F.array_min(F.array(*options))
    return df.withColumn(out_col, best["id"])


def cluster_sizes(predictions: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Rows per cluster id, ascending by id."""
    return (predictions.groupBy(prediction_col).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(prediction_col))
