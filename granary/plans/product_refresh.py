"""Refitting the product clusters after the table has changed, without renaming lasting clusters."""

from __future__ import annotations

import datetime
import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.kmeans import DEFAULT_K
from granary.plans import products as P
from granary.session import fresh_path, work_path
from granary.sinks.models import save_model

log = logging.getLogger(__name__)

AS_OF = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def best_renumbering(shared: dict[tuple[int, int], int], size: int = DEFAULT_K) -> list[int]:
    """The old number for each new cluster, one to one, so that most rows keep theirs.

    ``shared`` counts the rows by old and new number.  New clusters are placed
    one after another; the best result for each set of numbers used so far is
    kept, which is exact for any ``size`` that k-means jobs use.
    """
    best = {0: (0, [])}
    for new in range(size):
        following: dict[int, tuple[int, list[int]]] = {}
        for used, (kept, numbers) in best.items():
            for old in range(size):
                if not used >> old & 1:
                    option = (kept + shared.get((old, new), 0), [*numbers, old])
                    key = used | 1 << old
                    if key not in following or option[0] > following[key][0]:
                        following[key] = option
        best = following
    return best[(1 << size) - 1][1]


def renumbered(model: PipelineModel, numbers: list[int]) -> PipelineModel:
    """The pipeline with cluster ``i`` called ``numbers[i]``."""
    cases = " ".join(f"WHEN {new} THEN {old}" for new, old in enumerate(numbers))
    rename = SQLTransformer(statement=f"SELECT * EXCEPT (prediction), CASE prediction {cases} END AS prediction FROM __THIS__")
    return PipelineModel(stages=[*model.stages, rename])


def movements(result: DataFrame) -> DataFrame:
    """Per cluster id: rows that stayed, left for another cluster, joined from one, or are new."""
    moved = F.col("previous") != F.col("prediction")
    sides = F.inline(F.array(
        F.struct(F.col("prediction").alias("id"), F.when(F.col("previous").isNull(), "new").when(moved, "joined").otherwise("stayed").alias("what")),
        F.struct(F.col("previous").alias("id"), F.when(moved, "left").alias("what"))))
    return (result.select(sides).filter("what is not null").groupBy("id")
            .agg(*[F.count_if(F.col("what") == w).alias(w) for w in ("stayed", "left", "joined", "new")]).orderBy("id"))


def refresh_clusters(df: DataFrame, as_of: datetime.datetime, model_path: str) -> DataFrame:
    """``code, last_modified_t, previous, prediction``: clusters fitted on the rows before ``as_of``, and on all.

    The new clusters take over the numbers of the old ones whose rows they
    hold, and the stored model gives these numbers.  Without older rows
    ``previous`` is NULL.
    """
    spark = df.sparkSession
    older = df.filter(F.col("last_modified_t") < F.lit(as_of))
    new = P.fit_clustering(df)
    path = fresh_path(spark, "refresh")
    # Each row carries both results; the row's raw measures serve the two pipelines in turn.
    names = P.mart_of(new).candidates()
    raw = df.select("code", "last_modified_t", *[F.col(f"`{c}`") for c in names],
                    F.struct(*[F.col(f"`{c}`") for c in names]).alias("raw"))
    again = lambda scored, name: scored.select("code", "last_modified_t", "raw", *(["fresh"] if name == "previous" else []),
                                               F.col("prediction").cast("int").alias(name), "raw.*")
    scored = again(new.transform(raw), "fresh")
    if older.isEmpty():
        scored = scored.withColumn("previous", F.lit(None).cast("int"))
    else:
        old = P.fit_clustering(older)
        scored = again(old.transform(scored), "previous").withColumn(
            "previous", F.when(F.col("last_modified_t") < F.lit(as_of), F.col("previous")))
    scored.select("code", "last_modified_t", "previous", "fresh").write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.filter("previous is not null").groupBy("previous", "fresh").count().collect()
    numbers = best_renumbering({(r["previous"], r["fresh"]): r["count"] for r in counts})
    save_model(renumbered(new, numbers), model_path)
    mapping = F.array(*[F.lit(n) for n in numbers])
    result = stored.select("code", "last_modified_t", "previous", F.get(mapping, F.col("fresh")).alias("prediction"))
    for row in movements(result).collect():
        log.info("cluster %(id)s: %(stayed)d stayed, %(left)d left, %(joined)d joined, %(new)d new", row.asDict())
    return result


def clustering_refresh(spark: SparkSession, root: str, as_of: datetime.datetime = AS_OF) -> DataFrame:
    """Which products changed their cluster since ``as_of``."""
    return refresh_clusters(P.products(spark, root), as_of, work_path(spark, "models", "refreshed-clustering"))

