"""Food-product jobs: profiling queries, the data mart and k-means clustering.

Every function taking ``(spark, root)`` reads the ``food_products`` table
stored under ``root`` and returns a DataFrame; the rest are building blocks
that take DataFrames.
"""

from __future__ import annotations

import logging
import time

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.names import configured_columns
from granary.functions.numbers import prediction_to_float
from granary.operators import impute, profiling, scaling
from granary.operators.datamart import ProductDataMart, ProductDataMartModel
from granary.operators.kmeans import assign_nearest, cluster_sizes, kmeans_estimator
from granary.session import fresh_path, modified_at, work_path
from granary.sinks.models import load_model, save_model
from granary.sinks.tables import TableStore
from granary.sources.tables import read_table

log = logging.getLogger(__name__)

PRODUCTS = "food_products"
KEYS = ("code",)
# The nine nutrient measures of the products table, in table order.
NINE_MEASURES = [
    "energy_kcal_100g", "energy_100g", "fat_100g", "saturated_fat_100g",
    "carbohydrates_100g", "sugars_100g", "proteins_100g", "salt_100g", "sodium_100g",
]
# Thresholds the deployed clustering jobs use (missing below 30%, unique at
# least 0.1%); the profiling reports default to 0.3 for both.
JOB_MAX_MISSING = 0.3
JOB_MIN_UNIQUE = 0.001
VIEW_NAME = "food_products_processed"
DEFAULT_CONFIGURED = "sugars_100g fat_100g  proteins_100g fat_100g prediction"


def products(spark: SparkSession, root: str) -> DataFrame:
    """The food products table."""
    return read_table(spark, root, PRODUCTS)


# --------------------------------------------------------------- profiling

def numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Only the numeric columns of the products table, in table order."""
    return profiling.select_numeric(products(spark, root))


def missing_rows(spark: SparkSession, root: str, column: str = "salt_100g") -> DataFrame:
    """Product rows whose ``column`` is NULL or NaN."""
    return profiling.missing_rows(products(spark, root), column, KEYS)


def missing_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric product column: rows NULL or NaN, all rows, and their share."""
    return profiling.missing_ratio(products(spark, root).drop(*KEYS))


def unique_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric product column: exact distinct values (NULL and NaN one each) over all rows."""
    return profiling.unique_ratio(products(spark, root).drop(*KEYS))


def unique_ratio_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric product column: a sketch estimate of distinct values, exact when small."""
    return profiling.unique_ratio_approx(products(spark, root).drop(*KEYS))


def column_verdict_report(spark: SparkSession, root: str, max_missing: float = 0.3,
                          min_unique: float = 0.3) -> DataFrame:
    """Per numeric product column: ratios, whether it passes the rules, and the failed rules."""
    return profiling.verdict_report(products(spark, root).drop(*KEYS), max_missing, min_unique)


def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product column, text included: type, distinct non-NULL values, non-NULL rows."""
    return profiling.column_stats(products(spark, root))


def column_means(spark: SparkSession, root: str) -> DataFrame:
    """One row: the mean of each numeric product column, ignoring NULL."""
    return profiling.column_means(products(spark, root))


def quality_column_filter(spark: SparkSession, root: str, max_missing: float = 0.3,
                          min_unique: float = 0.3) -> DataFrame:
    """The numeric product columns that pass the missing and unique rules, with their place."""
    return profiling.kept_columns(products(spark, root), max_missing, min_unique, KEYS)


def select_configured_columns(spark: SparkSession, root: str,
                              names: str = DEFAULT_CONFIGURED) -> DataFrame:
    """``code`` plus a configured, space-separated column list (sorted, de-duplicated)."""
    df = products(spark, root)
    chosen = configured_columns(names, available=df.columns, skip=("prediction",))
    return df.select("code", *[F.col(f"`{c}`") for c in chosen])


# -------------------------------------------------------------- imputation

def impute_global_mean(spark: SparkSession, root: str) -> DataFrame:
    """Product measures as doubles with NULLs filled by the whole-table mean."""
    return impute.impute_global_mean(products(spark, root), KEYS)


def impute_mean_typed(spark: SparkSession, root: str) -> DataFrame:
    """Product measures with NULL and NaN filled by the mean, each in its own type."""
    return impute.impute_mean_typed(products(spark, root), KEYS)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """The nine measures, mean-filled in their own type, then standardised."""
    filled = impute.impute_mean_typed(products(spark, root).select(*KEYS, *NINE_MEASURES), KEYS)
    return scaling.standard_scale(filled, NINE_MEASURES, KEYS)


# --------------------------------------------------------------- data mart

def fit_data_mart(df: DataFrame, max_missing: float = JOB_MAX_MISSING,
                  min_unique: float = JOB_MIN_UNIQUE, features_col: str = "") -> ProductDataMartModel:
    """Fit the data mart's column choice and fill values on ``df``."""
    mart = ProductDataMart(maxMissing=max_missing, minUnique=min_unique,
                           keyCols=list(KEYS), featuresCol=features_col)
    return mart.fit(df)


def publish_processed_view(model: ProductDataMartModel, df: DataFrame,
                           name: str = VIEW_NAME) -> DataFrame:
    """Publish code and the kept, cleaned columns as a temp view; read it back."""
    model.clean_kept(df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def product_data_mart(spark: SparkSession, root: str, max_missing: float = JOB_MAX_MISSING,
                      min_unique: float = JOB_MIN_UNIQUE) -> DataFrame:
    """Clean numeric products table: kept columns mean-filled, rejected ones NULL.

    Also publishes ``food_products_processed`` (code and kept columns).
    """
    df = products(spark, root)
    model = fit_data_mart(df, max_missing, min_unique)
    publish_processed_view(model, df)
    return model.transform(df).select("code", *[F.col(f"`{c}`") for c in model.candidates()])


def processed_view(spark: SparkSession, root: str) -> DataFrame:
    """Read the published view by name, widened to the mart's full column list."""
    df = products(spark, root)
    model = fit_data_mart(df)
    view = publish_processed_view(model, df)
    kept = set(model.kept())
    return view.select("code", *[
        (F.col(f"`{c}`") if c in kept else F.lit(None).cast("double")).alias(c)
        for c in model.candidates()])


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """``code`` and the kept, cleaned columns packed into one array, in column order."""
    df = products(spark, root)
    model = fit_data_mart(df)
    clean = model.clean_kept(df)
    return clean.select("code", F.array(*[F.col(f"`{c}`") for c in model.kept()]).alias("features"))


# -------------------------------------------------------------- clustering

def fit_clustering(df: DataFrame, max_missing: float = JOB_MAX_MISSING,
                   min_unique: float = JOB_MIN_UNIQUE, k: int = 11, seed: int = 42,
                   max_iter: int = 20) -> PipelineModel:
    """Fit mart, scaler and k-means as one ``PipelineModel``.

    The mart's narrow output (code and one vector of kept values) is
    persisted once, so the scaler pass and every k-means round read it from
    memory or local disk instead of rescanning the source table.
    """
    t0 = time.time()
    mart = fit_data_mart(df, max_missing, min_unique, features_col="raw_features")
    narrow = mart.transform(df).select("raw_features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        t1 = time.time()
        scaler = StandardScaler(inputCol="raw_features", outputCol="features",
                                withMean=True, withStd=True).fit(narrow)
        scaled = scaler.transform(narrow).select("features").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            km = kmeans_estimator(k=k, seed=seed, max_iter=max_iter).fit(scaled)
        finally:
            scaled.unpersist()
        t2 = time.time()
    finally:
        narrow.unpersist()
    log.info("preprocessing took %.2fs, k-means training took %.2fs", t1 - t0, t2 - t1)
    return PipelineModel(stages=[mart, scaler, km])


_CLUSTERING: dict[tuple, str] = {}


def clustering_model(spark: SparkSession, root: str, max_missing: float = JOB_MAX_MISSING,
                     min_unique: float = JOB_MIN_UNIQUE) -> PipelineModel:
    """The clustering of ``root``'s products, fitted once per session and table version.

    The fitted pipeline is saved under the work folder; later queries over
    the same, unchanged table load it instead of fitting again.
    """
    table = f"{root.rstrip('/')}/{PRODUCTS}.parquet"
    key = (id(spark), table, modified_at(spark, table), max_missing, min_unique)
    path = _CLUSTERING.get(key)
    if path is None:
        model = fit_clustering(products(spark, root), max_missing, min_unique)
        path = fresh_path(spark, "models", "clustering")
        save_model(model, path)
        _CLUSTERING[key] = path
    return load_model(path)


def mart_of(model: PipelineModel) -> ProductDataMartModel:
    """The data-mart stage of a fitted clustering pipeline."""
    return model.stages[0]


def apply_clustering(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Stored shape: code, prediction as float, imputed unscaled candidates."""
    mart = mart_of(model)
    scored = model.transform(df)
    return scored.select("code", prediction_to_float(F.col("prediction")).alias("prediction"),
                         *[F.col(f"`{c}`") for c in mart.candidates()])


PREDICTS_TABLE = "predicts"
PRODUCTS_TABLE = "products"


def predicts_schema(candidates: list[str]) -> T.StructType:
    """The ``predicts`` table: code, prediction as float and the candidate columns."""
    return T.StructType([T.StructField("code", T.StringType()),
                         T.StructField("prediction", T.FloatType())]
                        + [T.StructField(c, T.DoubleType()) for c in candidates])


def run_clustering_job(spark: SparkSession, df: DataFrame, store: TableStore, model_path: str,
                       max_missing: float = JOB_MAX_MISSING, min_unique: float = JOB_MIN_UNIQUE):
    """The whole table clustering job.

    Cleans the products as the data mart does (publishing the view),
    standardises the kept columns, fits 11 clusters, appends the assignments
    to the ``predicts`` table, saves the whole fitted model over any older
    one and logs row counts and timings.  Returns ``(model, result)``.
    """
    t0 = time.time()
    model = fit_clustering(df, max_missing, min_unique)
    publish_processed_view(mart_of(model), df)
    result = apply_clustering(model, df)
    store.create_if_absent(PREDICTS_TABLE, predicts_schema(mart_of(model).candidates()))
    store.append(PREDICTS_TABLE, result)
    save_model(model, model_path)
    log.info("clustering job: %d input rows, %d predicts rows, %.2fs",
             df.count(), store.read(PREDICTS_TABLE).count(), time.time() - t0)
    return model, result


def _job_store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, work_path(spark, name, str(time.time_ns())))


def product_clustering_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole table clustering job; returns the stored rows of the run."""
    df = products(spark, root)
    store = _job_store(spark, "clustering-db")
    run_clustering_job(spark, df, store, work_path(spark, "models", "clustering"))
    return store.read(PREDICTS_TABLE)


def result_projection(spark: SparkSession, root: str) -> DataFrame:
    """The stored shape of a clustering run (same rows as the table job)."""
    return apply_clustering(clustering_model(spark, root), products(spark, root))


def result_limit(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Only ``n`` result rows of a clustering run, as the early variants stored."""
    return result_projection(spark, root).limit(n)


def cluster_sizes_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows per cluster id of the products clustering, ascending by id."""
    return cluster_sizes(apply_clustering(clustering_model(spark, root), products(spark, root)))


def clustering_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts after one run: rows per cluster beside products and predicts totals.

    The run appends to an empty ``predicts`` table; the products count is
    answered from the source table (Parquet footers), so the largest table
    is never copied just to be counted.
    """
    df = products(spark, root)
    store = _job_store(spark, "clustering-db")
    run_clustering_job(spark, df, store, work_path(spark, "models", "clustering"))
    predicts = store.read(PREDICTS_TABLE)
    per_cluster = predicts.groupBy("prediction").agg(F.count(F.lit(1)).alias("cluster_rows"))
    totals = [F.lit(read_table(spark, root, PRODUCTS, parallel=False).count()).alias("products_rows"),
              F.lit(predicts.count()).alias("predicts_rows")]
    return per_cluster.select("prediction", "cluster_rows", *totals).orderBy("prediction")


def jdbc_append(spark: SparkSession, root: str) -> DataFrame:
    """A clustering run's rows appended twice (a rerun) to an empty predicts table."""
    df = products(spark, root)
    store = _job_store(spark, "append-db")
    model = clustering_model(spark, root)
    result = apply_clustering(model, df)
    store.create_if_absent(PREDICTS_TABLE, predicts_schema(mart_of(model).candidates()))
    store.append(PREDICTS_TABLE, result)
    store.append(PREDICTS_TABLE, result)
    return store.read(PREDICTS_TABLE).select("code", "prediction")


def kmeans_fit(spark: SparkSession, root: str) -> DataFrame:
    """The fitted centres (standardised units) with the number of rows nearest each."""
    df = products(spark, root)
    model = clustering_model(spark, root)
    km = model.stages[2]
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(km.clusterCenters())]
    sizes = (model.transform(df).groupBy("prediction").agg(F.count(F.lit(1)).alias("size")))
    centre_df = spark.createDataFrame(centres, "cluster int, centre array<double>")
    return (centre_df.join(F.broadcast(sizes.withColumnRenamed("prediction", "cluster")),
                           "cluster", "left")
            .select("cluster", "centre", F.coalesce("size", F.lit(0)).cast("long").alias("size")))


def default_centres(k: int = 11, width: int = len(NINE_MEASURES)) -> list[tuple[int, list[float]]]:
    """Fixed centres spread along the diagonal: centre c has every value (c - 5) / 2."""
    return [(c, [(c - 5) / 2.0] * width) for c in range(k)]


def kmeans_assign(spark: SparkSession, root: str, centres=None) -> DataFrame:
    """Nearest given centre for each standardised product row (ties to the smaller id)."""
    scaled = standard_scale(spark, root)
    chosen = centres if centres is not None else default_centres()
    return assign_nearest(scaled, NINE_MEASURES, chosen, "cluster").select("code", "cluster")


def usable_columns_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Which numeric columns are usable, and how large are the 11 clusters they form."""
    return cluster_size_table(clustering_model(spark, root), products(spark, root))


def clustering_model_round_trip(df: DataFrame, path: str,
                                model: PipelineModel | None = None) -> DataFrame:
    """Predictions of the whole clustering model before saving and after reloading.

    The model (fitted on ``df`` unless given) is saved over an older one at
    ``path`` and loaded back.  Both
    predictions are computed in one pass over the same rows (the raw values
    ride along under temporary names), so rows are paired without a join.
    """
    model = model if model is not None else fit_clustering(df)
    # An older, different model (the cleaning stage alone) sits at the path first.
    save_model(PipelineModel(stages=[mart_of(model)]), path)
    save_model(model, path)
    reloaded = load_model(path, reuse=False)
    candidates = mart_of(model).candidates()
    raw = df.select("code", *[F.col(f"`{c}`").alias(f"__raw_{c}") for c in candidates],
                    *[F.col(f"`{c}`") for c in candidates])
    first = (model.transform(raw).withColumnRenamed("prediction", "__before")
             .select("code", "__before", *[F.col(f"__raw_{c}").alias(c) for c in candidates]))
    second = reloaded.transform(first)
    return second.select(F.lit("clustering").alias("model"), F.col("code").alias("row_key"),
                         F.col("__before").cast("double").alias("before"),
                         F.col("prediction").cast("double").alias("after"))


def run_file_clustering(spark: SparkSession, tsv_path: str, output: str, model_path: str,
                        max_missing: float = JOB_MAX_MISSING, min_unique: float = JOB_MIN_UNIQUE,
                        limit: int | None = None) -> DataFrame:
    """File variant of the clustering job.

    Reads the export as typed tab-separated text, nutrient fields as doubles
    with junk as NULL, keeps the usable numeric columns other than times, fills gaps with means in each column's own type (MLlib
    ``Imputer``), standardises, fits 11 clusters, and overwrites ``output``
    with ``code``, ``prediction`` and the filled, unscaled features as CSV.
    The whole fitted pipeline is saved to ``model_path``.  ``limit`` keeps
    only that many result rows, as the earliest job stored.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, VectorAssembler

    from granary.functions.names import normalize_column_names
    from granary.functions.numbers import to_double_or_null
    from granary.sinks.files import write_csv
    from granary.sources.files import read_tsv_inferred

    raw = normalize_column_names(read_tsv_inferred(spark, tsv_path, text_columns=("code",)))
    raw = raw.withColumns({c: to_double_or_null(F.col(c).cast("string")) for c in raw.columns if c.endswith("_100g")})
    times = tuple(c for c in raw.columns if c.endswith("_t"))
    verdicts = profiling.quality_filter(raw, max_missing, min_unique, exclude=(*KEYS, *times))
    kept = [v.column for v in verdicts if v.passed]
    if not kept:
        raise ValueError("no numeric column passes the quality rules")
    narrow = raw.select(*KEYS, *kept).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        filled = [f"__filled_{c}" for c in kept]
        pipeline = Pipeline(stages=[
            Imputer(inputCols=kept, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            kmeans_estimator(),
        ])
        model = pipeline.fit(narrow)
    finally:
        narrow.unpersist()
    save_model(model, model_path)
    scored = model.transform(raw.select(*KEYS, *kept))
    result = scored.select("code", F.col("prediction").cast("int").alias("prediction"),
                           *[F.col(f).alias(c) for f, c in zip(filled, kept)])
    if limit is not None:
        result = result.limit(limit)
    write_csv(result, output)
    return result


def latest_versions(df: DataFrame, key: str = "code", version: str = "last_modified_t") -> DataFrame:
    """One row per key: the record with the latest ``version``.

    A plain aggregation of ``max(struct(version, ...))``: partial maxima are
    taken map-side, so a key repeated a million times still sends one row
    per task.  Ties on ``version`` go to the larger remaining values, so the
    choice is deterministic; exact repeats collapse to one row.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version), *[F.col(f"`{c}`") for c in others])).alias("__best")
    return df.groupBy(key).agg(best).select(
        key, *[F.col(f"__best.`{c}`").alias(c) for c in [version] + others]).select(*df.columns)


def latest_product_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each product code once, as its most recently modified record."""
    return latest_versions(products(spark, root))


def cluster_size_table(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows per cluster id with the kept column list, ascending by id."""
    kept = ",".join(mart_of(model).kept())
    sizes = model.transform(df).groupBy("prediction").agg(F.count(F.lit(1)).alias("rows"))
    return sizes.select(F.col("prediction").cast("int").alias("cluster"), "rows",
                        F.lit(kept).alias("kept")).orderBy("cluster")


def clustering_on_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The clustering fitted on each code's latest record only, with its cluster sizes.

    Repeated codes with older measures would otherwise weigh twice in the
    profile, the means and the centres.
    """
    latest = latest_versions(products(spark, root))
    return cluster_size_table(fit_clustering(latest), latest)


def duplicate_report(df: DataFrame, key: str = "code", version: str = "last_modified_t") -> DataFrame:
    """Per key with more than one record: records, and the measures that changed.

    One aggregation keeps, per key, the count and the oldest and latest
    record (``min`` / ``max`` of a struct led by ``version``), combined
    map-side, so a key with many copies still sends one row per task.  A
    measure changed when the oldest and latest values differ (NULL and NaN
    compare equal to themselves).
    """
    measures = profiling.numeric_columns(df, (key,))
    record = F.struct(F.col(version), *[F.col(f"`{c}`") for c in measures])
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("records"),
                                  F.min(record).alias("__old"), F.max(record).alias("__new"))
    changed = F.filter(F.array(*[
        F.when(~F.col(f"__old.`{c}`").eqNullSafe(F.col(f"__new.`{c}`")), F.lit(c)) for c in measures]),
        lambda x: x.isNotNull())
    return grouped.filter(F.col("records") > 1).select(
        key, "records", F.array_join(changed, ",").alias("changed"),
        F.col(f"__old.{version}").alias("first_modified"),
        F.col(f"__new.{version}").alias("last_modified"))


def duplicate_product_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated product codes: how many records, which measures changed, and when."""
    return duplicate_report(products(spark, root))
