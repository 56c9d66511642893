"""Keeping the products table current and complete: merging exports, filling gaps, clustering new files."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.numbers import empty_to_null, to_double_or_null
from granary.functions.text import repair_utf8
from granary.operators.gaps import estimate_columns
from granary.plans import products as P
from granary.plans.export import DEFAULT_MEASURES, export_lines
from granary.session import fresh_path, work_path
from granary.sinks.files import write_csv
from granary.sinks.models import save_model
from granary.sinks.tables import TableStore
from granary.sources.export import load_records

log = logging.getLogger(__name__)

# -------------------------------------------------------------------- merging

MERGED = "merged_products"
REJECTED = "rejected_products"
# Products changed before this time are loaded first, the later ones as an update.
UPDATES_SINCE = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
_RECORD = T.StructType([T.StructField("code", T.StringType()), T.StructField("source", T.StringType())]
                       + [T.StructField(c, T.FloatType()) for c in P.NINE_MEASURES])


def usable_code(code: Column) -> Column:
    """Whether ``code`` can name a product: valid, non-empty text."""
    return F.coalesce((code != "") & F.is_valid_utf8(code), F.lit(False))


def last_records(load: DataFrame, version: list[str]) -> DataFrame:
    """``code, record``: each code's record with the largest ``version``, then the largest measures."""
    measures = F.struct(*[F.col(c).cast("float").alias(c) for c in P.NINE_MEASURES])
    return load.groupBy("code").agg(F.max(F.struct(*version, measures.alias("m"), "source")).alias("last")).select(
        "code", F.struct("last.source", "last.m.*").alias("record"))


def merge_load(store: TableStore, load: DataFrame, version: list[str]) -> dict[str, int]:
    """Bring the merged table up to date with ``load`` in one commit.

    New codes are added, and the whole records of known ones replaced.  Records
    without a usable code go to the table of rejected ones.  Returns how many
    codes were added, replaced by a different record, and left unchanged.
    """
    store.create_if_absent(MERGED, _RECORD)
    store.create_if_absent(REJECTED, _RECORD)
    usable = usable_code(F.col("code"))
    store.append(REJECTED, load.filter(~usable))
    stored = store.read(MERGED).select("code", F.struct("source", *P.NINE_MEASURES).alias("old"))
    both = stored.join(last_records(load.filter(usable), version), "code", "full_outer")
    added, same = F.col("old").isNull(), F.col("record").isNull() | F.col("old").eqNullSafe(F.col("record"))
    seen = Observation()
    merged = both.observe(seen, F.count_if(added).alias("added"), F.count_if(~added & ~same).alias("replaced"),
                          F.count_if(~added & same).alias("unchanged"))
    store.replace(MERGED, merged.select("code", F.coalesce("record", "old").alias("r")).select("code", "r.*"))
    return seen.get


def export_merge(spark: SparkSession, root: str) -> DataFrame:
    """The products table brought up to date from later products and the export, which is loaded twice."""
    store = TableStore(spark, fresh_path(spark, "merge-db"))
    known = P.products(spark, root).select("code", "last_modified_t", F.lit("products").alias("source"), *P.NINE_MEASURES)
    path = fresh_path(spark, "export-records")
    load_records(export_lines(spark, root), DEFAULT_MEASURES).withColumn("source", F.lit("export")).write.parquet(path)
    exported = spark.read.parquet(path)
    later = F.col("last_modified_t") >= F.lit(UPDATES_SINCE)
    for name, load, version in (
            ("products", known.filter(~later), ["last_modified_t"]), ("product updates", known.filter(later), ["last_modified_t"]),
            ("export", exported, ["file_name", "line_no"]), ("export again", exported, ["file_name", "line_no"])):
        log.info("%s: %s", name, merge_load(store, load, version))
    return store.read(MERGED)


# -------------------------------------------------------------- missing values

def fill_nutrient_gaps(df: DataFrame, out: str) -> DataFrame:
    """Write the products under ``out`` with estimates in place of missing measures, and read them back.

    Each row also keeps its nine measures as ``stated`` and as ``estimates``.
    """
    missing_as_null = lambda c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType))
    stated = df.withColumn("stated", F.array(*[missing_as_null(c).cast("double") for c in P.NINE_MEASURES]))
    filled = {c: F.coalesce(missing_as_null(c), F.get("estimates", F.lit(i)).cast(df.schema[c].dataType))
              for i, c in enumerate(P.NINE_MEASURES)}
    estimate_columns(stated, P.NINE_MEASURES, "code").withColumns(filled).write.parquet(out)
    return df.sparkSession.read.parquet(out)


def long_estimates(filled: DataFrame) -> DataFrame:
    """``code, measure, value, estimate``: one row per product row and measure."""
    pairs = F.arrays_zip(F.array(*map(F.lit, P.NINE_MEASURES)).alias("measure"), F.col("stated").alias("value"),
                         F.col("estimates").alias("estimate"))
    return filled.select("code", F.inline(pairs)).toDF("code", "measure", "value", "estimate")


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Per measure, the median error of the estimates and of the column mean over known values."""
    means = estimates.groupBy("measure").agg(F.avg("value").alias("mean"))
    median = lambda guess: F.percentile_approx(F.abs(F.col(guess) - F.col("value")), 0.5)
    return (estimates.filter("value is not null").join(F.broadcast(means), "measure").groupBy("measure")
            .agg(median("estimate").alias("estimate_error"), median("mean").alias("mean_error")))


def nutrient_gap_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Every product's nutrients beside estimates from its other nutrients; the filled table is stored."""
    estimates = long_estimates(fill_nutrient_gaps(P.products(spark, root), fresh_path(spark, "filled-products")))
    for row in estimate_errors(estimates).collect():
        log.info("%(measure)s: median error %(estimate_error)s, of the column mean %(mean_error)s", row.asDict())
    return estimates


# ---------------------------------------------------------- clusters of a file

EXPORT_NUTRIENTS = [*P.NINE_MEASURES, "fiber_100g", "additives_n", "nova_group"]


def cluster_export(lines: DataFrame, output: str, model_path: str) -> DataFrame:
    """Cluster export lines by their nutrients; junk in a field is a gap and never costs the column.

    Writes code, cluster and the cleaned nutrients as a CSV folder and the fitted
    model, both over older ones.  Columns that are not usable are NULL.
    """
    spark = lines.sparkSession
    path = fresh_path(spark, "export-nutrients")
    code = empty_to_null(repair_utf8(F.col("code"))).alias("code")
    load_records(lines, EXPORT_NUTRIENTS, number=to_double_or_null).select(code, *EXPORT_NUTRIENTS).write.parquet(path)
    rows = spark.read.parquet(path)
    model = P.fit_clustering(rows)
    save_model(model, model_path)
    result = model.transform(rows).select("code", F.col("prediction").cast("int").alias("prediction"), *EXPORT_NUTRIENTS)
    write_csv(result, output)
    return result


def export_nutrient_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the export's products by their nutrients."""
    return cluster_export(export_lines(spark, root), work_path(spark, "export-clusters-csv"),
                          work_path(spark, "models", "export-clustering"))
