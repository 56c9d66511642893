"""The scoring service as a batch (or streaming) job over request bodies.

Each request body is validated with JSON type tests on a ``VARIANT``
(status 400 for bad input, 500 when it cannot be scored, 200 otherwise).
Valid requests are exploded to one row per record, scored by the stored
classifier, and gathered back in record order.  The records of one request
sit in one input row, so the regrouping's partial aggregation already
builds each request's list on the map side and the shuffle moves one row
per request.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.operators.classifier import MEASURES
from granary.sinks.models import load_model
from granary.sources.tables import read_table

SCORING_REQUESTS = "scoring_requests"
# The seven measure keys of a request record, in table order, and the table
# name each maps to.
RECORD_KEYS = ["Area", "Perimeter", "Compactness", "Kernel.Length", "Kernel.Width",
               "Asymmetry.Coeff", "Kernel.Groove"]
KEY_TO_COLUMN = dict(zip(RECORD_KEYS, MEASURES))
BAD_INPUT = "Invalid input: a JSON object with a 'features' list of records is required"
CANNOT_SCORE = "Cannot score: every record needs the seven measures as numbers"


def requests_table(spark: SparkSession, root: str) -> DataFrame:
    """The scoring request bodies table."""
    return read_table(spark, root, SCORING_REQUESTS)


def _is_json_media(content_type):
    media = F.lower(F.trim(F.split(content_type, ";").getItem(0)))
    return media == "application/json"


def _record_ok(e):
    checks = [J.is_number(J.member(e, k)) for k in RECORD_KEYS]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return J.is_object(e) & ok


def validate(requests: DataFrame, body: str = "body", content_type: str = "content_type") -> DataFrame:
    """Add ``status``, ``records`` (when 200) and the parsed ``__features`` array."""
    parsed = J.with_document(requests, "__v", F.col(body))
    features = J.member(F.col("__v"), "features")
    arr = J.as_array(features)
    usable = (F.size(arr) > 0) & F.forall(arr, _record_ok)
    status = (F.when(~_is_json_media(F.col(content_type)), 400)
              .when(F.col("__v").isNull(), 400)
              .when(features.isNull(), 400)
              .when(~F.coalesce(usable, F.lit(False)), 500)
              .otherwise(200))
    return (J.with_column_once(parsed, "status", status.cast("int"))
            .withColumn("__features", F.when(F.col("status") == 200, arr))
            .withColumn("records", F.when(F.col("status") == 200, F.size("__features")).cast("int")))


def validate_requests_df(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Status and record count of every request in ``requests``."""
    return validate(requests).select(key, "status", "records")


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Status (400, 500 or 200) and record count of every scoring request."""
    return validate_requests_df(requests_table(spark, root))


def record_measures(rec: str = "__rec"):
    """The seven measures of an exploded record under their table names."""
    return [J.number_or_null(F.col(rec), k).alias(KEY_TO_COLUMN[k]) for k in RECORD_KEYS]


def explode_records(valid: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per record of each valid request: key, position, the seven measures."""
    rows = valid.filter(F.col("status") == 200).select(
        key, F.posexplode("__features").alias("__pos", "__rec"))
    return rows.select(key, "__pos", *record_measures())


def gather_predictions(scored: DataFrame, key: str = "request_id",
                       prediction: str = "prediction") -> DataFrame:
    """Predictions back per request, in record order, as ``[[p1], [p2], ...]``."""
    ordered = F.array_sort(F.collect_list(F.struct("__pos", F.col(prediction).alias("p"))))
    return scored.groupBy(key).agg(ordered.alias("__ps")).select(
        key, F.transform("__ps", lambda s: F.array(s["p"].cast("int"))).alias("predictions"))


def score_valid(model: PipelineModel, validated: DataFrame, key: str = "request_id") -> DataFrame:
    """Predictions in record order for the valid requests of a validated frame."""
    return gather_predictions(model.transform(explode_records(validated, key)), key)


def expected_labels_column(v):
    """The body's ``Type`` as ``array<array<int>>``; an empty array when absent."""
    typed = F.try_variant_get(v, J.key_path("Type"), "array<array<int>>")
    return F.coalesce(typed, F.array().cast("array<array<int>>"))


def answer(model: PipelineModel, requests: DataFrame, key: str = "request_id",
           with_expected: bool = False) -> DataFrame:
    """The service's answer to every request: status, predictions or error text.

    One pass: each body is parsed once, exploded to its records (a rejected
    request keeps one empty row), scored, and gathered back per request.
    With ``with_expected`` the body's expected labels ride along on the
    first record only, so large label lists are not copied per record.
    """
    validated = validate(requests)
    extra = [F.when(F.col("status") == 200, expected_labels_column(F.col("__v"))).alias("__exp")] \
        if with_expected else []
    rows = validated.select(key, "status", *extra,
                            F.posexplode_outer("__features").alias("__pos", "__rec"))
    if with_expected:
        rows = rows.withColumn("__exp", F.when(F.col("__pos") == 0, F.col("__exp")))
    scored = model.transform(rows.select(key, "status", "__pos", *(["__exp"] if with_expected else []),
                                         *record_measures()))
    ok = F.col("status") == 200
    aggs = [F.max("status").alias("status"),
            F.array_sort(F.collect_list(F.when(ok, F.struct("__pos", F.col("prediction").alias("p")))))
            .alias("__ps")]
    if with_expected:
        aggs.append(F.max("__exp").alias("expected"))
    grouped = scored.groupBy(key).agg(*aggs)
    status = F.col("status")
    out = [key, status.cast("int").alias("status"),
           F.when(status == 200, F.transform("__ps", lambda s: F.array(s["p"].cast("int"))))
           .alias("predictions"),
           F.when(status == 400, F.lit(BAD_INPUT)).when(status == 500, F.lit(CANNOT_SCORE))
           .alias("error")]
    if with_expected:
        out.append("expected")
    return grouped.select(*out)


def expected_labels(requests: DataFrame, body: str = "body") -> DataFrame:
    """The body's ``Type`` as ``array<array<int>>``; an empty array when absent."""
    J.allow_repeated_keys(requests.sparkSession)
    return requests.withColumn("expected", expected_labels_column(F.try_parse_json(F.col(body))))


def label_check(predictions: DataFrame, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Per scored request: expected labels, predictions, and whether they match in order."""
    expected = expected_labels(requests).select(key, "expected")
    return matches(predictions.join(expected, key, "inner"), key)


def matches(scored: DataFrame, key: str = "request_id") -> DataFrame:
    """Add whether predictions equal the expected labels element by element."""
    return scored.select(key, "expected", "predictions",
                         F.coalesce(F.col("predictions") == F.col("expected"), F.lit(False))
                         .alias("matches"))


def _model(spark: SparkSession, root: str) -> PipelineModel:
    from granary.plans.kernels import stored_classifier
    return load_model(stored_classifier(spark, root))


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Predictions in record order for every valid scoring request."""
    answers = answer(_model(spark, root), requests_table(spark, root))
    return answers.filter(F.col("status") == 200).select("request_id", "predictions")


def scoring_request_service(spark: SparkSession, root: str) -> DataFrame:
    """The service's answer to every scoring request: status, predictions or error."""
    return answer(_model(spark, root), requests_table(spark, root))


def smoke_label_check(spark: SparkSession, root: str) -> DataFrame:
    """Returned predictions against the labels each request carries, without failing."""
    answers = answer(_model(spark, root), requests_table(spark, root), with_expected=True)
    return matches(answers.filter(F.col("status") == 200))


REQUEST_FILE_SCHEMA = ("array<struct<Area:double,Perimeter:double,Compactness:double,"
                       "`Kernel.Length`:double,`Kernel.Width`:double,`Asymmetry.Coeff`:double,"
                       "`Kernel.Groove`:double>>")


def read_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each ``*.json`` file of ``folder`` as one multi-line request document.

    Files are read whole (one row per file, keyed by file name); other files
    are skipped.  A measure is NULL when absent or not a number; ``features``
    is NULL when absent or not an array, ``expected`` when ``Type`` is absent.
    """
    J.allow_repeated_keys(spark)
    docs = (spark.read.option("pathGlobFilter", "*.json")
            .text(folder, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"),
                                 F.try_parse_json("value").alias("__v")))
    arr = J.as_array(J.member(F.col("__v"), "features"))
    records = F.transform(arr, lambda e: F.struct(*[
        J.number_or_null(e, k).alias(k) for k in RECORD_KEYS]))
    expected = F.try_variant_get(F.col("__v"), J.key_path("Type"), "array<array<int>>")
    return docs.select("file_name", records.cast(REQUEST_FILE_SCHEMA).alias("features"),
                       expected.alias("expected"))
