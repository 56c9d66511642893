"""Table semantics: append, all-or-nothing replace, range reads, publish failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.plans import kernels as K
from granary.plans.supervised import run_train_score_log
from granary.sinks.tables import TableStore
from granary.sources.jdbc import even_bounds, range_predicates, read_partitioned


def test_failed_replace_keeps_old_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "db"))
    store.create_if_absent("t", "x int")
    store.append("t", spark.createDataFrame([(1,), (2,)], "x int"))
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom")))
                                   .otherwise(F.col("id")).cast("int").alias("x"))
    with pytest.raises(Exception):
        store.replace("t", broken)
    assert sorted(r["x"] for r in store.read("t").collect()) == [1, 2]
    store.replace("t", spark.createDataFrame([(7,)], "x int"))
    assert [r["x"] for r in store.read("t").collect()] == [7]
    assert not store.create_if_absent("t", "x int")
    assert [r["x"] for r in store.read("t").collect()] == [7]


def test_appends_accumulate_and_ids_stay_distinct(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "db"))
    store.create_if_absent("log", "id bigint, v int")
    rows = spark.createDataFrame([(i,) for i in range(50)], "v int").repartition(4)
    store.append_with_ids("log", rows)
    store.append_with_ids("log", rows)
    got = store.read("log").collect()
    assert len(got) == 100 and len({r["id"] for r in got}) == 100
    assert store.max_id("log") == max(r["id"] for r in got)


def test_range_predicates_cover_every_row_once(spark):
    df = spark.createDataFrame([(None,), ("0",), ("1",), ("15",), ("9",), ("99",), ("",), (None,)],
                               "code string")
    df.createOrReplaceTempView("range_source")
    preds = range_predicates("code", [str(d) for d in range(1, 10)])
    back = read_partitioned(lambda p: spark.table("range_source").where(p), preds)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    nums = spark.createDataFrame([(None,), (-5,), (0,), (50,), (100,), (1000,)], "k int")
    nums.createOrReplaceTempView("range_numbers")
    preds = range_predicates("k", even_bounds(0, 100, 4))
    back = read_partitioned(lambda p: spark.table("range_numbers").where(p), preds)
    assert back.count() == nums.count()


def test_failed_publish_keeps_logged_rows(spark, small_root, tmp_path):
    def broken_publish(messages, topic, name):
        raise ConnectionError("broker unavailable")

    logged, env, published = run_train_score_log(
        spark, K.kernels(spark, small_root), str(tmp_path / "work"), str(tmp_path / "topic"),
        publish=broken_publish)
    assert not published
    log = TableStore(spark, str(tmp_path / "work" / "db")).read("model_predictions")
    assert log.count() == logged.count() == env.first()["num_predictions"]
    firsts = [r["sample_id"] for r in logged.orderBy("sample_id").limit(2).collect()]
    sample_areas = [s["Area"] for s in env.first()["samples"]]
    want = [r["area"] for r in logged.orderBy("sample_id").limit(2).collect()]
    assert len(firsts) == 2 and sample_areas == want
