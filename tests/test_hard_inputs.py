"""Inputs that are rare in the tables: very long fields, trailing text, failed writes, missing keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.functions.json import with_document
from granary.operators.split import stratified_split
from granary.session import fresh_path
from granary.sinks.files import read_csv_text, write_csv
from granary.sinks.tables import TableStore


@pytest.mark.parametrize("text, valid", [
    ('{"a": 1}', True), (' [1, 2] ', True), ("12", True), ("{} x", False), ("{}{}", False), ("{},{}", False),
    ("12 monkeys", False), ("", False), ("{}]} x", False), ('1],"x":[2', False), (None, False)])
def test_one_document_only(spark, text, valid):
    df = with_document(spark.createDataFrame([(text,)], "t string"), "v", F.col("t"))
    assert df.select(F.col("v").isNotNull()).first()[0] is valid


def test_carriage_returns_survive_csv(spark):
    path = fresh_path(spark, "csv")
    words = ["b\r", "x\ry", "plain"]
    write_csv(spark.createDataFrame([(w,) for w in words], "word string"), path)
    assert sorted(r[0] for r in read_csv_text(spark, path).collect()) == sorted(words)


def test_append_after_failed_append(spark):
    store = TableStore(spark, fresh_path(spark, "store"))
    rows = spark.createDataFrame([(1,)], "a int")
    store.create_if_absent("t", rows.schema)
    store.append("t", rows)
    with pytest.raises(Exception):
        store.append("t", rows.select(F.raise_error(F.lit("stop")).cast("int").alias("a")))
    store.append("t", rows.select((F.col("a") + 1).alias("a")))
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2]


def test_split_keeps_rows_without_key(spark):
    df = spark.createDataFrame([(i if i else None, 1) for i in range(20)], "k int, label int")
    assert stratified_split(df, "label", "k").count() == 20
