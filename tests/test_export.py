"""Export-line parsing checked against a plain Python parser on odd lines."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.functions.numbers import to_double_or_null, to_float_prefix
from granary.plans import export as E

NUMBER_CHARS = set("0123456789+-.eE")


def py_fields(line: str) -> list[str]:
    """Tab fields; a field wholly quoted loses its quotes and undoubles inner ones."""
    fields, i, n = [], 0, len(line)
    while True:
        done = False
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    if j + 1 == n or line[j + 1] == "\t":
                        done = True
                        j += 1
                    break
                buf.append(line[j])
                j += 1
            if done:
                fields.append("".join(buf))
                i = j
        if not done:
            k = line.find("\t", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def py_prefix(text):
    if text is None or text == "":
        return None
    s = text.lstrip(" ")
    for k in range(len(s), 0, -1):
        head = s[:k]
        if set(head) <= NUMBER_CHARS:
            try:
                return float(np.float32(float(head)))
            except ValueError:
                continue
    return 0.0


def py_strict(text):
    if text is None:
        return None
    if text.lower() == "nan":
        return float("nan")
    if text and set(text) <= NUMBER_CHARS:
        try:
            return float(text)
        except ValueError:
            return None
    return None


# Made up for the test: raw number texts as an export may hold them.
NUMBER_TEXTS = ["12abc", "abc", "", "1e3", "3,5", " 3.2", "1.2e+01", "nan", "NaN", "-0.5", "+.5",
                "5.", ".", "-", "1e", "1e+", "12 ", " 12", "1.2.3", "0x10", "1_000", "inf", "7\r"]


def test_number_parsing_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in NUMBER_TEXTS], "t string")
    rows = df.select("t", to_double_or_null(F.col("t")).alias("d"),
                     to_float_prefix(F.col("t")).alias("f")).collect()
    for r in rows:
        want_d, want_f = py_strict(r["t"]), py_prefix(r["t"])
        if want_d is None:
            assert r["d"] is None, r
        elif math.isnan(want_d):
            assert math.isnan(r["d"]), r
        else:
            assert r["d"] == want_d, r
        assert r["f"] == want_f, r


def test_fixture_cases(spark):
    df = spark.createDataFrame([("12abc",), ("abc",), ("",), ("1e3",)], "t string")
    got = [(r[0], r[1]) for r in df.select(to_double_or_null(F.col("t")),
                                           to_float_prefix(F.col("t"))).collect()]
    assert got == [(None, 12.0), (None, 0.0), (None, None), (1000.0, 1000.0)]


# Made up for the test: export lines with quoting, short and long rows.
LINES = [
    'a\tb\tc', '\tb\t', '"x\ty"\tz', '"he said ""hi"""\t2', '"open\tq', '"a"b"\tc', '', '\t',
    '"quoted"', 'plain "inner" text\t"', '""\t""""', 'a\t"b\t"c"\td"',
]


def _lines_df(spark, rows):
    return spark.createDataFrame(
        [(i, f, n, bytearray(t)) for i, (f, n, t) in enumerate(rows)],
        "line_id bigint, file_name string, line_no bigint, line binary")


def test_field_queries_match_python_on_table(spark, mid_root):
    lines = E.export_lines(spark, mid_root).filter(F.col("line_no") > 1).collect()
    strict = {r["line_id"]: r for r in E.to_double_or_null(spark, mid_root).collect()}
    lenient = {r["line_id"]: r for r in E.to_float_prefix(spark, mid_root).collect()}
    brands = {r["line_id"]: r["brands"] for r in E.empty_to_null(spark, mid_root).collect()}
    for r in lines:
        text = bytes(r["line"]).decode("utf-8", "replace")
        plain = text[:-1] if text.endswith("\r") else text
        parts = plain.split("\t")
        if len(parts) >= 93:
            raw = parts[92]
            assert strict[r["line_id"]]["raw"] == raw
            want = py_strict(raw)
            got = strict[r["line_id"]]["value"]
            assert (got is None and want is None) or (got == want) or (
                want is not None and math.isnan(want) and math.isnan(got))
            assert lenient[r["line_id"]]["value"] == py_prefix(raw)
        else:
            assert r["line_id"] not in strict
        fields = text.split("\t")
        want_brand = fields[18] if len(fields) > 18 and fields[18] != "" else None
        assert brands[r["line_id"]] == want_brand


def test_strict_ingest_matches_python(spark, mid_root):
    got = {r["code"]: r for r in E.tsv_ingest_error_budget(spark, mid_root).collect()}
    lines = E.export_lines(spark, mid_root).orderBy("file_name", "line_no").collect()
    headers = {}
    want_rows = 0
    for r in lines:
        text = bytes(r["line"]).decode("utf-8", "replace")
        text = text[:-1] if text.endswith("\r") else text
        fields = text.split("\t")
        if r["line_no"] == 1:
            headers[r["file_name"]] = [f.lstrip("﻿").replace("-", "_").lower() for f in fields]
            continue
        head = headers[r["file_name"]]
        if len(fields) != len(head):
            continue
        want_rows += 1
        raw = fields[head.index("fat_100g")]
        code = fields[0]
        if "�" in code or code not in got:
            continue
        want = py_strict(raw)
        value = got[code]["fat_100g"]
        assert (value is None and want is None) or value == want or (
            want is not None and math.isnan(want) and math.isnan(value))
    assert E.tsv_ingest_error_budget(spark, mid_root).count() == want_rows
