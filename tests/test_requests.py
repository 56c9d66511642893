"""Request validation and scoring on hand-made bodies."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from granary.operators.classifier import MEASURES, BoostingSettings, fit_classifier
from granary.plans import kernels as K
from granary.plans import requests as R

REC = {"Area": 15.0, "Perimeter": 14.6, "Compactness": 0.88, "Kernel.Length": 5.6,
       "Kernel.Width": 3.3, "Asymmetry.Coeff": 2.5, "Kernel.Groove": 5.2}


def _requests(spark, bodies, content_type="application/json"):
    return spark.createDataFrame([(i, content_type, b) for i, b in enumerate(bodies)],
                                 "request_id bigint, content_type string, body string")


def test_statuses(spark):
    # Made up for the test: the kinds of bad bodies a scoring service receives.
    bodies = [
        json.dumps({"features": [REC], "extra": 1}),           # 200
        "not json",                                             # 400
        '{"features": [',                                       # 400 cut off
        json.dumps([REC]),                                      # 400 array
        json.dumps({"other": 1}),                               # 400 no features
        json.dumps({"features": []}),                           # 500 empty
        json.dumps({"features": REC}),                          # 500 one object
        json.dumps({"features": [{k: v for k, v in REC.items() if k != "Area"}]}),  # 500
        json.dumps({"features": [dict(REC, Area="15.0")]}),     # 500 text measure
        json.dumps({"features": [dict(REC, Area=None)]}),       # 500 null measure
        None,                                                   # 400
        json.dumps({"features": [REC, dict(REC, area=1)]}, indent=2),  # 200 extra key, pretty
    ]
    got = {r["request_id"]: (r["status"], r["records"]) for r in R.validate_requests_df(
        _requests(spark, bodies)).collect()}
    assert [got[i][0] for i in range(len(bodies))] == [200, 400, 400, 400, 400, 500, 500, 500, 500,
                                                       500, 400, 200]
    assert got[0][1] == 1 and got[11][1] == 2 and got[1][1] is None
    plain = {r["request_id"]: r["status"] for r in R.validate_requests_df(
        _requests(spark, bodies[:1], "text/plain")).collect()}
    assert plain == {0: 400}


@pytest.fixture(scope="module")
def model(spark, mid_root):
    return fit_classifier(K.kernels(spark, mid_root), settings=BoostingSettings(3, 3, 0.1, 42))


def test_scoring_keeps_order_and_agrees_with_batch(spark, model):
    records = [dict(REC, Area=10.5 + i * 0.01 * (i % 97)) for i in range(3000)]
    body = json.dumps({"features": records, "Type": [[1]] * 3000})
    df = _requests(spark, [body, body, "bad"])
    answers = {r["request_id"]: r for r in R.answer(model, df).collect()}
    assert answers[0]["predictions"] == answers[1]["predictions"]
    assert len(answers[0]["predictions"]) == 3000 and answers[2]["status"] == 400
    batch = spark.createDataFrame([tuple(r[k] for k in R.RECORD_KEYS) for r in records],
                                  ", ".join(f"{c} double" for c in MEASURES))
    want = [[r["prediction"]] for r in model.transform(batch).collect()]
    assert answers[0]["predictions"] == want
    checked = R.label_check(R.answer(model, df).filter(F.col("status") == 200)
                            .select("request_id", "predictions"), df).collect()
    assert all(r["expected"] == [[1]] * 3000 for r in checked)
    assert all(r["matches"] == (r["predictions"] == [[1]] * 3000) for r in checked)
