"""Request parsing errors, McNemar golden values and the recommendation rule."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cultivar.operators.requests import instance_rows, parse_requests
from cultivar.operators.validation import mcnemar_from_cells, recommendation_from
from cultivar.plans.scoring import score_instances
from cultivar.plans.training import class_labels, fit_family, usable
from cultivar.sources.tables import FEATURES


def _parse(spark, payloads):
    df = spark.createDataFrame([(i, "m", p) for i, p in enumerate(payloads)], "request_id long, model_name string, payload string")
    return {r["request_id"]: (r["error"], r["instances"]) for r in parse_requests(df).collect()}


def test_json_shapes_and_errors(spark):
    # Payloads made up for the test, one per shape and per error.
    payloads = [
        '{"features": [6.5, 2.5, 4.25, 1.75]}',
        '{"stem_length_cm": 1, "stem_width_cm": 2, "bract_length_cm": 3, "bract_width_cm": 4, "extra": 9}',
        '{"instances": [[1, 2, 3, 4], [5, 6, 7, 8]]}',
        '{"instances": [{"stem_length_cm": 1, "stem_width_cm": 2, "bract_length_cm": 3, "bract_width_cm": 4}]}',
        "{}", '{"instances": []}', '{"features": [1, 2, ', '{"features": [1, 2, 3]}',
        '{"stem_lenght_cm": 1, "stem_width_cm": 2, "bract_length_cm": 3, "bract_width_cm": 4}',
        '{"features": [1, "n/a", 3, 4]}', '{"instances": [[1, 2, 3, 4], [1, 2, 3]]}',
    ]
    got = _parse(spark, payloads)
    assert got[0] == (None, [[6.5, 2.5, 4.25, 1.75]])
    assert got[1][0] is None and got[1][1] == [[1.0, 2.0, 3.0, 4.0]]
    assert got[2][1] == [[1.0, 2.0, 3.0, 4.0], [5.0, 6.0, 7.0, 8.0]]
    assert got[3][0] is None
    assert [got[i][0] for i in range(4, 11)] == ["empty", "empty", "malformed", "wrong_arity", "missing_feature", "non_numeric", "wrong_arity"]


def test_delimited(spark):
    got = _parse(spark, [" 6.5 , 2.5,4.25 , 1.75 ", "", "   ", "1,2,3", "1,2,3,4,5", "1,n/a,3,4", "1,2,1.2.3,4", "NaN,1,2,3", "3e-2,-1.25,5,.5"])
    assert got[0] == (None, [[6.5, 2.5, 4.25, 1.75]])
    assert [got[i][0] for i in range(1, 8)] == ["empty", "empty", "wrong_arity", "wrong_arity", "non_numeric", "non_numeric", "non_numeric"]
    assert got[8] == (None, [[0.03, -1.25, 5.0, 0.5]])


def test_strict_json_and_numbers(spark):
    # Made-up payloads that lenient parsers accept.
    payloads = [
        '{"features": [1, 2, 3, 4]} more', "{'features': [1, 2, 3, 4]}", '{"features": [1, 2, 3, 4]}}', '{"features": [1, 2, 3, 4]},{}',
        '{"features": [1, "2", 3, 4]}', '{"instances": [{"stem_length_cm": "1", "stem_width_cm": 2, "bract_length_cm": 3, "bract_width_cm": 4}]}',
        '{"features": [1, 2, 3, 1e999]}', "1,2,3,1e999", "\t1,\t2 ,3\n,4\r\n", '\t{"features": [1, 2, 3, 4]}\n',
    ]
    got = _parse(spark, payloads)
    assert [got[i][0] for i in range(10)] == ["malformed"] * 4 + ["non_numeric"] * 4 + [None, None]
    assert got[8][1] == got[9][1] == [[1.0, 2.0, 3.0, 4.0]]


def test_instances_of_one_request_are_scored_apart(spark, sf0001):
    labels = class_labels(spark, sf0001)
    model = fit_family("knn", usable(spark, sf0001), labels)
    rows = [[r[f] for f in FEATURES] for r in usable(spark, sf0001).orderBy("label", "row_id").limit(400).collect()[::40]]
    together = [(0, "m", json.dumps({"instances": rows}))]
    apart = [(i + 1, "m", json.dumps({"features": row})) for i, row in enumerate(rows)]
    requests = spark.createDataFrame(together + apart, "request_id long, model_name string, payload string")
    got = score_instances(instance_rows(parse_requests(requests)), model).orderBy("request_id", "instance").collect()
    found = [r.prediction for r in got]
    assert len(found) == 2 * len(rows) and found[: len(rows)] == found[len(rows) :]


def _cells(spark, b, c, both_right=10, both_wrong=1):
    rows = [(0, 0, 0, both_right), (0, 0, 1, b), (0, 1, 0, c), (0, 1, 1, both_wrong)]
    return spark.createDataFrame(rows, "actual int, champion int, challenger int, n long")


def test_mcnemar_golden(spark):
    r = mcnemar_from_cells(_cells(spark, 2, 12)).first()
    assert (r["b"], r["c"]) == (2, 12)
    assert abs(r["chi2"] - 5.785714) < 1e-6 and abs(r["p_value"] - 0.016157) < 1e-6 and r["significant"]
    r = mcnemar_from_cells(_cells(spark, 3, 3)).first()
    assert abs(r["chi2"] - 0.166667) < 1e-6 and abs(r["p_value"] - 0.683091) < 1e-6
    r = mcnemar_from_cells(_cells(spark, 0, 0)).first()
    assert r["chi2"] == 0 and r["p_value"] == 1 and not r["significant"]


def test_recommendation_rule(spark):
    cmp = spark.createDataFrame([("accuracy", "Challenger"), ("precision_weighted", "Challenger"), ("recall_weighted", "Challenger"),
                                 ("f1_weighted", "Tie")], "metric string, winner string")
    sig = spark.createDataFrame([(True,)], "significant boolean")
    assert recommendation_from(cmp, sig).first()["recommendation"] == "promote"
    nsig = spark.createDataFrame([(False,)], "significant boolean")
    assert recommendation_from(cmp, nsig).first()["recommendation"] == "no_clear_winner"
    cmp2 = cmp.withColumn("winner", F.when(F.col("metric") == "accuracy", "Champion").otherwise(F.col("winner")))
    assert recommendation_from(cmp2, sig).first()["recommendation"] == "consider"
