"""Laws for queries without reference SQL: sketch error bounds, exact round
trips, idempotent log appends, registration numbering and training counts."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from cultivar.operators import profile, registry
from cultivar.plans import reports, scoring, training
from cultivar.sources import files
from cultivar.sources.tables import FEATURES, distinct_specimens, read_table


def test_approx_quantiles_within_rank_error(spark, sf001):
    sp = read_table(spark, sf001, "specimens")
    got = profile.approx_feature_quantiles(sp).collect()
    rows = distinct_specimens(sp).collect()
    for r in got:
        vals = sorted(x[r["feature"]] for x in rows if x[r["feature"]] is not None)
        assert r["count"] == len(vals)
        lo = vals.index(r["value"]) + 1
        hi = len(vals) - vals[::-1].index(r["value"])
        target = r["q"] * len(vals)
        # Some rank held by the value lies within e * count of q * count.
        assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_distinct_rows_estimate_bounds(spark, sf001):
    sr = read_table(spark, sf001, "scored_rows")
    est = {r["model_name"]: (r["n_scores"], r["n_rows_approx"]) for r in profile.distinct_rows_scored(sr).collect()}
    exact = {r["model_name"]: r["n"] for r in sr.groupBy("model_name").agg(F.count_distinct("row_id").alias("n")).collect()}
    errs = sorted(abs(est[m][1] - exact[m]) / exact[m] for m in exact)
    assert all(e <= 0.10 for e in errs)
    assert errs[int(0.95 * (len(errs) - 1))] <= 0.05
    assert all(1 <= a <= 1.10 * n for n, a in est.values())


def test_csv_round_trip_keeps_odd_text(spark):
    # Rows made up for the test: spaces, commas, quotes, new lines, empty and NULL text.
    rows = [(1, "  padded  ", 1.5, None), (2, 'a, "quoted", b', -0.25, "x"), (3, "line\nbreak", None, ""), (4, None, 3.0, "tab\tin")]
    df = spark.createDataFrame(rows, "id long, text string, value double, note string")
    path = tempfile.mkdtemp(prefix="cultivar-csv-") + "/out"
    back = files.sink_csv(df, path)
    assert sorted(map(tuple, back.collect()), key=lambda t: t[0]) == sorted(rows, key=lambda t: t[0])
    again = files.scan_csv(spark, path, df.schema)
    assert again.count() == len(rows)


def test_json_round_trip_keeps_nesting(spark):
    df = spark.createDataFrame([(1, [0.1, 0.9], {"a": 1.0})], "id long, probs array<double>, m map<string,double>")
    path = tempfile.mkdtemp(prefix="cultivar-json-") + "/out"
    back = files.sink_json(df, path, {"run_id": "r1"}).first()
    assert back["probs"] == [0.1, 0.9] and back["m"] == {"a": 1.0} and back["run_id"] == "r1"


def test_batch_scoring_leaves_specimens_unchanged(spark, sf0001):
    rows = distinct_specimens(read_table(spark, sf0001, "specimens")).dropna(subset=FEATURES)
    scored = scoring.batch_scoring(spark, sf0001, out_dir=tempfile.mkdtemp(prefix="cultivar-batch-"))
    assert scored.count() == rows.count() and scored.filter("prediction is null or prediction_timestamp is null").count() == 0
    assert scored.select(*rows.columns).exceptAll(rows).count() == 0


def test_assigned_versions_have_no_gaps(spark, sf001):
    out = registry.assign_versions(read_table(spark, sf001, "model_events"))
    per = out.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"), F.max("version").alias("m"), F.min("version").alias("lo"))
    assert per.filter("n <> m OR lo <> 1").count() == 0


def test_baseline_forest_counts(spark, sf0001):
    r = training.train_baseline_forest(spark, sf0001, model_dir=tempfile.mkdtemp(prefix="cultivar-rf-")).first()
    n = read_table(spark, sf0001, "specimens").select("row_id").distinct().count()
    assert r["n_train"] + r["n_test"] + r["n_dropped"] == n
    assert r["n_test"] == math.ceil(0.2 * (r["n_train"] + r["n_test"]))
    assert 0.0 <= r["accuracy"] <= 1.0


def test_select_k_best_ties_and_order(spark):
    scores = spark.createDataFrame([(f, s) for f, s in zip(FEATURES, [2.0, 5.0, 5.0, None])], "feature string, f_score double")
    from cultivar.operators.preprocess import select_k_best_from_scores

    got = {r["feature"]: (r["rank"], r["selected"]) for r in select_k_best_from_scores(scores, 2).collect()}
    # Equal F: the later column ranks higher; NULL ranks last.
    assert got["bract_length_cm"] == (1, True) and got["stem_width_cm"] == (2, True)
    assert got["stem_length_cm"] == (3, False) and got["bract_width_cm"] == (4, False)


def test_class_distribution_sums(spark, sf001):
    out = reports.class_distribution(spark, sf001).collect()
    by_ds = {}
    for r in out:
        by_ds.setdefault(r["dataset"], []).append(r)
    for rows in by_ds.values():
        assert abs(sum(r["pct"] for r in rows) - 100.0) < 1e-9
    overall = sum(r["n"] for r in by_ds[None])
    assert overall == sum(r["n"] for k, rs in by_ds.items() if k is not None for r in rs)
