"""Drift, monthly retraining and rollback against plain versions; registry and log steps."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cultivar.operators import monitoring
from cultivar.plans import backtest, reports
from cultivar.sources.tables import FEATURES, read_table

from conftest import data_root

AS_OF = np.datetime64("2026-07-01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def distinct(spark, folder, table, key):
    return {r[key]: r for r in read_table(spark, folder, table).collect()}


def present(values):
    return np.array([v for v in values if v is not None and not math.isnan(v)])


def test_drift_equals_all_steps(spark, folder):
    specimens, start = distinct(spark, folder, "specimens", "row_id"), AS_OF - np.timedelta64(30, "D")
    scored = {}
    for r in distinct(spark, folder, "scored_rows", "score_id").values():
        if start <= np.datetime64(r.scored_at) <= AS_OF:
            scored.setdefault(r.model_name, []).append(specimens.get(r.row_id))
    base = [s for s in specimens.values() if s.label is not None and np.datetime64(s.collected_at) < start]
    found = {(r.model_name, r.feature): r for r in reports.input_drift_report(spark, folder).collect()}
    assert set(found) == {(m, f) for m in scored for f in FEATURES}
    for (model, feature), r in found.items():
        a, b = present(s[feature] for s in base), present(s[feature] for s in scored[model] if s)
        assert (r.n_baseline, r.n_current) == (len(a), len(b))
        if not len(a) or not len(b):
            assert r.ks is None
            continue
        steps = np.unique(np.concatenate([a, b]))
        share = lambda values: np.searchsorted(np.sort(values), steps, side="right") / len(values)
        assert r.ks == pytest.approx(np.abs(share(a) - share(b)).max(), abs=1e-12)
        assert (r.mean_baseline, r.mean_current) == (pytest.approx(a.mean()), pytest.approx(b.mean()))


def test_monthly_models_equal_refits(spark, folder):
    rows = [r for r in distinct(spark, folder, "specimens", "row_id").values() if r.label is not None and len(present(r[f] for f in FEATURES)) == 4]
    months = sorted({r.collected_at.date().replace(day=1) for r in rows})
    found = {r.month: r for r in backtest.monthly_backtest_job(spark, folder).collect()}
    assert sorted(found) == months[1:]
    for month in months[1:]:
        train = [r for r in rows if r.collected_at.date() < month]
        test = [r for r in rows if r.collected_at.date().replace(day=1) == month]
        x, y = np.array([[r[f] for f in FEATURES] for r in train]), np.array([r.label for r in train])
        z, truth = np.array([[r[f] for f in FEATURES] for r in test]), np.array([r.label for r in test])
        labels, scores = np.unique(y), []
        for label in labels:
            own = x[y == label]
            var = own.var(axis=0) + 1e-9 * x.var(axis=0).max()
            scores.append(np.log(len(own) / len(x)) - 0.5 * (np.log(2 * np.pi * var) + (z - own.mean(axis=0)) ** 2 / var).sum(axis=1))
        guess = labels[np.argmax(scores, axis=0)]
        r = found[month]
        assert (r.n_train, r.n_test, r.n_unseen) == (len(train), len(test), int((~np.isin(truth, labels)).sum()))
        assert r.accuracy == pytest.approx((guess == truth).mean(), abs=2e-3) and r.accuracy <= 1 - r.n_unseen / r.n_test


def test_busy_days_change_no_verdict(spark):
    """Ranking within days first gives the means and lines of the whole log."""
    draw = np.random.default_rng(4)
    start = np.datetime64("2026-06-10").astype("datetime64[s]").item()
    rows = [("m", start + timedelta(minutes=i + int(i * i / 70)), float(v)) for i, v in enumerate(draw.random(400))]
    log = spark.createDataFrame(rows, "model_name string, logged_at timestamp, accuracy double").withColumns({m: F.lit(None).cast("double") for m in ("precision", "recall", "f1_score")})
    values = np.array([v for _, _, v in rows])
    r = monitoring.degradation_from_log(log, w=7).first()
    assert (r.baseline, r.current) == (pytest.approx(values[:7].mean()), pytest.approx(values[-7:].mean()))
    line = monitoring.performance_trend(log, days=60).first()
    assert [line.slope, line.intercept] == pytest.approx(np.polyfit(np.arange(400), values, 1).tolist(), abs=1e-12)


def test_comparison_without_pairs_gives_no_rows(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cultivar-pairs-")
    read_table(spark, sf001, "scored_rows").limit(0).write.parquet(f"{folder}/scored_rows.parquet")
    assert reports.ab_compare(spark, folder).count() == 0
    assert reports.mcnemar_test(spark, folder).first()["n_pairs"] == 0
    assert reports.ab_recommendation(spark, folder).first()["recommendation"] == "no_clear_winner"
