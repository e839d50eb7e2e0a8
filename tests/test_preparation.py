"""Prepared specimens and calibrated confidences against plain versions."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from cultivar.operators import calibration, preprocess
from cultivar.plans import preparation
from cultivar.sources.tables import FEATURES, read_table

from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def test_prepared_specimens(spark, folder, tmp_path):
    found = {r.row_id: r for r in preparation.preprocess_specimens_job(spark, folder, out_dir=str(tmp_path)).collect()}
    table = {r.row_id: r for r in read_table(spark, folder, "specimens").collect() if r.label is not None}
    ids = sorted(table)
    train = np.array([table[i].collected_at < datetime(2026, 5, 1) for i in ids])
    x = np.array([[math.nan if table[i][c] is None else table[i][c] for c in FEATURES] for i in ids], float)
    x = np.where(np.isnan(x), np.nanmedian(x[train], axis=0), x)
    pairs = [(i,) for i in range(4)] + list(combinations_with_replacement(range(4), 2))
    x = np.stack([x[:, list(p)].prod(axis=1) for p in pairs], axis=1)
    x = (x - x[train].mean(axis=0)) / x[train].std(axis=0)
    label = np.array([table[i].label for i in ids])[train]
    groups = [x[train][label == c] for c in np.unique(label)]
    between = sum(len(g) * (g.mean(axis=0) - x[train].mean(axis=0)) ** 2 for g in groups) / (len(groups) - 1)
    within = sum(((g - g.mean(axis=0)) ** 2).sum(axis=0) for g in groups) / (len(label) - len(groups))
    best = sorted(np.argsort(-between / within)[:3])
    names = [" ".join(FEATURES[p[0]] + "^2" if len(set(p)) < len(p) else FEATURES[i] for i in sorted(set(p))) for p in pairs]
    assert set(found) == set(ids)
    for i, is_train, values in zip(ids, train, x):
        r = found[i]
        assert (r.split, r.label, r.feature_names) == ("train" if is_train else "test", table[i].label, [names[b] for b in best])
        assert r.features == pytest.approx(list(values[best]), rel=1e-6, abs=1e-8)
    assert spark.read.parquet(f"{tmp_path}/train").count() == train.sum() and spark.read.parquet(f"{tmp_path}/test").count() == (~train).sum()
    saved = spark.read.json(f"{tmp_path}/steps")
    again = preprocess.prepare(spark.read.parquet(f"{folder}/specimens.parquet").select("row_id", *[F.nanvl(c, F.lit(None)).alias(c) for c in FEATURES]), saved)
    assert all(r.features == pytest.approx(found[r.row_id].features) for r in again.collect() if r.row_id in found)


def plain_steps(outcomes):
    """The least-squares rising function: at each value the greatest, over starts, of the least mean from there on."""
    values = sorted(outcomes)
    n = np.concatenate([[0], np.cumsum([len(outcomes[v]) for v in values])])
    k = np.concatenate([[0], np.cumsum([sum(outcomes[v]) for v in values])])
    mean = lambda a, b: (k[b] - k[a]) / (n[b] - n[a])
    return {v: max(min(mean(a, b) for b in range(i + 1, len(n))) for a in range(i + 1)) for i, v in enumerate(values)}


def test_calibration_is_the_closest_rising_function(spark):
    """Made-up scores on a coarse grid, so that many are equal; one version has no labels."""
    draw = random.Random(1)
    rows = []
    for i in range(3000):
        p = draw.randint(20, 60) / 60
        hit = draw.random() < p * p
        version = draw.choice("123")
        rows.append(("m", version, p, 1, None if version == "3" else int(hit)))
    scored = spark.createDataFrame(rows, "model_name string, model_version string, confidence double, prediction int, actual int").repartition(7)
    steps = calibration.calibration(scored).cache()
    outcomes = defaultdict(lambda: defaultdict(list))
    for _, version, p, _, actual in rows:
        if actual is not None:
            outcomes[version][p].append(actual)
    want = {version: plain_steps(o) for version, o in outcomes.items()}
    found = calibration.calibrate(scored, steps).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.calibrated_confidence == (None if r.model_version == "3" else pytest.approx(want[r.model_version][r.confidence]))
    for version, known in want.items():
        own = sorted((r for r in steps.collect() if r.model_version == version), key=lambda r: r.confidence_from)
        assert len(own) == len({round(v, 12) for v in known.values()}) and sum(r.n_rows for r in own) == sum(map(len, outcomes[version].values()))
        assert all(a.confidence_to < b.confidence_from and a.calibrated < b.calibrated for a, b in zip(own, own[1:]))


def test_calibration_job_writes_every_scored_row(spark, folder, tmp_path):
    steps = preparation.calibrate_confidence_job(spark, folder, str(tmp_path))
    scored = read_table(spark, folder, "scored_rows").dropDuplicates(["score_id"]).filter(calibration.confidence(F.col("probabilities")).isNotNull())
    written = spark.read.parquet(f"{tmp_path}/rows")
    assert written.count() == scored.count() == written.select("score_id").distinct().count()
    assert steps.agg(F.sum("n_rows")).first()[0] == scored.filter("prediction is not null and actual is not null").count()
