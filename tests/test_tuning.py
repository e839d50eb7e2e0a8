"""Joint tree growing, cross-validation and searches against their plain meaning."""

from __future__ import annotations

import json
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cultivar.models import FAMILIES, boosting, load_model, trees
from cultivar.models.blocks import Fit, RowsAtHand, conclusion, row_blocks
from cultivar.models.trees import WideForest
from cultivar.plans import training
from cultivar.sources.tables import FEATURES, load_usable

LABELS = [0, 1, 2, 3]


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    return load_usable(spark, sf0001).select("row_id", "label", *FEATURES).cache()


@pytest.fixture(scope="module")
def blocks(rows):
    out = row_blocks(rows.repartition(3).withColumn("train_in", F.array(F.col("row_id") % 3 > 0, F.lit(True))), LABELS)
    yield out
    out.unpersist()


def shape(tree, node=0):
    """A tree as nested tuples, whatever the order of its nodes."""
    if tree.feature[node] < 0:
        return tuple(tree.counts[node])
    left = tree.left[node]
    return int(tree.feature[node]), float(tree.cut[node]), shape(tree, left), shape(tree, left + 1)


@pytest.mark.parametrize("family, params", [("random_forest", {"n_estimators": 4, "min_samples_leaf": 2}), ("decision_tree", {}), ("decision_tree", {"criterion": "entropy"})])
def test_large_nodes_give_the_same_trees(blocks, family, params):
    fits = [Fit(0, params), Fit(1, params)]
    whole = FAMILIES[family].fit_many(blocks, LABELS, fits)
    pieces = FAMILIES[family].fit_many(blocks, LABELS, fits, local_rows=50)
    assert [[shape(t) for t in m.trees] for m in whole] == [[shape(t) for t in m.trees] for m in pieces]


def test_limits_read_off_shared_trees(blocks, rows):
    """A limited candidate predicts the same, fitted alone or with the unlimited one."""
    x = rows.select(*FEATURES).toPandas().to_numpy()
    for family in ("random_forest", "decision_tree"):
        candidates = [{"n_estimators": n, "max_depth": d, "min_samples_split": s} for n in (3, 6) for d in (None, 1, 3) for s in (2, 25)]
        together = FAMILIES[family].fit_many(blocks, LABELS, [Fit(0, c) for c in candidates])
        shared = FAMILIES[family].predict_many(together, [np.arange(len(x))] * len(together), x)
        for c, predicted in zip(candidates, shared):
            alone = FAMILIES[family].fit_many(blocks, LABELS, [Fit(0, c)])[0]
            assert np.array_equal(alone.class_probabilities(x).argmax(axis=1), predicted)


def test_tree_splits_like_a_plain_search(rows):
    """The root of a tree has the best gini split, and no leaf is too small."""
    table = rows.toPandas()
    x, y = table[FEATURES].to_numpy(), table["label"].to_numpy()
    tree = FAMILIES["decision_tree"].fit(rows, LABELS, min_samples_leaf=5).trees[0]

    def quality(mask):
        return sum((np.bincount(y[m]) ** 2).sum() / m.sum() for m in (mask, ~mask))

    best = max(quality(x[:, f] <= v) for f in range(4) for v in np.unique(x[:, f])[:-1] if 5 <= (x[:, f] <= v).sum() <= len(x) - 5)
    assert np.isclose(quality(x[:, tree.feature[0]] <= tree.cut[0]), best)
    assert tree.counts.sum(axis=1).min() >= 5


def test_few_large_nodes_are_split_without_sorting(monkeypatch):
    rng, sizes, sort = np.random.default_rng(1), [], np.argsort
    bins = rng.integers(0, 20, (4000, 4))
    y = (bins[:, 0] + bins[:, 1] > 18) + (bins[:, 2] > 15).astype(int)
    plan = trees.Plan(0, "gini", 1, 4, 42, False)
    given = np.zeros(4000, int), bins, y, np.ones(4000), np.array([7], np.uint64), [plan], 3, np.array([4])
    monkeypatch.setattr(np, "argsort", lambda a, *args, **kw: sizes.append(a.size) or sort(a, *args, **kw))
    found = trees.grow(*given)[0]
    assert max(sizes) < 2000
    monkeypatch.setattr(trees, "dense_splits", lambda node, values, *_: pytest.fail("sorted rows expected"))
    monkeypatch.setattr(trees, "DENSE_ROWS", np.inf)
    assert all(np.array_equal(a, b) for a, b in zip(found, trees.grow(*given)[0]))


def test_later_boosting_passes_do_no_more_work(blocks, monkeypatch):
    """The trees of earlier stages are added to the scores once, not in every pass."""
    seen, conclusion, tree_nodes = [], boosting.conclusion, boosting.tree_nodes

    def watched(state, measure, conclude):
        first, calls = state.first(), []
        with monkeypatch.context() as patch:
            patch.setattr(boosting, "tree_nodes", lambda *args: calls.append(1) or tree_nodes(*args))
            measure(first)
        seen.append(len(calls))
        return conclusion(state, measure, conclude)

    monkeypatch.setattr(boosting, "conclusion", watched)
    boosting.GradientBoosting.fit_many(blocks, LABELS, [Fit(1, {"n_estimators": 12, "max_depth": 1})])
    assert len(seen) == 12 and len(set(seen)) == 1


def test_boosting_at_hand_equals_passes_over_blocks(blocks, rows):
    x, held = rows.select(*FEATURES).toPandas().to_numpy(), RowsAtHand(blocks.collect())
    kind = FAMILIES["gradient_boosting"]
    candidates = [{"n_estimators": n, "max_depth": 4, "min_samples_leaf": 3, "min_samples_split": 9} for n in (3, 8)]
    models = kind.fit_many(blocks, LABELS, [Fit(0, c) for c in candidates])
    hits = kind.held_out_hits(held, LABELS, 0, candidates)
    for c, model, right in zip(candidates, models, hits):
        assert np.allclose(model.class_probabilities(x), kind.fit_many(held, LABELS, [Fit(0, c)])[0].class_probabilities(x))
        assert right == sum((model.class_probabilities(b.x).argmax(axis=1) == b.y)[~b.member[:, 0]].sum() for b in held)


def test_cross_validation_folds_and_files(spark, sf0001):
    out, families = tempfile.mkdtemp(prefix="cultivar-cv-"), ["gaussian_nb", "decision_tree", "knn"]
    found = training.cross_validation(spark, sf0001, families, out_dir=out).collect()
    n = load_usable(spark, sf0001).count()
    assert len(found) == len(families) * 3 * 5 and {r.fold for r in found} == {1, 2, 3, 4, 5}
    for r in found:
        assert r.n_train + r.n_test == n and 0 <= r.test_accuracy <= 1 and np.isclose(r.gap, r.train_accuracy - r.test_accuracy)
        assert r.n_test in ((-(-n // 5),) if r.strategy == "shuffle_split" else range(n // 5 - 1, n // 5 + 3))
    assert all(sum(r.n_test for r in found if (r.model_name, r.strategy) == (f, s)) == n for f in families for s in ("kfold", "stratified_kfold"))
    assert [spark.read.json(f"{out}/{name}").count() for name in ("fold_details", "summary", "runs")] == [45, 9, 9]


def test_sums_of_blocks_stay_in_tasks(spark):
    """However many blocks there are, the driver gets one conclusion from their sum."""
    for n in (1, 3, 30):
        blocks = spark.sparkContext.parallelize(range(n), n)
        assert conclusion(blocks, lambda i: (np.full(5, i), np.ones(5)), lambda a, b: (int(a.sum()), int(b[0]))) == (5 * n * (n - 1) // 2, n)


def test_distributed_forest_votes_like_a_collected_one(spark, blocks, rows, tmp_path):
    """Also with upper parts that hold leaves, with repeated rows and missing features, and once saved and loaded."""
    fit = Fit(1, {"n_estimators": 5, "min_samples_split": 6})
    whole = FAMILIES["random_forest"].fit_many(blocks, LABELS, [fit])[0]
    wide = WideForest.fit_all(blocks, LABELS, [fit], local_rows=20)[0]
    wide.save(str(tmp_path / "forest"))
    asked = rows.union(rows.limit(3)).union(rows.limit(2).withColumn(FEATURES[0], F.lit(None).cast("double")))

    def answers(model):
        return sorted(tuple(r) for r in model.transform(asked).select("row_id", "prediction", "probabilities").collect())

    expected = answers(whole)
    assert answers(wide) == expected
    assert answers(load_model(spark, str(tmp_path / "forest"))) == expected


def test_large_forests_stay_distributed(rows, monkeypatch):
    monkeypatch.setattr(trees, "WIDE_ROWS", 100)
    assert isinstance(FAMILIES["random_forest"].fit(rows, LABELS, n_estimators=2), WideForest)


def test_baseline_forest_is_the_same_when_distributed(spark, sf0001, monkeypatch, tmp_path):
    """The report, and the saved model read back, whichever way the forest is kept."""
    whole = training.train_baseline_forest(spark, sf0001, model_dir=str(tmp_path / "whole")).collect()
    monkeypatch.setattr(trees, "WIDE_ROWS", 100)
    assert training.train_baseline_forest(spark, sf0001, model_dir=str(tmp_path / "wide")).collect() == whole
    assert isinstance(load_model(spark, str(tmp_path / "wide")), WideForest)
