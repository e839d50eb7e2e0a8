"""Classifier laws on the small table: valid probabilities, prediction at the
largest probability, better than the majority class, same after save and load."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cultivar.models import FAMILIES, fit_family, load_model
from cultivar.models.blocks import Fit, row_blocks
from cultivar.models.knn import count_hits, fit_cells, most_votes, nearest_neighbors, votes
from cultivar.operators.splits import cutoff_split_rows
from cultivar.sources.tables import FEATURES, read_table, usable_specimens

FAST = ["gaussian_nb", "knn", "decision_tree", "random_forest", "logistic_regression"]


@pytest.fixture(scope="module")
def split(spark, sf001):
    rows = cutoff_split_rows(usable_specimens(read_table(spark, sf001, "specimens"))).cache()
    return rows.filter("split = 'train'"), rows.filter("split = 'test'").select("row_id", "label", *FEATURES)


@pytest.mark.parametrize("family", FAST)
def test_family_laws(spark, split, family):
    train, test = split
    model = fit_family(family, train, [0, 1, 2, 3])
    out = model.transform(test).cache()
    r = out.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.max(F.abs(F.aggregate("probabilities", F.lit(0.0), lambda a, b: a + b) - 1)).alias("dev"),
        F.count_if(F.element_at("probabilities", F.col("prediction") + 1) < F.array_max("probabilities")).alias("bad"),
        F.min(F.size("probabilities")).alias("len"),
    ).first()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert r["dev"] < 1e-9 and r["bad"] == 0 and r["len"] == 4
    assert r["acc"] > majority
    path = tempfile.mkdtemp(prefix="cultivar-model-")
    model.save(path)
    again = load_model(spark, path).transform(test)
    diff = out.alias("a").join(again.alias("b"), "row_id").filter(F.col("a.prediction") != F.col("b.prediction")).count()
    assert diff == 0


def test_tree_fits_distinct_train_rows(spark, split):
    train, _ = split
    model = fit_family("decision_tree", train, [0, 1, 2, 3])
    out = model.transform(train.select("row_id", "label", *FEATURES))
    conflicted = train.groupBy(*FEATURES).agg(F.count_distinct("label").alias("k")).filter("k > 1").count()
    wrong = out.filter(F.col("prediction") != F.col("label")).count()
    assert conflicted > 0 or wrong <= train.count() * 0.01


def test_knn_matches_brute_force(spark):
    # Points made up for the test, with a duplicate and an equal-distance tie.
    pts = [(1, 0, 0.0, 0.0, 0.0, 0.0), (2, 0, 1.0, 0.0, 0.0, 0.0), (3, 1, 0.0, 1.0, 0.0, 0.0), (4, 1, 5.0, 5.0, 5.0, 5.0),
           (5, 2, 5.0, 5.0, 5.0, 5.0), (6, 2, 100.0, 0.0, 0.0, 0.0), (7, 1, -1.0, 0.0, 0.0, 0.0)]
    train = spark.createDataFrame(pts, "row_id long, label int, stem_length_cm double, stem_width_cm double, bract_length_cm double, bract_width_cm double")
    q = spark.createDataFrame([(100, 0.1, 0.0, 0.0, 0.0), (101, 5.0, 5.0, 5.0, 5.0), (102, 60.0, 0.0, 0.0, 0.0)],
                              "row_id long, stem_length_cm double, stem_width_cm double, bract_length_cm double, bract_width_cm double")
    model = fit_family("knn", train, [0, 1, 2], k=3)
    got = {r["row_id"]: r["prediction"] for r in model.transform(q).collect()}
    import math

    def brute(x):
        d = sorted((math.dist(x, p[2:]), p[0], p[1]) for p in pts)[:3]
        votes = {}
        for _, _, lab in d:
            votes[lab] = votes.get(lab, 0) + 1
        return min(votes, key=lambda l: (-votes[l], l))

    for qid, *x in [(100, 0.1, 0.0, 0.0, 0.0), (101, 5.0, 5.0, 5.0, 5.0), (102, 60.0, 0.0, 0.0, 0.0)]:
        assert got[qid] == brute(x)


@pytest.mark.parametrize("p", [1.0, 2.0])
def test_neighbours_across_cells_match_brute_force(spark, p):
    # Points made up for the test, on a coarse lattice with many ties and copies, and one point far out.
    x = np.random.default_rng(1).integers(0, 6, (400, 4)).astype(float)
    x[7] = 1000.0
    rows = spark.createDataFrame([(i, i % 3, *map(float, r)) for i, r in enumerate(x)], f"row_id long, label int, {', '.join(f'{f} double' for f in FEATURES)}")
    cells = fit_cells(rows, cell_rows=20)
    assert len(set(cells.of(x))) > 10
    found = {r.q_id: [n.id for n in r.found] for r in nearest_neighbors(cells, rows, rows, 5, p, skip_own=True).collect()}
    for i, at in enumerate(x):
        away = np.abs(x - at).sum(axis=1) if p == 1 else np.sqrt(((x - at) ** 2).sum(axis=1))
        assert found[i] == [j for j in np.lexsort((np.arange(400), away)) if j != i][:5]


def test_one_list_of_neighbours_votes_for_every_k(spark):
    # Neighbours made up for the test: two lists, one of them with a neighbour at distance 0.
    rows = [(1, [(0.5, 1, 2), (1.0, 2, 0), (1.0, 3, 0)]), (2, [(0.0, 4, 1), (0.1, 5, 0), (0.1, 6, 0)])]
    lists = spark.createDataFrame(rows, "q_id long, found array<struct<distance: double, id: long, label: int>>")
    cases = {"first": ("uniform", 1), "all": ("uniform", 3), "near": ("distance", 3)}
    voted = lists.select("q_id", *[most_votes(votes(F.col("found"), [0, 1, 2], *case), [0, 1, 2]).alias(name) for name, case in cases.items()])
    assert {tuple(r) for r in voted.collect()} == {(1, 2, 0, 0), (2, 1, 0, 1)}


@pytest.mark.parametrize("family", ["svm_linear", "svm_rbf", "gradient_boosting"])
def test_slow_family_laws_small(spark, sf0001, family):
    rows = cutoff_split_rows(usable_specimens(read_table(spark, sf0001, "specimens"))).cache()
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'").select("row_id", "label", *FEATURES)
    out = fit_family(family, train, [0, 1, 2, 3]).transform(test)
    r = out.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.max(F.abs(F.aggregate("probabilities", F.lit(0.0), lambda a, b: a + b) - 1)).alias("dev"),
        F.count_if(F.element_at("probabilities", F.col("prediction") + 1) < F.array_max("probabilities")).alias("bad"),
    ).first()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert r["dev"] < 1e-9 and r["bad"] == 0 and r["acc"] > majority


def test_machines_separate_their_pairs(spark):
    # Three well separated classes made up for the test.
    pts = [(i, c, float(c * 10 + (i % 3)), float((i % 5) - 2), 0.0, 0.0) for c in range(3) for i in range(c * 20, c * 20 + 20)]
    df = spark.createDataFrame(pts, "row_id long, label int, stem_length_cm double, stem_width_cm double, bract_length_cm double, bract_width_cm double")
    model = fit_family("svm_linear", df, [0, 1, 2])
    assert model.pairs.tolist() == [[0, 1], [0, 2], [1, 2]]
    assert model.transform(df).filter("prediction != label").count() == 0


def test_logistic_regression_is_at_its_minimum(spark, sf0001):
    """No small change of the weights lowers the penalised loss."""
    train = usable_specimens(read_table(spark, sf0001, "specimens"))
    rows = train.select(*FEATURES, "label").toPandas()
    z, y = np.hstack([rows[FEATURES].to_numpy(), np.ones((len(rows), 1))]), rows["label"].to_numpy()

    def objective(w):
        s = z @ w.T
        return (np.logaddexp.reduce(s, axis=1) - s[np.arange(len(y)), y]).sum() + (w[:, :-1] ** 2).sum()

    best = fit_family("logistic_regression", train, [0, 1, 2, 3]).weights
    changes = np.random.default_rng(1).normal(0, 1e-2, (200, *best.shape))
    assert all(objective(best) <= objective(best + c) * (1 + 1e-6) for c in changes)


def test_folds_fitted_together_equal_single_fits(spark, sf0001):
    rows = usable_specimens(read_table(spark, sf0001, "specimens")).select("row_id", *FEATURES, "label").cache()
    odd = F.col("row_id") % 2 == 1
    blocks = row_blocks(rows.withColumn("train_in", F.array(odd, ~odd)), [0, 1, 2, 3])
    x = rows.select(*FEATURES).toPandas().to_numpy()
    params = {"n_estimators": 12}
    both = FAMILIES["gradient_boosting"].fit_many(blocks, [0, 1, 2, 3], [Fit(0, params), Fit(1, params)])
    for fold, model in enumerate(both):
        alone = FAMILIES["gradient_boosting"].fit_many(blocks, [0, 1, 2, 3], [Fit(fold, params)])[0]
        assert np.allclose(model.class_probabilities(x), alone.class_probabilities(x))
    blocks.unpersist()


def test_votes_of_many_candidates_equal_votes_of_each(spark):
    """Equal distances, a neighbour at distance 0, tied votes and short lists."""
    near = [[(0.0, 1, 2), (0.0, 2, 1), (0.5, 3, 1), (0.5, 4, 1)], [(0.3, 5, 3), (0.4, 6, 0), (0.4, 7, 0)], [(1.0, 8, 1)]]
    found = spark.createDataFrame([((i, 1 + i % 2, label), n) for i, n in enumerate(near) for label in [0, 1, 2, 3]],
                                  "q_id struct<row_id: long, fold: int, label: int>, found array<struct<distance: double, id: long, label: int>>")
    choices = [(k, weights) for k in (1, 2, 3, 4, 7) for weights in ("uniform", "distance")]
    counted = {(r.fold, r.choice): (r.hits, r.n) for r in count_hits(found, [0, 1, 2, 3], choices).collect()}
    for i, (k, weights) in enumerate(choices):
        hit = most_votes(votes(F.col("found"), [0, 1, 2, 3], weights, k), [0, 1, 2, 3]) == F.col("q_id.label")
        for r in found.groupBy("q_id.fold").agg(F.count_if(hit).alias("hits"), F.count(F.lit(1)).alias("n")).collect():
            assert counted[r.fold, i] == (r.hits, r.n)
