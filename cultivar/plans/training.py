"""Training jobs: holdout fits, model comparison and cross-validation.

Every job reads the labelled table from a folder, keeps usable distinct rows
(label and all four features present) and works on DataFrames. Fitted models
are saved under ``model_dir`` (by default the session's shared checkpoint
folder) with their input signature.
"""

from __future__ import annotations

import json
import logging
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cultivar.models import FAMILIES, fit_family
from cultivar.models.blocks import BlockClassifier
from cultivar.models.knn import fit_cells, most_votes, nearest_neighbors, votes
from cultivar.models.naive_bayes import GaussianNB
from cultivar.operators.evaluation import class_stats_from_confusion, classification_report_from_stats, confusion_counts, evaluate
from cultivar.operators.splits import (
    cutoff_split_rows,
    kfold_rows,
    shuffle_split_rows,
    split_holdout_rows,
    split_stratified_rows,
    stratified_fold_rows,
)
from cultivar.plans.crossval import (
    fold_accuracies,
    fold_blocks,
    fold_cells,
    fold_metrics,
    membership_from_folds,
    membership_from_repeats,
)
from cultivar.session import checkpoint_dir
from cultivar.sources.tables import FEATURES, read_table, usable_specimens

CUTOFF = "2026-05-01 00:00:00"
log = logging.getLogger(__name__)
FAMILY_ORDER = list(FAMILIES)


def class_labels(spark: SparkSession, folder: str) -> list[int]:
    return sorted(r["label"] for r in read_table(spark, folder, "class_names").select("label").collect())


def default_model_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/models/{name}"


def usable(spark: SparkSession, folder: str) -> DataFrame:
    return usable_specimens(read_table(spark, folder, "specimens")).select("row_id", "collected_at", *FEATURES, "label")


def holdout_fit(spark: SparkSession, folder: str, family: str, params: dict | None = None, cutoff: str = CUTOFF,
                model_dir: str | None = None) -> DataFrame:
    """Fit on rows collected before the cutoff, predict the rest.

    Returns one row per test row: row_id, label, prediction, probabilities.
    """
    labels = class_labels(spark, folder)
    rows = cutoff_split_rows(usable(spark, folder), cutoff).cache()
    train = rows.filter(F.col("split") == "train")
    model = fit_family(family, train, labels, **(params or {}))
    if family != "knn":
        model.save(model_dir or default_model_dir(spark, family))
    test = rows.filter(F.col("split") == "test").select("row_id", "label", *FEATURES)
    return model.transform(test).select("row_id", "label", "prediction", "probabilities")


def fit_random_forest(spark, folder):
    return holdout_fit(spark, folder, "random_forest")


def fit_decision_tree(spark, folder):
    return holdout_fit(spark, folder, "decision_tree")


def fit_gradient_boosting(spark, folder):
    return holdout_fit(spark, folder, "gradient_boosting")


def fit_logistic_regression(spark, folder):
    return holdout_fit(spark, folder, "logistic_regression")


def fit_svm_linear(spark, folder):
    return holdout_fit(spark, folder, "svm_linear")


def fit_svm_rbf(spark, folder):
    return holdout_fit(spark, folder, "svm_rbf")


def fit_knn(spark, folder, k: int = 5, weights: str = "uniform", metric: str = "euclidean", p: float = 2):
    return holdout_fit(spark, folder, "knn", dict(k=k, weights=weights, metric=metric, p=p))


def gaussian_nb_classes(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """The fitted naive Bayes model as a table: prior, means and variances per class."""
    rows = cutoff_split_rows(usable(spark, folder), cutoff)
    return GaussianNB.class_table(rows.filter(F.col("split") == "train"))


def fit_gaussian_nb(spark, folder):
    return holdout_fit(spark, folder, "gaussian_nb")


def leave_one_out_knn(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each usable row predicted from its k nearest other rows (exact)."""
    rows = usable(spark, folder).cache()
    labels = class_labels(spark, folder)
    found = nearest_neighbors(fit_cells(rows), rows, rows, k, skip_own=True)
    voted = found.select(F.col("q_id").alias("row_id"), most_votes(votes(F.col("found"), labels), labels).alias("prediction"))
    out = rows.select("row_id", "label").join(voted, "row_id", "left")
    return out.select("row_id", "label", "prediction", (F.col("prediction") == F.col("label")).alias("correct"))


def train_baseline_forest(spark: SparkSession, folder: str, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """Random forest on a seeded 80/20 holdout; records a run row and saves the model."""
    spec = read_table(spark, folder, "specimens")
    n_all = spec.select("row_id").distinct().count()
    rows = usable_specimens(spec).select("row_id", *FEATURES, "label")
    split = split_holdout_rows(rows, 0.2, seed).cache()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    labels = class_labels(spark, folder)
    model = fit_family("random_forest", train, labels, n_estimators=100, max_depth=None, seed=seed)
    path = model_dir or default_model_dir(spark, "baseline_forest")
    model.save(path)
    train.limit(5).select(*FEATURES).write.mode("overwrite").json(f"{path}/input_example")
    scored = model.transform(test.select("row_id", "label", *FEATURES))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    n_train, n_test = train.count(), test.count()
    run = {"model_name": "random_forest", "params": {"n_estimators": 100, "max_depth": None, "random_state": seed, "test_size": 0.2},
           "metrics": {"accuracy": acc}}
    spark.createDataFrame([(json.dumps(run),)], "run string").write.mode("overwrite").text(f"{path}/run")
    return spark.createDataFrame(
        [("random_forest", n_train, n_test, n_all - n_train - n_test, float(acc))],
        "model_name string, n_train bigint, n_test bigint, n_dropped bigint, accuracy double",
    )


def _cv_accuracy(data: DataFrame, member: DataFrame, blocks: RDD, family: str, labels: list[int], k: int) -> tuple[float, float]:
    """Mean and population standard deviation of a family's accuracy over ``k`` folds."""
    if issubclass(FAMILIES[family], BlockClassifier):
        found = fold_accuracies(blocks, family, labels, [{}], k)[0]
        return float(found.mean()), float(found.std())
    r = fold_metrics(fold_cells(data, member, family, labels)).agg(F.avg("test_accuracy").alias("m"), F.stddev_pop("test_accuracy").alias("s")).first()
    return r["m"], r["s"]


def compare_classifiers(spark: SparkSession, folder: str, families: list[str] | None = None, seed: int = 42,
                        out_dir: str | None = None, threads: int = 8) -> DataFrame:
    """Fit each family on one stratified 80/20 split; rank by holdout accuracy.

    Each family: fit time, holdout accuracy, macro F1, weighted metrics, and
    the mean and population std of accuracy over 5 unshuffled stratified folds
    of the train rows. Unknown names are ignored; a family whose fit fails is
    left out. The leaderboard is written as CSV and JSON with a report and
    confusion matrix per family and the fitted models. The holdout models are
    fitted one after another, so that their times compare; scoring and
    cross-validation of the families then run side by side.
    """
    chosen = [f for f in (families or FAMILY_ORDER) if f in FAMILIES]
    labels = class_labels(spark, folder)
    rows = split_stratified_rows(usable(spark, folder), 0.2, seed).cache()
    train = rows.filter(F.col("split") == "train").cache()
    test = rows.filter(F.col("split") == "test").select("row_id", "label", *FEATURES).cache()
    n_train, n_test = train.count(), test.count()
    out_dir = out_dir or default_model_dir(spark, "comparison")
    names = read_table(spark, folder, "class_names")

    folds = 5
    member = membership_from_folds(stratified_fold_rows(train, folds, False, seed)).cache()
    blocks = fold_blocks(train, member, labels, list(range(1, folds + 1)))
    fitted = {}
    for fam in chosen:
        t0 = time.perf_counter()
        try:
            model = fit_family(fam, train, labels)
            if fam == "knn":
                model.train = model.train.cache()
                model.train.count()
            fitted[fam] = (model, time.perf_counter() - t0)
        except Exception as exc:  # a family whose fit fails is left out of the comparison
            log.warning("family %s left out of the comparison: %r", fam, exc)

    def run(order_fam):
        order, fam = order_fam
        try:
            model, fit_seconds = fitted[fam]
            scored = model.transform(test).withColumn("model_name", F.lit(fam)).cache()
            ev = evaluate(scored, [], actual="label", predicted="prediction").first()
            cv_m, cv_s = _cv_accuracy(train, member, blocks, fam, labels, folds)
            if fam == "knn":
                model.train.write.mode("overwrite").parquet(f"{out_dir}/models/knn/train")
            else:
                model.save(f"{out_dir}/models/{fam}")
            conf = confusion_counts(scored, ["model_name"], actual="label", predicted="prediction")
            conf.write.mode("overwrite").json(f"{out_dir}/confusion/{fam}")
            report = classification_report_from_stats(class_stats_from_confusion(conf, ["model_name"]), ["model_name"], names)
            report.write.mode("overwrite").json(f"{out_dir}/classification_report/{fam}")
            metrics = {"accuracy": ev["accuracy"], "f1_macro": ev["f1_macro"], "precision_weighted": ev["precision_weighted"],
                       "recall_weighted": ev["recall_weighted"], "f1_weighted": ev["f1_weighted"], "cv_accuracy": cv_m,
                       "cv_std": cv_s, "training_time": fit_seconds}
            run = {"run_name": fam, "params": {k: str(v) for k, v in model.params.items()}, "metrics": metrics}
            spark.createDataFrame([(json.dumps(run),)], "run string").write.mode("overwrite").text(f"{out_dir}/runs/{fam}")
            return (fam, n_train, n_test, ev["accuracy"], ev["f1_macro"], ev["precision_weighted"], ev["recall_weighted"],
                    ev["f1_weighted"], cv_m, cv_s, max(fit_seconds, 1e-9), order)
        except Exception as exc:  # a family whose fit fails is left out of the comparison
            log.warning("family %s left out of the comparison: %r", fam, exc)
            return None

    with ThreadPoolExecutor(max_workers=threads) as pool:
        results = [r for r in pool.map(run, list(enumerate(fitted))) if r is not None]
    blocks.unpersist()
    board = spark.createDataFrame(
        results,
        "model_name string, n_train bigint, n_test bigint, accuracy double, f1_macro double, precision_weighted double, "
        "recall_weighted double, f1_weighted double, cv_accuracy double, cv_std double, training_time double, _order int",
    )
    w = Window.orderBy(F.desc(F.round("accuracy", 9)), "_order")
    board = board.withColumn("rank", F.row_number().over(w).cast("int")).drop("_order")
    board.write.mode("overwrite").option("header", True).csv(f"{out_dir}/leaderboard_csv")
    board.write.mode("overwrite").json(f"{out_dir}/leaderboard_json")
    return board


def compare_classifiers_job(spark, folder):
    return compare_classifiers(spark, folder)


STRATEGIES = ("kfold", "stratified_kfold", "shuffle_split", "leave_one_out")
# More than the folds of any strategy (leave-one-out has at most 200).
FOLD_STRIDE = 250


def membership_for(data: DataFrame, strategy: str, k: int = 5, seed: int = 42) -> DataFrame | None:
    if strategy == "kfold":
        return membership_from_folds(kfold_rows(data, k, seed))
    if strategy == "stratified_kfold":
        return membership_from_folds(stratified_fold_rows(data, k, True, seed))
    if strategy == "shuffle_split":
        return membership_from_repeats(shuffle_split_rows(data, k, 0.2, seed))
    if strategy == "leave_one_out":
        n = data.count()
        if n > 200:
            return None
        # At most 200 rows: one window over them is bounded.
        rows = data.select("row_id").withColumn("fold", F.row_number().over(Window.orderBy("row_id")).cast("int"))
        return membership_from_folds(rows)
    raise ValueError(f"unknown fold strategy {strategy!r}")


def cross_validation(spark: SparkSession, folder: str, families: list[str] | None = None,
                     strategies: list[str] | None = None, k: int = 5, seed: int = 42, out_dir: str | None = None,
                     threads: int = 8) -> DataFrame:
    """Train and test scores per family, strategy and fold (1-based).

    With ``out_dir``, fold details, a summary and one recorded run per family
    and strategy are written there as JSON.
    """
    chosen = [f for f in (families or FAMILY_ORDER) if f in FAMILIES]
    strategies = list(strategies or STRATEGIES)
    labels = class_labels(spark, folder)
    data = usable(spark, folder).cache()
    # The folds of all strategies are numbered through, so that a family's fits share their passes.
    used, member = [], None
    for strategy in strategies:
        part = membership_for(data, strategy, k, seed)
        if part is not None:
            part = part.withColumn("fold", F.col("fold") + len(used) * FOLD_STRIDE)
            member = part if member is None else member.unionByName(part)
            used.append(strategy)
    member = member.cache()

    def run(fam: str) -> DataFrame:
        fm = fold_metrics(fold_cells(data, member, fam, labels)).cache()
        fm.count()
        strategy = F.element_at(F.array(*[F.lit(s) for s in used]), (F.floor((F.col("fold") - 1) / FOLD_STRIDE) + 1).cast("int"))
        return fm.select(F.lit(fam).alias("model_name"), strategy.alias("strategy"), ((F.col("fold") - 1) % FOLD_STRIDE + 1).alias("fold"),
                         *[c for c in fm.columns if c != "fold"])

    with ThreadPoolExecutor(max_workers=threads) as pool:
        parts = list(pool.map(run, chosen))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select(
        "model_name", "strategy", F.col("fold").cast("int"), F.col("n_train").cast("long"), F.col("n_test").cast("long"),
        "train_accuracy", "test_accuracy", "test_precision_macro", "test_recall_macro", "test_f1_macro", "gap",
    )
    if out_dir:
        out.write.mode("overwrite").json(f"{out_dir}/fold_details")
        summary = out.groupBy("model_name", "strategy").agg(
            F.count(F.lit(1)).alias("n_folds"),
            *[F.avg(c).alias(f"{c}_mean") for c in ("train_accuracy", "test_accuracy", "test_f1_macro", "gap")],
            *[F.stddev_pop(c).alias(f"{c}_std") for c in ("train_accuracy", "test_accuracy", "test_f1_macro")],
        )
        summary.write.mode("overwrite").json(f"{out_dir}/summary")
        runs = summary.select(
            F.concat_ws("_", "model_name", "strategy").alias("run_name"),
            F.struct("model_name", "strategy", F.lit(k).alias("k"), F.lit(seed).alias("seed")).alias("params"),
            F.struct(*[c for c in summary.columns if c not in ("model_name", "strategy")]).alias("metrics"),
        )
        runs.write.mode("overwrite").json(f"{out_dir}/runs")
    return out


def cross_validation_job(spark, folder):
    return cross_validation(spark, folder, out_dir=default_model_dir(spark, "cross_validation"))


def holdout_classification_report(spark: SparkSession, folder: str, family: str = "gaussian_nb", seed: int = 42) -> DataFrame:
    """How well does a model classify held-out rows? Stratified 80/20 split,
    one fit, then a classification report of the test rows."""
    labels = class_labels(spark, folder)
    rows = split_stratified_rows(usable(spark, folder), 0.2, seed).cache()
    model = fit_family(family, rows.filter(F.col("split") == "train"), labels)
    scored = model.transform(rows.filter(F.col("split") == "test").select("row_id", "label", *FEATURES))
    scored = scored.withColumn("model_name", F.lit(family))
    conf = confusion_counts(scored, ["model_name"], actual="label", predicted="prediction")
    stats = class_stats_from_confusion(conf, ["model_name"])
    return classification_report_from_stats(stats, ["model_name"], read_table(spark, folder, "class_names"))
