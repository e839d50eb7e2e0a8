"""Classifier families behind one fit/transform/save/load interface."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cultivar.models.base import Classifier, read_meta
from cultivar.models.boosting import GradientBoosting
from cultivar.models.knn import KNN
from cultivar.models.logistic import LogisticRegression
from cultivar.models.naive_bayes import GaussianNB
from cultivar.models.svm import LinearSVM, RbfSVM
from cultivar.models.trees import DecisionTree, RandomForest, WideForest

# Model families in the default comparison order.
FAMILIES = {
    "random_forest": RandomForest,
    "svm_rbf": RbfSVM,
    "svm_linear": LinearSVM,
    "logistic_regression": LogisticRegression,
    "decision_tree": DecisionTree,
    "knn": KNN,
    "gaussian_nb": GaussianNB,
    "gradient_boosting": GradientBoosting,
}


def fit_family(family: str, train: DataFrame, labels: list[int], **params) -> Classifier:
    if family not in FAMILIES:
        raise ValueError(f"unknown model family {family!r}; expected one of {list(FAMILIES)}")
    return FAMILIES[family].fit(train, labels, **params)


def load_model(spark: SparkSession, path: str) -> Classifier:
    meta = read_meta(spark, path)
    return (FAMILIES | {WideForest.family: WideForest})[meta["family"]].load_state(path, meta)
