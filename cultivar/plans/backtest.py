"""Replay of monthly retraining with Gaussian naive Bayes.

A month's model needs only counts, means and variances of the rows before it. They
are taken once per month and class and merged month by month, so all models come
from one pass over the table, and a second pass scores every row with its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.operators.evaluation import class_stats_from_confusion, confusion_counts, summary_from_class_stats
from cultivar.sources.tables import FEATURES, read_table, usable_specimens

SMOOTHING = 1e-9


def merged(a: tuple, b: tuple) -> tuple:
    """Count, means and squared distances from the means of two sets of rows together."""
    n = a[0] + b[0]
    shift = b[1] - a[1]
    return n, a[1] + shift * b[0] / n, a[2] + b[2] + shift**2 * a[0] * b[0] / n


def monthly_models(rows: DataFrame) -> list[tuple]:
    """For each month but the first: month, train rows, and the classes of its model.

    ``rows`` has month, label and features; the result has a row per month and the
    work on it is a merge of class sums.
    """
    sums = rows.groupBy("month", "label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(f) for f in FEATURES]).alias("mean"), F.array(*[F.var_pop(f) for f in FEATURES]).alias("var")
    )
    months: dict = {}
    for r in sums.collect():
        months.setdefault(r["month"], {})[r["label"]] = r["n"], np.array(r["mean"]), np.array(r["var"]) * r["n"]
    seen: dict[int, tuple] = {}
    out = []
    for month in sorted(months):
        if seen:
            whole = None
            for part in seen.values():
                whole = part if whole is None else merged(whole, part)
            eps = SMOOTHING * (whole[2] / whole[0]).max()
            classes = []
            for label, (n, mean, squares) in sorted(seen.items()):
                var = np.maximum(squares / n + eps, 1e-300)
                classes.append((label, float(np.log(n / whole[0]) - 0.5 * np.log(2 * np.pi * var).sum()), mean.tolist(), (2 * var).tolist()))
            out.append((month, whole[0], classes))
        for label, part in months[month].items():
            seen[label] = merged(seen[label], part) if label in seen else part
    return out


def monthly_backtest(specimens: DataFrame) -> DataFrame:
    """Per month with rows before it: how a model of all earlier rows does on it."""
    rows = usable_specimens(specimens).select(F.trunc("collected_at", "month").alias("month"), "label", *FEATURES)
    schema = "month date, n_train long, classes array<struct<label:int,base:double,mean:array<double>,spread:array<double>>>"
    models = rows.sparkSession.createDataFrame(monthly_models(rows), schema)
    tests = rows.join(F.broadcast(models), "month")  # a row per month

    def score(c):
        total = c["base"]
        for i, f in enumerate(FEATURES):
            total = total - F.pow(F.col(f) - c["mean"][i], 2) / c["spread"][i]
        return F.struct(total, -c["label"])

    guess = -F.array_max(F.transform("classes", score))["col2"]
    new = ~F.exists("classes", lambda c: c["label"] == F.col("label"))
    scored = tests.select("month", "n_train", "label", guess.alias("prediction"), new.alias("new"))
    cells = confusion_counts(scored, ["month", "n_train", "new"], actual="label")
    keys = ["month", "n_train"]
    unseen = cells.groupBy(*keys).agg(F.coalesce(F.sum(F.when(F.col("new"), F.col("n"))), F.lit(0)).alias("n_unseen"))
    scores = summary_from_class_stats(class_stats_from_confusion(cells.drop("new"), keys), keys)
    return scores.join(unseen, keys).select("month", "n_train", F.col("n").alias("n_test"), "n_unseen", "accuracy", "f1_macro")


def monthly_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_backtest(read_table(spark, folder, "specimens"))
