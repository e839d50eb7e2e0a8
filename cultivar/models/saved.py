"""Saved models as rows: one linear scoring function per class.

``model_weights`` holds a saved model as one row per class and term. Its scores
are sums of weight times value, so a model is applied as a column expression:
with its weights as constants, or joined to the rows that it has to score, which
lets every row meet a model of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultivar.models.base import Classifier, Signature
from cultivar.sources.tables import FEATURES


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def saved_models(weights: DataFrame) -> DataFrame:
    """One row per usable run: run_id, used (per feature: has the run a weight for
    it?) and classes, an array of label, intercept and feature weights by label.

    A run is usable if it has weights and all of them are finite.
    """
    weight = lambda term: F.max(F.when(F.col("term") == term, F.col("weight")))
    per_class = weights.groupBy("run_id", "label").agg(
        F.coalesce(weight("intercept"), F.lit(0.0)).alias("intercept"),
        F.array(*[weight(f) for f in FEATURES]).alias("weights"),
        F.bool_and(is_finite(F.col("weight"))).alias("_finite"),
    )
    runs = per_class.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("label", "intercept", "weights"))).alias("classes"), F.bool_and("_finite").alias("_finite")
    )
    def has_weight(i: int) -> Column:
        return F.exists("classes", lambda c: c["weights"][i].isNotNull())

    used = F.array(*[has_weight(i) for i in range(len(FEATURES))])
    return runs.filter("_finite").select("run_id", used.alias("used"), "classes")


def class_scores(classes: Column, values: list[Column]) -> Column:
    """Per class its score, and the label negated, so that the largest entry is the
    best class, the smallest label on ties."""
    def score(c: Column) -> Column:
        total = c["intercept"]
        for i, value in enumerate(values):
            total = total + F.coalesce(c["weights"][i] * value, F.lit(0.0))
        return F.struct(total.alias("score"), (-c["label"]).alias("order"))

    return F.transform(classes, score)


def best_label(scores: Column) -> Column:
    return -F.array_max(scores)["order"]


def fits(used: Column, values: list[Column]) -> Column:
    """Are all features that the model uses finite numbers?"""
    out = F.lit(True)
    for i, value in enumerate(values):
        out = out & (~used[i] | is_finite(value))
    return out


class SavedModel(Classifier):
    """One saved model with its weights as constants."""

    family = "saved"

    def __init__(self, run_id: str, used: list[bool], classes: list):
        super().__init__([c["label"] for c in classes], Signature([f for f, u in zip(FEATURES, used) if u], ["double"] * sum(used)))
        self.run_id = run_id
        number = lambda x: F.lit(None if x is None else float(x)).cast("double")
        self.classes = F.array(*[F.struct(F.lit(c["label"]).alias("label"), number(c["intercept"]).alias("intercept"),
                                          F.array(*map(number, c["weights"])).alias("weights")) for c in classes])
        self.used = F.array(*map(F.lit, used))

    def fits(self) -> Column:
        return fits(self.used, [F.col(f) for f in FEATURES])

    def transform(self, df: DataFrame) -> DataFrame:
        """Rows with ``prediction`` and ``probabilities``, indexed by label; rows must fit."""
        keep = [c for c in df.columns if c not in ("prediction", "probabilities")]
        scored = df.select(*keep, class_scores(self.classes, [F.col(f) for f in FEATURES]).alias("_s"))
        best = F.array_max("_s")["score"]
        scored = scored.withColumn("_e", F.transform("_s", lambda s: F.exp(s["score"] - best)))
        total = F.aggregate("_e", F.lit(0.0), lambda a, b: a + b)
        place = {label: i for i, label in enumerate(self.labels)}
        shares = F.array(*[F.col("_e")[place[i]] / total if i in place else F.lit(0.0) for i in range(max(self.labels) + 1)])
        return scored.select(*keep, best_label(F.col("_s")).alias("prediction"), shares.alias("probabilities"))


def load_saved(weights: DataFrame, run_id: str) -> SavedModel | None:
    """The model of a run, or None when its weights are lost or not finite."""
    row = saved_models(weights.filter(F.col("run_id") == run_id)).first()
    return None if row is None else SavedModel(row["run_id"], row["used"], row["classes"])
