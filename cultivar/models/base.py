"""The shared classifier interface.

A fitted model scores a DataFrame holding the feature columns and adds
``prediction`` (a class label) and ``probabilities`` (an array indexed by
label over all labels of the class dictionary, summing to 1, its largest
entry at the prediction). Models save their parameters and their input
signature (feature names and types) under one folder and load back from it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.sources.tables import FEATURES


def active_session() -> SparkSession:
    """The session of the calling thread, or the process's session when a
    worker thread (such as a fit submitted from a thread pool) has none."""
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


@dataclass
class Signature:
    """The model's typed input: named double features, in order."""

    features: list[str] = field(default_factory=lambda: list(FEATURES))
    types: list[str] = field(default_factory=lambda: ["double"] * len(FEATURES))

    def to_json(self) -> str:
        return json.dumps({"inputs": [{"name": n, "type": t} for n, t in zip(self.features, self.types)]})

    @staticmethod
    def from_json(text: str) -> "Signature":
        d = json.loads(text)
        return Signature([i["name"] for i in d["inputs"]], [i["type"] for i in d["inputs"]])


class Classifier:
    """Base class: ``labels`` are all class labels, ``family`` names the model."""

    family = "base"

    def __init__(self, labels: list[int], signature: Signature | None = None, params: dict | None = None):
        self.labels = sorted(int(x) for x in labels)
        self.signature = signature or Signature()
        self.params = dict(params or {})

    @property
    def features(self) -> list[str]:
        return self.signature.features

    def transform(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def save(self, path: str) -> None:
        spark = active_session()
        meta = {"family": self.family, "labels": self.labels, "params": self.params, "signature": self.signature.to_json()}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")
        self._save_state(path)

    def _save_state(self, path: str) -> None:
        raise NotImplementedError


def read_meta(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/meta").first()[0])


def probabilities_over_labels(prob_array: Column, labels: list[int]) -> Column:
    """Re-index a probability array whose index is the label onto all labels,
    0 for labels the model never saw."""
    return F.array(*[F.coalesce(F.try_element_at(prob_array, F.lit(int(l) + 1)), F.lit(0.0)) for l in labels])


def argmax_label(prob: Column, labels: list[int]) -> Column:
    """Label of the largest entry, the smallest label on ties."""
    idx = F.array_position(prob, F.array_max(prob)) - 1
    return F.element_at(F.array(*[F.lit(int(l)) for l in labels]), (idx + 1).cast("int")).cast("int")


ROWS_PER_PARTITION = 200_000
