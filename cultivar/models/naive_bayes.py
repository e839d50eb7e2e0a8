"""Gaussian naive Bayes from one grouped aggregate.

Per train label: prior (share of train rows), per-feature mean and population
variance plus ``var_smoothing`` times the largest population variance of a
feature over all train rows. The fitted model is a table of a row per class;
scoring is one projection of log-likelihood columns and a softmax.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.models.base import Classifier, Signature, active_session
from cultivar.sources.tables import FEATURES


class GaussianNB(Classifier):
    family = "gaussian_nb"

    def __init__(self, labels, table: list[dict], signature: Signature | None = None, params: dict | None = None):
        super().__init__(labels, signature, params)
        self.table = sorted(table, key=lambda r: r["label"])

    @staticmethod
    def class_table(train: DataFrame, var_smoothing: float = 1e-9, features: list[str] = FEATURES) -> DataFrame:
        """A row per class: label, n, prior, mean_<f>, var_<f> (smoothed)."""
        eps = train.agg(F.greatest(*[F.var_pop(f) for f in features]).alias("m")).first()["m"] or 0.0
        eps = var_smoothing * eps
        per = train.groupBy("label").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(f).alias(f"mean_{f}") for f in features],
            *[(F.var_pop(f) + F.lit(eps)).alias(f"var_{f}") for f in features],
        )
        total = train.count()
        return per.withColumn("prior", F.col("n") / F.lit(total))

    @classmethod
    def fit(cls, train: DataFrame, labels, var_smoothing: float = 1e-9, **_) -> "GaussianNB":
        rows = [r.asDict() for r in cls.class_table(train, var_smoothing).collect()]
        return cls(labels, rows, params={"var_smoothing": var_smoothing})

    def score_columns(self):
        scores = {}
        for r in self.table:
            s = F.lit(math.log(r["prior"]))
            for f in self.features:
                var = r[f"var_{f}"]
                if var is None or var <= 0:
                    var = 1e-300
                s = s - F.lit(0.5 * math.log(2 * math.pi * var)) - F.pow(F.col(f) - F.lit(r[f"mean_{f}"]), 2) / F.lit(2 * var)
            scores[int(r["label"])] = s
        return scores

    def transform(self, df: DataFrame) -> DataFrame:
        scores = self.score_columns()
        neg = F.lit(float("-inf"))
        arr = F.array(*[scores.get(l, neg) for l in self.labels])
        staged = df.withColumn("_s", arr)
        m = F.array_max("_s")
        ex = F.transform("_s", lambda s: F.when(s == neg, F.lit(0.0)).otherwise(F.exp(s - m)))
        staged = staged.withColumn("_e", ex)
        tot = F.aggregate("_e", F.lit(0.0), lambda a, b: a + b)
        staged = staged.withColumn("probabilities", F.transform("_e", lambda e: e / tot))
        idx = F.array_position(F.col("_s"), m)
        labels = F.array(*[F.lit(int(l)) for l in self.labels])
        staged = staged.withColumn("prediction", F.element_at(labels, idx.cast("int")).cast("int"))
        keep = [c for c in df.columns if c not in ("prediction", "probabilities")]
        return staged.select(*keep, "prediction", "probabilities")

    def table_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.table)

    def _save_state(self, path: str) -> None:
        spark = active_session()
        self.table_df(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/classes")

    @classmethod
    def load_state(cls, path: str, meta: dict) -> "GaussianNB":
        spark = active_session()
        rows = [r.asDict() for r in spark.read.parquet(f"{path}/classes").collect()]
        return cls(meta["labels"], rows, Signature.from_json(meta["signature"]), meta["params"])
