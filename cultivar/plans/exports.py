"""Export jobs: result tables written as CSV or nested JSON, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.operators import evaluation
from cultivar.plans.training import default_model_dir
from cultivar.sources import files
from cultivar.sources.tables import read_table


def sink_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The per-batch class distribution of the prediction log, as CSV with a header."""
    table = evaluation.prediction_distribution(read_table(spark, folder, "scored_rows"))
    return files.sink_csv(table, f"{out_dir or default_model_dir(spark, 'exports')}/prediction_distribution_csv")


def sink_json(spark: SparkSession, folder: str, out_dir: str | None = None, run_id: str = "report") -> DataFrame:
    """Per model version: its metrics nested in one struct and its class rows as
    an array, written as JSON lines with the run id."""
    scored = read_table(spark, folder, "scored_rows")
    weighted = evaluation.metrics_weighted(scored)
    per_class = evaluation.metrics_per_class(scored).groupBy(*evaluation.MODEL_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("label", "precision", "recall", "f1", "support"))).alias("classes")
    )
    nested = weighted.join(per_class, evaluation.MODEL_KEYS, "inner").select(
        *evaluation.MODEL_KEYS,
        F.struct("n", "accuracy", "precision_weighted", "recall_weighted", "f1_weighted").alias("metrics"),
        "classes",
    )
    return files.sink_json(nested, f"{out_dir or default_model_dir(spark, 'exports')}/model_metrics_json", {"run_id": run_id})
