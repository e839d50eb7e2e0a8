"""Jobs that prepare tables for later steps: model-ready specimens and calibrated confidences.

Each run writes to a folder of its own; an out_dir that already holds tables is an error.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.operators import calibration, preprocess
from cultivar.operators.splits import cutoff_split_rows
from cultivar.plans.training import default_model_dir
from cultivar.sources.tables import distinct_scores, distinct_specimens, read_table


def preprocess_specimens_job(spark: SparkSession, folder: str, cutoff: str = "2026-05-01 00:00:00", k: int = 3, out_dir: str | None = None) -> DataFrame:
    """Train and test rows with their features filled, expanded, scaled and selected.

    Specimens collected before the cutoff are train rows, and all statistics come
    from them. Under out_dir are written the tables train and test, and what was
    fitted (steps), with which ``preprocess.prepare`` treats new specimens alike.
    """
    rows = cutoff_split_rows(distinct_specimens(read_table(spark, folder, "specimens")).filter("label is not null"), cutoff)
    steps = preprocess.fit_steps(rows.filter("split = 'train'"), k)
    out_dir = out_dir or default_model_dir(spark, f"prepared-{uuid4().hex}")
    steps.coalesce(1).write.json(f"{out_dir}/steps")
    ready = preprocess.prepare(rows, steps).select("row_id", "split", "label", "feature_names", "features")
    for split in ("train", "test"):
        ready.filter(F.col("split") == split).write.parquet(f"{out_dir}/{split}")
    return ready


def calibrate_confidence_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How often each model version is right at each confidence, as rising steps.

    Every scored row that has a confidence is written under out_dir with its
    calibrated confidence.
    """
    scored = distinct_scores(read_table(spark, folder, "scored_rows")).withColumn("confidence", calibration.confidence(F.col("probabilities"))).filter("confidence is not null")
    out_dir = out_dir or default_model_dir(spark, f"calibrated-{uuid4().hex}")
    calibration.calibration(scored).write.parquet(f"{out_dir}/steps")
    steps = spark.read.parquet(f"{out_dir}/steps")
    calibration.calibrate(scored, steps).write.parquet(f"{out_dir}/rows")
    return steps
