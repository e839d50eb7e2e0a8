"""Run-store analytics: final metrics, latest runs, leaderboards and retention.

The run store is long-form (``runs``, ``run_params``, ``run_metrics``). A
metric's final value is the row with the highest step, then the latest
``logged_at``, then the largest value, picked with one ``max_by`` per
(run, key) so no window has to hold a run's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cultivar.sources.tables import nan_to_null


def final_metrics(run_metrics: DataFrame) -> DataFrame:
    """One row per (run_id, metric_key): the final ``value`` (NaN as NULL)."""
    m = run_metrics.select("run_id", "metric_key", nan_to_null("value").alias("value"), "step", "logged_at")
    order = F.struct(F.col("step"), F.col("logged_at"), F.coalesce(F.col("value"), F.lit(float("-inf"))).alias("v"),
                     F.col("value").isNotNull().alias("nn"))
    best = m.groupBy("run_id", "metric_key").agg(F.max(F.struct(order.alias("o"), F.col("value").alias("value"))).alias("b"))
    return best.select("run_id", "metric_key", F.col("b.value").alias("value"))


def run_metric_maps(runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame) -> DataFrame:
    params = run_params.dropDuplicates(["run_id", "param_key"]).groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("param_key", "param_value"))).alias("params")
    )
    metrics = final_metrics(run_metrics).groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("metric_key", "value"))).alias("metrics")
    )
    out = runs.select("run_id", "experiment_id", "status").join(params, "run_id", "left").join(metrics, "run_id", "left")
    return out.select(
        "run_id", "experiment_id", "status",
        F.coalesce("params", F.create_map().cast("map<string,string>")).alias("params"),
        F.coalesce("metrics", F.create_map().cast("map<string,double>")).alias("metrics"),
    )


def latest_run(runs: DataFrame) -> DataFrame:
    best = runs.filter(F.col("has_model")).groupBy("experiment_id").agg(
        F.max(F.struct("start_time", "run_id", "status")).alias("b")
    )
    return best.select("experiment_id", F.col("b.run_id").alias("run_id"), F.col("b.start_time").alias("start_time"), F.col("b.status").alias("status"))


def entrants(runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame, keys: tuple[str, ...] = ("accuracy", "f1_macro", "training_time")) -> DataFrame:
    """Runs with a non-NULL final accuracy, their model_type and chosen metrics."""
    fm = final_metrics(run_metrics).filter(F.col("metric_key").isin(*keys))
    wide = fm.groupBy("run_id").pivot("metric_key", list(keys)).agg(F.first("value"))
    mt = run_params.filter(F.col("param_key") == "model_type").dropDuplicates(["run_id"]).select(
        "run_id", F.col("param_value").alias("model_type")
    )
    e = runs.select("run_id", "experiment_id", "start_time").join(wide, "run_id", "inner").filter(F.col("accuracy").isNotNull())
    return e.join(mt, "run_id", "left")


def _tie_order() -> list[Column]:
    return [F.col("start_time").asc(), F.col("run_id").cast("binary").asc()]


def leaderboard_summary(runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame, experiment_id: int = 101) -> DataFrame:
    e = entrants(runs.filter(F.col("experiment_id") == experiment_id), run_params, run_metrics)
    # min_by over (key, start_time, run_id) structs gives the first in tie order.
    def first_by(score: Column) -> Column:
        return F.min_by(F.col("run_id"), F.struct(score, F.col("start_time"), F.col("run_id").cast("binary")))

    return e.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_models"),
        first_by(-F.col("accuracy")).alias("best_accuracy_run"),
        F.min_by(F.col("run_id"), F.when(F.col("f1_macro").isNotNull(), F.struct(-F.col("f1_macro"), F.col("start_time"), F.col("run_id").cast("binary")))).alias("best_f1_run"),
        F.min_by(F.col("run_id"), F.when(F.col("training_time").isNotNull(), F.struct(F.col("training_time"), F.col("start_time"), F.col("run_id").cast("binary")))).alias("fastest_run"),
        F.min_by(F.col("run_id"), F.when(F.col("training_time").isNotNull(), F.struct(-F.col("training_time"), F.col("start_time"), F.col("run_id").cast("binary")))).alias("slowest_run"),
        F.min("accuracy").alias("accuracy_min"),
        F.max("accuracy").alias("accuracy_max"),
        F.avg("accuracy").alias("accuracy_mean"),
        F.stddev_samp("accuracy").alias("accuracy_std"),
        F.avg("training_time").alias("mean_training_time"),
    )


def leaderboard_top_k(runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame, k: int = 3) -> DataFrame:
    e = entrants(runs, run_params, run_metrics)
    w = Window.partitionBy("experiment_id").orderBy(F.col("accuracy").desc(), *_tie_order())
    ranked = e.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("experiment_id", "rank", "run_id", "model_type", "accuracy")


def fast_and_accurate(
    runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame, min_accuracy: float = 0.95, max_seconds: float = 0.01
) -> DataFrame:
    e = entrants(runs, run_params, run_metrics).filter(
        (F.col("accuracy") >= min_accuracy) & F.col("training_time").isNotNull() & (F.col("training_time") <= max_seconds)
    )
    best = e.groupBy("experiment_id").agg(
        F.min_by(F.struct("run_id", "model_type", "accuracy", "training_time"),
                 F.struct(-F.col("accuracy"), F.col("start_time"), F.col("run_id").cast("binary"))).alias("b")
    )
    return best.select("experiment_id", "b.run_id", "b.model_type", "b.accuracy", "b.training_time")


def run_retention(runs: DataFrame, experiments: DataFrame, as_of: str = "2026-07-01 00:00:00", days_old: int = 30) -> DataFrame:
    """Runs due for removal: in a deleted experiment, or started strictly before
    ``as_of - days_old``. Returns the rows and deletes nothing."""
    deleted = experiments.filter(F.col("lifecycle_stage") == "deleted").select("experiment_id").distinct()
    cutoff = F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(days_old))
    flagged = runs.join(deleted.withColumn("_del", F.lit(True)), "experiment_id", "left")
    reason = F.when(F.col("_del"), "deleted_experiment").when(F.col("start_time") < cutoff, "older_than_cutoff")
    out = flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.select("run_id", "experiment_id", "start_time", "reason")
