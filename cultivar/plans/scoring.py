"""Scoring jobs: signature binding, requests, batches and smoke tests."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cultivar.functions.joins import lookup
from cultivar.models import fit_family
from cultivar.models.base import Classifier, Signature
from cultivar.models.saved import SavedModel, best_label, class_scores, is_finite, load_saved, saved_models
from cultivar.operators.asof import asof_join
from cultivar.operators.registry import requested_run
from cultivar.operators.requests import instance_rows, parse_requests
from cultivar.plans.training import class_labels, default_model_dir, usable
from cultivar.sources import files
from cultivar.sources.added_rows import source_key
from cultivar.sources.tables import FEATURES, distinct_specimens, read_table


def conform(df: DataFrame, signature: Signature | None = None) -> DataFrame:
    """Bind rows to a signature of named double features.

    Fails before reading rows when a signature column is absent or not
    numeric. Rows keep their id and the features (NaN as NULL); ``error`` names
    the first missing feature in signature order.
    """
    sig = signature or Signature()
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in sig.features:
        if name not in fields:
            raise ValueError(f"signature column {name!r} is missing")
        if not isinstance(fields[name], T.NumericType):
            raise ValueError(f"signature column {name!r} is {fields[name].simpleString()}, not numeric")
    vals = [F.when(F.isnan(F.col(n).cast("double")), None).otherwise(F.col(n).cast("double")).alias(n) for n in sig.features]
    staged = df.select("row_id", *vals)
    err = None
    for n in sig.features:
        cond = F.col(n).isNull()
        err = F.when(cond, F.lit(f"missing: {n}")) if err is None else err.when(cond, F.lit(f"missing: {n}"))
    return staged.withColumn("error", err)


def conform_features(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "specimens").dropDuplicates(["row_id"]))


def request_model(spark: SparkSession, folder: str) -> Classifier:
    """The model that scores requests in the examples: Gaussian naive Bayes
    fitted on all usable labelled specimens of the same folder."""
    return fit_family("gaussian_nb", usable(spark, folder), class_labels(spark, folder))


def score_instances(rows: DataFrame, model: Classifier) -> DataFrame:
    ok = rows.filter(F.col("error").isNull())
    bad = rows.filter(F.col("error").isNotNull()).withColumn("prediction", F.lit(None).cast("int"))
    scored = model.transform(ok.withColumn("row_id", F.struct("request_id", "instance"))).drop("row_id", "probabilities")
    return scored.unionByName(bad)


def score_json_requests(spark: SparkSession, folder: str, model: Classifier | None = None, out_dir: str | None = None) -> DataFrame:
    """One row per instance of each valid JSON request, one per rejected request.

    The answer to each request (predictions in order, their count, model name and
    version) is written as JSON.
    """
    req = read_table(spark, folder, "score_requests")
    parsed = parse_requests(req).filter(F.col("kind") == "json")
    model = model or request_model(spark, folder)
    out = score_instances(instance_rows(parsed), model).cache()
    request_summaries(out).write.mode("overwrite").json(out_dir or default_model_dir(spark, f"json_answers-{source_key(folder)}"))
    return out.select("request_id", "instance", *FEATURES, "error", "prediction")


def request_summaries(instances: DataFrame, model_version: str = "1") -> DataFrame:
    """Per request: predictions in payload order, their count, model name and version."""
    per = instances.groupBy("request_id", "model_name").agg(
        F.array_sort(F.collect_list(F.when(F.col("instance").isNotNull(), F.struct("instance", "prediction")))).alias("_p"),
        F.max("error").alias("error"),
    )
    return per.select(
        "request_id", "model_name", F.lit(model_version).alias("model_version"),
        F.when(F.col("error").isNull(), "ok").otherwise("rejected").alias("status"), "error",
        F.when(F.col("error").isNull(), F.size("_p")).otherwise(F.lit(0)).cast("int").alias("n_instances"),
        F.when(F.col("error").isNull(), F.transform("_p", lambda s: s["prediction"])).alias("predictions"),
    )


def score_delimited(spark: SparkSession, folder: str, model: Classifier | None = None) -> DataFrame:
    req = read_table(spark, folder, "score_requests")
    parsed = parse_requests(req).filter(F.col("kind") == "delimited")
    model = model or request_model(spark, folder)
    out = score_instances(instance_rows(parsed), model)
    return out.select("request_id", *FEATURES, "error", "prediction")


def registered_model(spark: SparkSession, folder: str, model_name: str | None = None, version: int | None = None,
                     stage: str = "Production") -> tuple[str, int, SavedModel] | None:
    """Name, version and saved model that a load request resolves to.

    Without a name, it is the first in byte order whose version has a usable saved
    model, or None. A named model without one raises ``ValueError``.
    """
    runs = requested_run(read_table(spark, folder, "model_events"), version, stage)
    weights = read_table(spark, folder, "model_weights")
    if model_name is not None:
        runs = runs.filter(F.col("model_name") == model_name)
    found = runs.join(saved_models(weights), "run_id").orderBy("model_name").first()
    if found is None:
        if model_name is None:
            return None
        raise ValueError(f"{model_name!r} has no usable saved model for {f'version {version}' if version is not None else f'stage {stage}'}")
    return found["model_name"], found["version"], SavedModel(found["run_id"], found["used"], found["classes"])


def misfit(features: list[str]) -> Column:
    """Why a row can't be scored: its first feature that is missing or not finite."""
    reason = F.when(F.lit(False), "")
    for f in features:
        missing = F.col(f).isNull() | F.isnan(f)
        reason = reason.when(missing, F.lit(f"missing: {f}")).when(~is_finite(F.col(f)), F.lit(f"not finite: {f}"))
    return reason


def write_batch(scored: DataFrame, rejected: DataFrame, model_name: str, version: int, out_dir: str) -> DataFrame:
    """Write predictions, rejected rows and a run with the class distribution; return the predictions as written."""
    written = files.sink_csv(scored, f"{out_dir}/predictions")
    rejected.write.mode("overwrite").json(f"{out_dir}/rejected")
    counts = {str(r["prediction"]): r["count"] for r in written.groupBy("prediction").count().orderBy("prediction").collect()}
    total = sum(counts.values())
    run = {"model_name": model_name, "version": version, "batch_size": total,
           "distribution": {label: {"count": n, "percent": 100.0 * n / total} for label, n in counts.items()}}
    scored.sparkSession.createDataFrame([(json.dumps(run),)], "run string").write.mode("overwrite").text(f"{out_dir}/run")
    return written


def registered_scoring(spark: SparkSession, folder: str, model_name: str | None = None, version: int | None = None,
                       stage: str = "Production", out_dir: str | None = None) -> DataFrame:
    """Score specimens with a registered version's own saved model.

    A row needs the features that the model uses. Predictions with their confidence
    are written as CSV, other rows with a reason, and the class distribution as a run.
    """
    loaded = registered_model(spark, folder, model_name, version, stage)
    if loaded is None:
        return spark.createDataFrame([], "row_id long, model_name string, version int, run_id string, prediction int, confidence double")
    name, number, model = loaded
    rows = read_table(spark, folder, "specimens", ["row_id", *FEATURES]).dropDuplicates(["row_id"])
    scored = model.transform(rows.filter(model.fits())).select(
        "row_id", F.lit(name).alias("model_name"), F.lit(number).cast("int").alias("version"), F.lit(model.run_id).alias("run_id"),
        "prediction", F.array_max("probabilities").alias("confidence"),
    )
    rejected = rows.filter(~model.fits()).withColumn("reason", misfit(model.features))
    return write_batch(scored, rejected, name, number, out_dir or default_model_dir(spark, f"registered_scoring-{source_key(folder)}"))


def registered_model_scoring_job(spark, folder):
    return registered_scoring(spark, folder)


def batch_scoring(spark: SparkSession, folder: str, model_name: str | None = None, version: int | None = None,
                  stage: str = "Production", as_of: str = "2026-07-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Score complete specimens with a registry-resolved model and stamp one batch time.

    All specimen columns are kept. With no usable version the job fails and writes
    nothing. Rows with a missing feature go to the rejected output.
    """
    loaded = registered_model(spark, folder, model_name, version, stage)
    if loaded is None:
        raise ValueError(f"no registered model has a usable version in {stage}")
    name, number, model = loaded
    rows = distinct_specimens(read_table(spark, folder, "specimens"))
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    scored = model.transform(rows.filter(complete)).drop("probabilities").withColumn("prediction_timestamp", F.to_timestamp(F.lit(as_of)))
    rejected = rows.filter(~complete).withColumn("reason", misfit(FEATURES))
    return write_batch(scored, rejected, name, number, out_dir or default_model_dir(spark, f"batch_scoring-{source_key(folder)}"))


def batch_scoring_job(spark, folder):
    return batch_scoring(spark, folder)


def model_smoke_test(spark: SparkSession, folder: str, experiment_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Score complete specimens with the saved model of an experiment's newest model-bearing run."""
    runs = read_table(spark, folder, "runs").filter("has_model")
    if experiment_id is not None:
        runs = runs.filter(F.col("experiment_id") == experiment_id)
    newest = runs.orderBy(F.desc("start_time"), F.desc("run_id")).first()
    if newest is None:
        return spark.createDataFrame([], "run_id string, n_rows bigint, mean_confidence double, n_classes_predicted int")
    model = load_saved(read_table(spark, folder, "model_weights"), newest["run_id"])
    if model is None:
        raise ValueError(f"the saved model of run {newest['run_id']} is lost or not finite")
    rows = distinct_specimens(read_table(spark, folder, "specimens")).select("row_id", *FEATURES).dropna(subset=FEATURES)
    scored = model.transform(rows).withColumn("confidence", F.array_max("probabilities")).drop("probabilities")
    names = read_table(spark, folder, "class_names").select(F.col("label").alias("prediction"), "class_name")
    path = f"{out_dir or default_model_dir(spark, f'smoke_test-{source_key(folder)}')}/scored"
    scored.join(lookup(names), "prediction", "left").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("confidence").alias("mean_confidence"), F.count_distinct("prediction").cast("int").alias("n_classes_predicted")
    ).select(F.lit(newest["run_id"]).alias("run_id"), "n_rows", "mean_confidence", "n_classes_predicted")


def answer_requests(requests: DataFrame, deployments: DataFrame, weights: DataFrame) -> DataFrame:
    """Answer each request with the model that was deployed when it arrived.

    Per request: model_name, version, error (the payload's, or 'no_model' where no
    usable model was deployed), n_predictions, and predictions in payload order.
    """
    parsed = parse_requests(requests).select("request_id", "received_at", "model_name", "error", "instances")
    served = asof_join(parsed, deployments, "model_name", "received_at", "deployed_at", "deploy_id")
    served = served.join(lookup(saved_models(weights)), "run_id", "left")
    answer = F.transform("instances", lambda x: best_label(class_scores(F.col("classes"), [x[i] for i in range(len(FEATURES))])))
    error = F.coalesce("error", F.when(F.col("classes").isNull(), "no_model"))
    return served.select("request_id", "model_name", "version", error.alias("error"), F.when(error.isNull(), answer).alias("predictions")).select(
        "request_id", "model_name", "version", "error", F.coalesce(F.size("predictions"), F.lit(0)).alias("n_predictions"), "predictions"
    )


def answer_requests_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON answer per request and return the answers."""
    tables = [read_table(spark, folder, t) for t in ("score_requests", "deployments", "model_weights")]
    return files.sink_json(answer_requests(*tables), f"{out_dir or default_model_dir(spark, f'answers-{source_key(folder)}')}/answers")


def score_batch(spark: SparkSession, folder: str, as_of: str = "2026-07-01 00:00:00", model: Classifier | None = None) -> DataFrame:
    """All specimen columns of complete distinct rows, plus ``prediction`` and
    one ``prediction_timestamp`` for the whole batch."""
    model = model or request_model(spark, folder)
    rows = distinct_specimens(read_table(spark, folder, "specimens"))
    for f in FEATURES:
        rows = rows.filter(F.col(f).isNotNull())
    return model.transform(rows).drop("probabilities").withColumn("prediction_timestamp", F.to_timestamp(F.lit(as_of)))
