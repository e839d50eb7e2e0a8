"""Report queries: each reads the tables it needs from a folder and runs one operator.

Every function takes ``(spark, folder)`` and returns a DataFrame, so a team can
schedule them as they are or call the operators with their own tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.operators import cvstats, distributions, evaluation, monitoring, preprocess, profile, registry, runs, splits, validation
from cultivar.session import checkpoint_dir
from cultivar.sources.added_rows import source_key
from cultivar.sources.tables import read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# profiling and preprocessing of the labelled table

def _out(spark: SparkSession, folder: str, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/reports/{name}-{source_key(folder)}"


def scan_labeled(spark, folder, out_dir: str | None = None):
    """The labelled table; how many repeated rows were dropped is written beside it."""
    rows, report = profile.scan_labeled_with_report(*_t(spark, folder, "specimens"))
    report.write.mode("overwrite").json(out_dir or _out(spark, folder, "repeated_rows"))
    return rows


def dataset_profile(spark, folder):
    return profile.dataset_profile(*_t(spark, folder, "specimens"))


def class_distribution(spark, folder):
    return profile.class_distribution(*_t(spark, folder, "specimens"))


def class_feature_profile(spark, folder):
    return profile.class_feature_profile(*_t(spark, folder, "specimens", "class_names"))


def missing_count(spark, folder):
    return profile.missing_count(*_t(spark, folder, "specimens"))


def encode_labels(spark, folder, out_dir: str | None = None):
    """The code of each class name; the specimens with their code are written beside it."""
    codes, rows = profile.encode_labels_with_rows(*_t(spark, folder, "specimens"))
    rows.write.mode("overwrite").parquet(out_dir or _out(spark, folder, "coded_specimens"))
    return codes


def approx_feature_quantiles(spark, folder):
    return profile.approx_feature_quantiles(*_t(spark, folder, "specimens"))


def impute_mean(spark, folder):
    return preprocess.impute_mean(*_t(spark, folder, "specimens"))


def impute_median(spark, folder):
    return preprocess.impute_median(*_t(spark, folder, "specimens"))


def impute_mode(spark, folder):
    return preprocess.impute_mode(*_t(spark, folder, "specimens"))


def scale_standard(spark, folder):
    return preprocess.scale_standard(*_t(spark, folder, "specimens"))


def scale_minmax(spark, folder):
    return preprocess.scale_minmax(*_t(spark, folder, "specimens"))


def anova_f_scores(spark, folder):
    return preprocess.anova_f_scores(*_t(spark, folder, "specimens"))


def select_k_best(spark, folder, k: int = 3, out_dir: str | None = None):
    """Feature ranks and selection; the specimen rows projected onto the
    selected features (in table order) are written beside them."""
    from cultivar.sources.tables import usable_specimens

    specimens = read_table(spark, folder, "specimens")
    selection = preprocess.select_k_best(specimens, k).cache()
    rows = usable_specimens(specimens)
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/models/feature_selection"
    preprocess.project_selected(rows, selection, ["row_id", "label"]).write.mode("overwrite").parquet(f"{out_dir}/rows")
    return selection


def sample_n(spark, folder):
    return splits.sample_n(*_t(spark, folder, "specimens"))


def split_holdout(spark, folder):
    return splits.split_holdout(*_t(spark, folder, "specimens"))


def split_stratified(spark, folder):
    return splits.split_stratified(*_t(spark, folder, "specimens"))


def folds_kfold(spark, folder):
    return splits.folds_kfold(*_t(spark, folder, "specimens"))


def folds_stratified(spark, folder):
    return splits.folds_stratified(*_t(spark, folder, "specimens"))


def folds_stratified_unshuffled(spark, folder):
    return splits.folds_stratified(*_t(spark, folder, "specimens"), shuffle=False)


def folds_shuffle_split(spark, folder):
    return splits.folds_shuffle_split(*_t(spark, folder, "specimens"))


# the prediction log

def distinct_rows_scored(spark, folder):
    return profile.distinct_rows_scored(*_t(spark, folder, "scored_rows"))


def decode_labels(spark, folder):
    return evaluation.decode_labels(*_t(spark, folder, "scored_rows", "class_names"))


def score_proba(spark, folder):
    return evaluation.score_proba(*_t(spark, folder, "scored_rows", "class_names"))


def prediction_distribution(spark, folder):
    return evaluation.prediction_distribution(*_t(spark, folder, "scored_rows"))


def confidence_summary(spark, folder):
    return evaluation.confidence_summary(*_t(spark, folder, "scored_rows"))


def attach_labels(spark, folder):
    return evaluation.attach_labels(*_t(spark, folder, "scored_rows", "specimens"))


def confusion_matrix(spark, folder):
    return evaluation.confusion_matrix(*_t(spark, folder, "scored_rows"))


def accuracy_by_model(spark, folder):
    return evaluation.accuracy_by_model(*_t(spark, folder, "scored_rows"))


def metrics_per_class(spark, folder):
    return evaluation.metrics_per_class(*_t(spark, folder, "scored_rows"))


def metrics_macro(spark, folder):
    return evaluation.metrics_macro(*_t(spark, folder, "scored_rows"))


def metrics_weighted(spark, folder):
    return evaluation.metrics_weighted(*_t(spark, folder, "scored_rows"))


def classification_report(spark, folder):
    return evaluation.classification_report(*_t(spark, folder, "scored_rows", "class_names"))


def _pair(spark, folder):
    """The log with the model and versions to compare; without any, names that no row has."""
    scored = read_table(spark, folder, "scored_rows")
    name, *versions = validation.shadow_pair(scored) or ("", "", "")
    return scored, name, *validation.by_age(*versions)


def ab_compare(spark, folder):
    scored, name, champ, chall = _pair(spark, folder)
    return validation.ab_compare(scored, name, champ, chall)


def mcnemar_test(spark, folder):
    scored, name, champ, chall = _pair(spark, folder)
    return validation.mcnemar_test(scored, name, champ, chall)


def ab_recommendation(spark, folder):
    scored, name, champ, chall = _pair(spark, folder)
    return validation.ab_recommendation(scored, name, champ, chall)


# the monitoring log

def _busiest_model(log: DataFrame) -> str:
    return log.groupBy("model_name").count().orderBy(F.desc("count"), "model_name").first()["model_name"]


def performance_history(spark, folder):
    """History of the model with the most log rows in the look-back window."""
    log = read_table(spark, folder, "monitor_log")
    recent = monitoring.in_window(log)
    name = _busiest_model(recent) if recent.limit(1).count() else _busiest_model(log)
    return monitoring.performance_history(log, name)


def detect_degradation(spark, folder):
    return monitoring.detect_degradation(*_t(spark, folder, "monitor_log"))


def performance_trend(spark, folder):
    return monitoring.performance_trend(*_t(spark, folder, "monitor_log"))


def monitoring_report(spark, folder):
    return monitoring.monitoring_report(*_t(spark, folder, "monitor_log"))


def version_monitoring_report(spark, folder):
    return monitoring.version_report(*_t(spark, folder, "monitor_log"))


# whole distributions

def roc_auc_by_version(spark, folder):
    return distributions.roc_auc(*_t(spark, folder, "scored_rows"))


def degradation_onset(spark, folder):
    return distributions.degradation_onset(*_t(spark, folder, "scored_rows"))


def input_drift_report(spark, folder):
    return distributions.input_drift(*_t(spark, folder, "scored_rows", "specimens"))


# cross-validation and search scores

def cv_summary(spark, folder):
    return cvstats.cv_summary(*_t(spark, folder, "fold_scores"))


def overfitting_gap(spark, folder):
    return cvstats.overfitting_gap(*_t(spark, folder, "fold_scores"))


def best_fold(spark, folder):
    return cvstats.best_fold(*_t(spark, folder, "fold_scores"))


def fold_score_quartiles(spark, folder):
    return cvstats.fold_score_quartiles(*_t(spark, folder, "fold_scores"))


def cv_comparison(spark, folder):
    return cvstats.cv_comparison(*_t(spark, folder, "fold_scores"))


def cv_comparison_grid(spark, folder):
    """The comparison of families and strategies over hyperparameter searches."""
    return cvstats.cv_comparison(*_t(spark, folder, "fold_scores"), ("grid", "random"))


def search_results(spark, folder):
    return cvstats.search_results(*_t(spark, folder, "fold_scores"))


def score_histogram(spark, folder):
    return cvstats.score_histogram(*_t(spark, folder, "fold_scores"))


# the run store

def run_metric_maps(spark, folder):
    return runs.run_metric_maps(*_t(spark, folder, "runs", "run_params", "run_metrics"))


def latest_run(spark, folder):
    return runs.latest_run(*_t(spark, folder, "runs"))


def leaderboard_summary(spark, folder):
    return runs.leaderboard_summary(*_t(spark, folder, "runs", "run_params", "run_metrics"))


def leaderboard_top_k(spark, folder):
    return runs.leaderboard_top_k(*_t(spark, folder, "runs", "run_params", "run_metrics"))


def fast_and_accurate(spark, folder):
    return runs.fast_and_accurate(*_t(spark, folder, "runs", "run_params", "run_metrics"))


# the model registry log

def assign_versions(spark, folder):
    return registry.assign_versions(*_t(spark, folder, "model_events"))


def version_stages(spark, folder):
    return registry.version_stages(*_t(spark, folder, "model_events"))


def version_aliases(spark, folder):
    return registry.version_aliases(*_t(spark, folder, "model_events"))


def resolve_version(spark, folder):
    return registry.resolve_version(*_t(spark, folder, "model_events"))


def compare_versions(spark, folder):
    """The two newest live versions of the model with the most versions."""
    events, metrics = _t(spark, folder, "model_events", "run_metrics")
    vs = registry.version_stages(events)
    top = vs.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"), F.max("version").alias("v2")).orderBy(F.desc("n"), "model_name").first()
    if top is None:
        return registry.compare_versions(events, metrics, "", 1, 2)
    v1 = vs.filter((F.col("model_name") == top["model_name"]) & (F.col("version") < top["v2"])).agg(F.max("version")).first()[0]
    return registry.compare_versions(events, metrics, top["model_name"], v1 if v1 is not None else top["v2"], top["v2"])


def promotion_gate(spark, folder, out_dir: str | None = None, event_time: str = "2026-07-01 00:00:00"):
    """Gate decisions; for passed models a transition to Production that
    archives other holders is added to the registry log, once."""

    events, metrics = _t(spark, folder, "model_events", "run_metrics")
    decisions = registry.promotion_gate(events, metrics).cache()
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/models/registry-{source_key(folder)}"
    registry.add_promotions(decisions, events, event_time, f"{out_dir}/promotion_events")
    return decisions


def model_catalog(spark, folder):
    return registry.model_catalog(*_t(spark, folder, "model_events"))


def version_details(spark, folder):
    return registry.version_details(*_t(spark, folder, "model_events", "run_metrics"))


def polynomial_features(spark, folder):
    return preprocess.polynomial_features(*_t(spark, folder, "specimens"))


def folds_leave_one_out(spark, folder):
    """One fold per usable row: fold = 1-based rank by row_id, computed in ranges."""
    from cultivar.sources.tables import usable_specimens

    rows = usable_specimens(read_table(spark, folder, "specimens")).select("row_id", "label")
    pos = splits.ordered_positions(rows, "row_id")
    return pos.select("row_id", "label", (F.col("pos") + 1).cast("int").alias("fold"))


def append_monitor_log(spark, folder):
    """The monitoring log with the tracked batches of the prediction log appended by column name."""
    log, scored = _t(spark, folder, "monitor_log", "scored_rows")
    return monitoring.append_monitor_log(log, monitoring.track_batches(scored))
