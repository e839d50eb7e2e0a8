"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``.sql`` file beside this module computes one query over the tables,
registered as views under their names. Shared steps (distinct rows, usable
rows, labelled scores, the look-back window, final run metrics, live registry
events) are files starting with ``_`` and are prepended as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent

# Shared CTEs: name used in queries -> file and the CTEs it needs.
_CTES = {
    "ds": ("_distinct_specimens", ()),
    "us": ("_usable_specimens", ("ds",)),
    "dsr": ("_distinct_scores", ()),
    "ls": ("_labelled_scores", ("dsr",)),
    "cs": ("_class_stats", ("ls",)),
    "cm": ("_class_metrics", ("cs",)),
    "lw": ("_log_window", ()),
    "fm": ("_final_metrics", ()),
    "en": ("_entrants", ("fm",)),
    "le": ("_live_events", ()),
    "vv": ("_versions", ("le",)),
    "bm": ("_batch_monitor", ("dsr",)),
    "st": ("_stages", ("le", "vv")),
    "sc": ("_shadow_cells", ("ls",)),
}

# Query name -> (SQL file, CTEs it reads).
QUERIES = {
    "scan_labeled": ("labelled_table", ("ds",)),
    "dataset_profile": ("feature_profile", ("ds",)),
    "class_distribution": ("class_counts_by_dataset", ("ds",)),
    "class_feature_profile": ("class_feature_stats", ("ds",)),
    "decode_labels": ("class_names_of_predictions", ("dsr",)),
    "missing_count": ("missing_cells", ()),
    "encode_labels": ("species_codes", ()),
    "impute_mean": ("mean_imputed", ("ds",)),
    "impute_median": ("median_imputed", ("ds",)),
    "impute_mode": ("mode_imputed", ("ds",)),
    "sample_n": ("hash_sample", ("ds",)),
    "split_holdout": ("hash_holdout_split", ("us",)),
    "folds_kfold": ("hash_kfold", ("us",)),
    "scale_standard": ("standard_scaled", ("us",)),
    "scale_minmax": ("minmax_scaled", ("us",)),
    "anova_f_scores": ("anova_f", ("us",)),
    "score_proba": ("top_class_confidence", ("dsr",)),
    "prediction_distribution": ("class_shares_per_batch", ("dsr",)),
    "confidence_summary": ("mean_confidence", ("dsr",)),
    "attach_labels": ("labels_by_row", ("dsr",)),
    "confusion_matrix": ("confusion_cells", ("ls",)),
    "accuracy_by_model": ("accuracy_per_version", ("ls",)),
    "metrics_per_class": ("per_class_metrics", ("cm",)),
    "metrics_macro": ("macro_metrics", ("cm",)),
    "metrics_weighted": ("weighted_metrics", ("cm",)),
    "classification_report": ("report_rows", ("cm",)),
    "stream_monitor": ("batch_monitor_rows", ("dsr",)),
    "detect_degradation": ("degradation_verdicts", ("lw",)),
    "performance_trend": ("metric_trend_lines", ("lw",)),
    "monitoring_report": ("window_report", ("lw",)),
    "cv_summary": ("fold_summary", ()),
    "overfitting_gap": ("train_test_gaps", ()),
    "best_fold": ("best_test_fold", ()),
    "fold_score_quartiles": ("fold_box_stats", ()),
    "search_results": ("candidate_ranks", ()),
    "score_histogram": ("candidate_histogram", ()),
    "latest_run": ("newest_model_run", ()),
    "leaderboard_summary": ("experiment_summary", ("en",)),
    "leaderboard_top_k": ("top_entrants", ("en",)),
    "fast_and_accurate": ("fast_accurate_entrant", ("en",)),
    "version_aliases": ("current_aliases", ("vv",)),
    "model_catalog": ("registered_model_catalog", ("vv",)),
    "fit_knn": ("knn_holdout_votes", ("us",)),
    "leave_one_out_knn": ("knn_leave_one_out", ("us",)),
    "split_stratified": ("stratified_hash_split", ("us",)),
    "folds_stratified": ("stratified_hash_folds", ("us",)),
    "folds_stratified_unshuffled": ("stratified_block_folds", ("us",)),
    "folds_shuffle_split": ("repeated_hash_holdouts", ("us",)),
    "folds_leave_one_out": ("one_fold_per_row", ("us",)),
    "polynomial_features": ("polynomial_terms", ("us",)),
    "conform_features": ("signature_binding", ("ds",)),
    "stream_dedup_scores": ("distinct_score_rows", ("dsr",)),
    "stream_hourly_volume": ("hourly_score_counts", ("dsr",)),
    "gaussian_nb_classes": ("naive_bayes_class_table", ("us",)),
    "fit_gaussian_nb": ("naive_bayes_predictions", ("us",)),
    "append_monitor_log": ("log_with_new_batches", ("bm",)),
    "sink_csv": ("class_shares_per_batch", ("dsr",)),
    "version_stages": ("current_stages", ("st",)),
    "resolve_version": ("resolved_versions", ("st",)),
    "version_details": ("version_detail_rows", ("st", "fm")),
    "promotion_gate": ("staging_gate", ("st", "fm")),
    "run_metric_maps": ("run_maps", ("fm",)),
    "mcnemar_test": ("paired_mcnemar", ("sc",)),
    "ab_compare": ("paired_metric_comparison", ("sc",)),
    "performance_history": ("window_history", ()),
    "version_monitoring_report": ("window_report_by_version", ("lw",)),
    "degradation_onset": ("accuracy_drop_onset", ("ls",)),
    "roc_auc_by_version": ("roc_area_by_pairs", ("dsr",)),
    "cv_comparison": ("family_strategy_scores", ()),
    "cv_comparison_grid": ("searched_family_strategy_scores", ()),
}


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text().strip()


def _order(needs: tuple[str, ...]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        for d in _CTES[n][1]:
            visit(d)
        if n not in seen:
            seen.append(n)

    for n in needs:
        visit(n)
    return seen


def query_sql(name: str) -> str:
    """The full SQL text of one query."""
    file, needs = QUERIES[name]
    ctes = _order(needs)
    body = _read(file)
    if not ctes:
        return body
    prefix = ",\n".join(f"{c} AS (\n{_read(_CTES[c][0])}\n)" for c in ctes)
    if body.upper().startswith("WITH "):
        return f"WITH {prefix},\n{body[5:]}"
    return f"WITH {prefix}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in QUERIES}
