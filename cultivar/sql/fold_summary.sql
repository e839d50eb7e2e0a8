SELECT run_id, candidate_id, strategy, metric, any_value(model_family) AS model_family, count(*) AS n_folds,
  avg(test_score) AS test_mean, stddev_pop(test_score) AS test_std, min(test_score) AS test_min, max(test_score) AS test_max,
  avg(train_score) AS train_mean, stddev_pop(train_score) AS train_std
FROM fold_scores WHERE test_score IS NOT NULL GROUP BY run_id, candidate_id, strategy, metric
