SELECT run_id, candidate_id, fold::INT AS best_fold, test_score, train_score FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, candidate_id ORDER BY test_score DESC, fold ASC) AS r
  FROM fold_scores WHERE metric = 'accuracy' AND test_score IS NOT NULL) WHERE r = 1
