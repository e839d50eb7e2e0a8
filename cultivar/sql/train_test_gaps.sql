WITH a AS (SELECT run_id, candidate_id, fold, train_score AS tr, test_score AS te FROM fold_scores
           WHERE metric = 'accuracy' AND test_score IS NOT NULL AND train_score IS NOT NULL),
b AS (SELECT * FROM a UNION ALL SELECT run_id, candidate_id, 0, avg(tr), avg(te) FROM a GROUP BY run_id, candidate_id)
SELECT run_id, candidate_id, fold::INT AS fold, tr AS train_accuracy, te AS test_accuracy, tr - te AS gap,
  CASE WHEN tr - te < 0.05 THEN 'good' WHEN tr - te < 0.10 THEN 'mild' ELSE 'significant' END AS grade
FROM b
