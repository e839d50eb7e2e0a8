WITH c AS (
  SELECT run_id, candidate_id, any_value(params) AS params, count(*) AS n_folds,
    CASE WHEN count(*) FILTER (WHERE test_score IS NULL) > 0 THEN NULL ELSE avg(test_score) END AS m,
    CASE WHEN count(*) FILTER (WHERE test_score IS NULL) > 0 THEN NULL ELSE stddev_pop(test_score) END AS s
  FROM fold_scores WHERE metric = 'accuracy' AND search_type IN ('grid', 'random') GROUP BY run_id, candidate_id
),
r AS (SELECT *, CASE WHEN m IS NULL THEN count(m) OVER (PARTITION BY run_id) + 1
                     ELSE rank() OVER (PARTITION BY run_id ORDER BY round(m, 9) DESC NULLS LAST) END AS rk FROM c)
SELECT run_id, candidate_id, params, n_folds, m AS mean_test_score, s AS std_test_score, rk::INT AS rank_test_score,
  (rk = 1 AND candidate_id = min(candidate_id) FILTER (WHERE rk = 1) OVER (PARTITION BY run_id)) AS is_best
FROM r
