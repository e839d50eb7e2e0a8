WITH s AS (SELECT run_id, metric, test_score AS v FROM fold_scores WHERE test_score IS NOT NULL),
q AS (SELECT run_id, metric, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM s GROUP BY ALL)
SELECT q.run_id, q.metric, n, q1, median, q3, q3 - q1 AS iqr,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN s USING (run_id, metric) GROUP BY q.run_id, q.metric, n, q1, median, q3
