WITH long AS (
  SELECT model_name, logged_at, 'accuracy' AS metric, accuracy AS v FROM lw UNION ALL
  SELECT model_name, logged_at, 'precision', precision FROM lw UNION ALL
  SELECT model_name, logged_at, 'recall', recall FROM lw UNION ALL
  SELECT model_name, logged_at, 'f1_score', f1_score FROM lw
),
i AS (SELECT *, (row_number() OVER (PARTITION BY model_name, metric ORDER BY logged_at) - 1)::DOUBLE AS x FROM long WHERE v IS NOT NULL)
SELECT model_name, metric, count(*) AS n, CASE WHEN count(*) > 1 THEN regr_slope(v, x) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(v, x) ELSE max(v) END AS intercept
FROM i GROUP BY model_name, metric
