WITH lab AS (
  SELECT model_name, accuracy,
    row_number() OVER (PARTITION BY model_name ORDER BY logged_at ASC) AS a,
    row_number() OVER (PARTITION BY model_name ORDER BY logged_at DESC) AS d
  FROM lw WHERE accuracy IS NOT NULL
),
m AS (SELECT model_name, count(*) AS n_labelled, avg(accuracy) FILTER (WHERE a <= 5) AS b, avg(accuracy) FILTER (WHERE d <= 5) AS c FROM lab GROUP BY 1),
s AS (SELECT model_name, count(*) AS n_rows FROM lw GROUP BY 1),
j AS (SELECT s.model_name, s.n_rows, coalesce(m.n_labelled, 0) AS n_labelled, m.b, m.c, (s.n_rows >= 10 AND coalesce(m.n_labelled, 0) >= 10) AS ok FROM s LEFT JOIN m USING (model_name))
SELECT model_name, n_rows::BIGINT AS n_rows, n_labelled::BIGINT AS n_labelled,
  CASE WHEN ok THEN b END AS baseline, CASE WHEN ok THEN c END AS current, CASE WHEN ok THEN b - c END AS drop,
  CASE WHEN ok THEN CASE WHEN b = 0 THEN 0.0 ELSE 100.0 * (b - c) / b END END AS pct_drop,
  coalesce(ok AND (b - c) > 0.05, false) AS degraded,
  CASE WHEN n_rows < 10 THEN 'insufficient_data' WHEN n_labelled < 10 THEN 'insufficient_labelled_data'
       WHEN (b - c) > 0.05 THEN 'degraded' ELSE 'stable' END AS reason
FROM j
