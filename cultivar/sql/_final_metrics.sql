SELECT run_id, metric_key, value FROM (
  SELECT run_id, metric_key, CASE WHEN isnan(value) OR lower(value::VARCHAR) LIKE '%nan%' THEN NULL ELSE value END AS value,
    row_number() OVER (PARTITION BY run_id, metric_key ORDER BY step DESC, logged_at DESC, CASE WHEN isnan(value) OR lower(value::VARCHAR) LIKE '%nan%' THEN NULL ELSE value END DESC NULLS LAST) AS r
  FROM run_metrics) WHERE r = 1
