SELECT model_name, date_trunc('hour', scored_at) AS window_start, count(*) AS n,
  count(*) FILTER (WHERE prediction IS NULL) AS n_failed,
  count(*) FILTER (WHERE prediction IS NOT NULL AND actual IS NOT NULL) AS n_labelled,
  count(*) FILTER (WHERE prediction = actual) AS n_correct
FROM dsr GROUP BY ALL
