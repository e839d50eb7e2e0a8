WITH st AS (
  SELECT model_name, count(*) AS total_batches, count(*) FILTER (WHERE has_labels) AS labelled_batches,
    sum(batch_size) AS total_predictions, coalesce(sum(batch_size) FILTER (WHERE has_labels), 0) AS labelled_predictions,
    avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_std, min(accuracy) AS accuracy_min, max(accuracy) AS accuracy_max,
    avg(f1_score) AS f1_mean, stddev_samp(f1_score) AS f1_std, min(f1_score) AS f1_min, max(f1_score) AS f1_max
  FROM lw GROUP BY 1
),
lab AS (
  SELECT model_name, accuracy, row_number() OVER (PARTITION BY model_name ORDER BY logged_at) AS a,
         row_number() OVER (PARTITION BY model_name ORDER BY logged_at DESC) AS d FROM lw WHERE accuracy IS NOT NULL
),
m AS (SELECT model_name, count(*) AS nl, avg(accuracy) FILTER (WHERE a <= 5) - avg(accuracy) FILTER (WHERE d <= 5) AS dr FROM lab GROUP BY 1)
SELECT st.model_name, total_batches::BIGINT AS total_batches, labelled_batches::BIGINT AS labelled_batches,
  total_predictions::BIGINT AS total_predictions, labelled_predictions::BIGINT AS labelled_predictions,
  accuracy_mean, accuracy_std, accuracy_min, accuracy_max, f1_mean, f1_std, f1_min, f1_max,
  coalesce(total_batches >= 10 AND coalesce(nl, 0) >= 10 AND dr > 0.05, false) AS degraded,
  CASE WHEN total_batches < 10 THEN 'insufficient_data' WHEN coalesce(nl, 0) < 10 THEN 'insufficient_labelled_data'
       WHEN dr > 0.05 THEN 'degraded' ELSE 'stable' END AS reason
FROM st LEFT JOIN m USING (model_name)
