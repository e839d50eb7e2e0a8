WITH st AS (
  SELECT model_name, version, count(*) AS total_batches, count(*) FILTER (WHERE has_labels) AS labelled_batches,
    sum(batch_size) AS total_predictions, coalesce(sum(batch_size) FILTER (WHERE has_labels), 0) AS labelled_predictions,
    avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_std, min(accuracy) AS accuracy_min, max(accuracy) AS accuracy_max,
    avg(precision) AS precision_mean, stddev_samp(precision) AS precision_std, min(precision) AS precision_min, max(precision) AS precision_max,
    avg(recall) AS recall_mean, stddev_samp(recall) AS recall_std, min(recall) AS recall_min, max(recall) AS recall_max,
    avg(f1_score) AS f1_score_mean, stddev_samp(f1_score) AS f1_score_std, min(f1_score) AS f1_score_min, max(f1_score) AS f1_score_max
  FROM lw GROUP BY ALL
),
lab AS (
  SELECT model_name, version, accuracy, row_number() OVER (PARTITION BY model_name, version ORDER BY logged_at) AS a,
         row_number() OVER (PARTITION BY model_name, version ORDER BY logged_at DESC) AS d FROM lw WHERE accuracy IS NOT NULL
),
m AS (SELECT model_name, version, count(*) AS nl, avg(accuracy) FILTER (WHERE a <= 5) - avg(accuracy) FILTER (WHERE d <= 5) AS dr FROM lab GROUP BY ALL)
SELECT st.*, coalesce(total_batches >= 10 AND coalesce(nl, 0) >= 10 AND dr > 0.05, false) AS degraded,
  CASE WHEN total_batches < 10 THEN 'insufficient_data' WHEN coalesce(nl, 0) < 10 THEN 'insufficient_labelled_data'
       WHEN dr > 0.05 THEN 'degraded' ELSE 'stable' END AS reason
FROM st LEFT JOIN m USING (model_name, version)
