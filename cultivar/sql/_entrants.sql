SELECT r.run_id, r.experiment_id, r.start_time,
  max(fm.value) FILTER (WHERE fm.metric_key = 'accuracy') AS accuracy,
  max(fm.value) FILTER (WHERE fm.metric_key = 'f1_macro') AS f1_macro,
  max(fm.value) FILTER (WHERE fm.metric_key = 'training_time') AS training_time,
  (SELECT min(param_value) FROM run_params p WHERE p.run_id = r.run_id AND p.param_key = 'model_type') AS model_type
FROM runs r JOIN fm ON fm.run_id = r.run_id
GROUP BY r.run_id, r.experiment_id, r.start_time
HAVING max(fm.value) FILTER (WHERE fm.metric_key = 'accuracy') IS NOT NULL
