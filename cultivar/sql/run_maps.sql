SELECT r.run_id, r.experiment_id, r.status,
  coalesce((SELECT map(list(param_key ORDER BY param_key), list(param_value ORDER BY param_key)) FROM (SELECT DISTINCT ON (run_id, param_key) * FROM run_params) p WHERE p.run_id = r.run_id), MAP {}) AS params,
  coalesce((SELECT map(list(metric_key ORDER BY metric_key), list(value ORDER BY metric_key)) FROM fm WHERE fm.run_id = r.run_id), MAP {}) AS metrics
FROM runs r
