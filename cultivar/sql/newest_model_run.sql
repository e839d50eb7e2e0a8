SELECT experiment_id, run_id, start_time, status FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id DESC) AS r FROM runs WHERE has_model) WHERE r = 1
