SELECT experiment_id, run_id, model_type, accuracy, training_time FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY accuracy DESC, start_time, run_id) AS r
  FROM en WHERE accuracy >= 0.95 AND training_time IS NOT NULL AND training_time <= 0.01) WHERE r = 1
