SELECT experiment_id, rank::INT AS rank, run_id, model_type, accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY accuracy DESC, start_time, run_id) AS rank FROM en) WHERE rank <= 3
