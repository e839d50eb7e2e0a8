SELECT experiment_id, count(*) AS n_models,
  arg_min(run_id, (-accuracy, start_time, run_id)) AS best_accuracy_run,
  arg_min(run_id, (-f1_macro, start_time, run_id)) FILTER (WHERE f1_macro IS NOT NULL) AS best_f1_run,
  arg_min(run_id, (training_time, start_time, run_id)) FILTER (WHERE training_time IS NOT NULL) AS fastest_run,
  arg_min(run_id, (-training_time, start_time, run_id)) FILTER (WHERE training_time IS NOT NULL) AS slowest_run,
  min(accuracy) AS accuracy_min, max(accuracy) AS accuracy_max, avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_std,
  avg(training_time) AS mean_training_time
FROM en WHERE experiment_id = 101 GROUP BY experiment_id
