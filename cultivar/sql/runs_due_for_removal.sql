SELECT r.run_id, r.experiment_id, r.start_time,
  CASE WHEN r.experiment_id IN (SELECT experiment_id FROM experiments WHERE lifecycle_stage = 'deleted') THEN 'deleted_experiment'
       ELSE 'older_than_cutoff' END AS reason
FROM runs r
WHERE r.experiment_id IN (SELECT experiment_id FROM experiments WHERE lifecycle_stage = 'deleted')
   OR r.start_time < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY
