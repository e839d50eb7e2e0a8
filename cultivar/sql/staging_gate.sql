WITH s AS (SELECT model_name, max(version) AS staging_version, arg_max(run_id, version) AS s_run FROM st WHERE stage = 'Staging' GROUP BY 1),
p AS (SELECT model_name, max(version) AS production_version, arg_max(run_id, version) AS p_run FROM st WHERE stage = 'Production' GROUP BY 1),
j AS (
  SELECT s.model_name, s.staging_version, p.production_version,
    (SELECT value FROM fm WHERE fm.run_id = s.s_run AND fm.metric_key = 'accuracy') AS staging_metric,
    (SELECT value FROM fm WHERE fm.run_id = p.p_run AND fm.metric_key = 'accuracy') AS production_metric
  FROM s LEFT JOIN p USING (model_name)
)
SELECT *, reason = 'passed' AS passed FROM (
  SELECT *, CASE WHEN staging_metric IS NULL THEN 'missing_metric'
                 WHEN production_metric IS NOT NULL AND NOT (staging_metric > production_metric) THEN 'not_better'
                 ELSE 'passed' END AS reason FROM j)
